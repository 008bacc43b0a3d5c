"""The main text of web pages, without the template that the pages of a site share.

Every block-level subtree of a page is hashed. Spark counts, per host, on how many different pages a
subtree occurs; those on many pages belong to the site's template and are deleted. What recurs on too few
pages to be found this way, but says by its tag, role or class that it is a menu, an advert or the like,
goes as well. The article itself is never taken for template, however many pages repeat it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.session import scratch_path

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose text a page doesn't show, or shows in a control.
_SILENT = set("button canvas datalist head iframe math noscript object script select style svg template textarea title".split())
#: Elements beside the article, unless a page wraps its article in one.
_BESIDE = set("aside dialog footer form menu nav".split())
_ARTICLE = {"article", "main"}
#: The open elements that end when one of these starts, and where they aren't looked for further out.
_ENDS = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["td", "th", "tr"], "td": ["td", "th"], "th": ["td", "th"]}
_WALLS = {"table", "ul", "ol", "dl", "menu"}
_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
_ASIDE = re.compile(r"""(^|[-_])(ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus
    |footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|replies|sidebar|sponsor
    |sponsored|subscribe|toolbar)([-_]|$)""", re.VERBOSE)
_SUBTREE = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32()), ("beside", pa.bool_())])
#: Tasks that share the rows of one subtree.
_COPIES = 16


class _Element:
    __slots__ = ("tag", "digest", "texts", "run", "flushes", "subtrees", "beside", "article", "title")

    def __init__(self, page: _Page, tag: str, names: str, beside: bool):
        self.tag, self.beside = tag, beside
        self.texts, self.run, self.flushes, self.subtrees = len(page.texts), len(page.run), page.flushes, len(page.subtrees)
        self.digest = hashlib.blake2b(f"<{tag} {names}>".encode("utf-8", "replace"), digest_size=8)
        self.article, self.title = tag in _ARTICLE, tag == "h1"  # whether it is or holds one


class _Page(HTMLParser):
    """Reads a page into ``texts``, one per block, and ``subtrees``: hash, first text, end, and whether it goes anyhow."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts, self.subtrees, self.run, self.flushes = [], [], [], 0
        self.stack, self.open = [_Element(self, "", "", False)], Counter()

    def _flush(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.texts.append(text)
            self.run = []
        self.flushes += 1

    def _end(self) -> None:
        """Close the innermost element; note its texts if they may go, and drop those that a page doesn't show."""
        block = self.stack[-1].tag in _BLOCKS
        if block:
            self._flush()
        element = self.stack.pop()
        self.open[element.tag] -= 1
        parent, digest = self.stack[-1], element.digest.digest()
        if element.tag not in _SILENT:
            parent.digest.update(digest)
        within = self.open["article"] or self.open["main"]
        beside = ((element.tag == "header" and not (within or element.article))
                  or (element.beside and not (element.article or element.title)))
        if element.tag in _SILENT or (beside and not block):
            del self.texts[element.texts:], self.subtrees[element.subtrees:]
            del self.run[element.run if self.flushes == element.flushes else 0:]
        elif len(self.texts) > element.texts and element.tag not in _ENDS and (beside or not (element.article or within)):
            self.subtrees.append((int.from_bytes(digest, "little", signed=True), element.texts, len(self.texts), beside))
        if not beside:
            parent.article |= element.article
            parent.title |= element.title

    def _end_innermost(self, tag: str, walls: set[str]) -> None:
        """End the innermost ``tag`` and all in it, if no wall stands before it."""
        if self.open[tag] > 0:
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k].tag == tag:
                    while len(self.stack) > k:
                        self._end()
                    return
                if self.stack[k].tag in walls:
                    return

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._end_innermost("p", _WALLS | {"td", "th", "button"})
            for ended in _ENDS.get(tag, ()):
                self._end_innermost(ended, _WALLS)
            self._flush()
        if tag in _VOID:
            if tag == "br":
                self.run.append("\n")
            return
        found = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        names = f"{found.get('class', '')} {found.get('id', '')}"
        beside = tag in _BESIDE or found.get("role") in _ROLES or any(_ASIDE.search(n) for n in names.split())
        self.open[tag] += 1
        self.stack.append(_Element(self, tag, names, beside and tag not in ("html", "body")))

    def handle_endtag(self, tag):
        if tag == "br":
            self.run.append("\n")
        elif tag not in _BLOCKS:
            self._end_innermost(tag, _BLOCKS)
        elif tag == "p" and not self.open["p"]:
            self._flush()
        else:
            self._end_innermost(tag, _WALLS if tag in _ENDS else set() if tag in _WALLS else {"table"})

    def handle_data(self, data):
        self.stack[-1].digest.update(" ".join(data.split()).encode("utf-8", "replace"))
        self.run.append(data)


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int, bool]]]:
    """The texts of a page's blocks in order, and the subtrees that hold text which may not be main text.

    Entries of lists and tables are no subtrees of their own. A subtree is its hash, the number of its first text, the number behind its last one, and whether it is
    beside the article by what its markup says. Subtrees of an article are only named if they are.
    A tag or comment that the page breaks off in is no text.
    """
    tail = html.rfind("<!--")
    if tail >= 0 and "-->" not in html[tail:]:
        html = html[:tail]
    tail = html.rfind("<")
    if tail > html.rfind(">") and re.match("</?[a-zA-Z]", html[tail:tail + 3]):
        html = html[:tail]
    page = _Page()
    page.feed(html)
    page.close()
    while len(page.stack) > 1:
        page._end()
    page._flush()
    return page.texts, page.subtrees


def without(texts: list[str], ranges: list[tuple[int, int]]) -> list[str]:
    """The texts that none of the ``(first, end)`` ranges holds."""
    kept, at = [], 0
    for first, end in sorted(ranges):
        kept += texts[at:first]
        at = max(at, end)
    return kept + texts[at:]


def _template(pages: DataFrame, min_pages: int) -> DataFrame:
    """Per ``page_key``, the ranges of texts in subtrees that at least ``min_pages`` different pages of its host have."""
    own = F.transform("subtrees", lambda s: F.struct(F.xxhash64("host", s.hash).alias("subtree"), s.first.alias("first"), s.end.alias("end")))
    pages = pages.select("page_key", own.alias("subtrees"))
    common = (pages.select(F.explode(F.array_distinct("subtrees.subtree")).alias("subtree"))
              .groupBy("subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    # A third of all pages can share a subtree, so each of its rows meets one of several copies of the count.
    common = common.select("subtree", F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1))).alias("copy"))
    found = pages.select("page_key", F.pmod("page_key", F.lit(_COPIES)).cast("int").alias("copy"), F.inline("subtrees"))
    return found.join(common, ["subtree", "copy"]).groupBy("page_key").agg(F.collect_set(F.struct("first", "end")).alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_pages: int = 5) -> DataFrame:
    """The main text of every page: its blocks in page order, parted by an empty line.

    Subtrees on at least ``min_pages`` different pages of a host are its template. Returns, per row of
    ``pages``, ``page_id``, ``url``, ``text`` and its length ``n_chars``. Null pages are empty and have an
    empty text. Pages with equal texts count once, and pages whose url names no host have no template. Repeated rows stay.
    """
    spark, folder = pages.sparkSession, scratch_path(pages.sparkSession, "page_text")
    kind = pages.schema[id_col].dataType.simpleString()
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                         F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))).alias("host"))

    def read(batches):
        for batch in batches:
            rows = []
            for html, host in zip(batch.column("html").to_pylist(), batch.column("host").to_pylist()):
                texts, subtrees = read_page(html)
                packed = "\n".join(texts).encode("utf-8", "replace")
                key = hashlib.blake2b(f"{host} {subtrees} ".encode() + packed, digest_size=8).digest()
                rows.append((int.from_bytes(key, "little", signed=True), zstandard.compress(packed),
                             [dict(zip(_SUBTREE.names, s)) for s in subtrees]))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "host")),
                 *map(pa.array, columns, (pa.int64(), pa.binary(), pa.list_(_SUBTREE)))],
                ["page_id", "url", "host", "page_key", "packed", "subtrees"])

    # Reading pages twice costs less than storing or shuffling their texts once more.
    read_pages = pages.mapInArrow(read, f"page_id {kind}, url string, host string, page_key long, packed binary, "
                                        "subtrees array<struct<hash:long,first:int,end:int,beside:boolean>>")
    (read_pages.filter("host IS NOT NULL").select("page_key", "host", "subtrees").dropDuplicates(["page_key"])
     .write.parquet(f"{folder}/subtrees"))
    _template(spark.read.parquet(f"{folder}/subtrees"), min_pages).write.parquet(f"{folder}/template")

    def clean(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("packed", "template")))
            found = ["\n\n".join(without(zstandard.decompress(packed).decode().split("\n"), [(r["first"], r["end"]) for r in ranges]))
                     for packed, ranges in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    beside = F.expr("transform(filter(subtrees, s -> s.beside), s -> struct(s.first, s.end))")
    return (read_pages.join(spark.read.parquet(f"{folder}/template").hint("merge"), "page_key", "left")
            .select("page_id", "url", "packed", F.concat(beside, F.coalesce("template", F.array())).alias("template"))
            .mapInArrow(clean, f"page_id {kind}, url string, text string, n_chars long"))
