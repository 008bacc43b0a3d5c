"""Grouping spelling variants: words one edit apart, led by the one that is written most often.

Each word is cut into two disjoint chunks. A single edit leaves one of them whole, at its place or one
further on, in the other word. So one word gives its two chunks, the other one its grams wherever such a
chunk can stand, and an equality join brings the two together; the edit distance decides.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.session import scratch_path

#: Latin letters, with those of Latin-1 and the two signs between them.
_RUN = "[A-Za-zÀ-ÿ]+"


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters as ``doc_id`` and ``word``, with A-Z in lower case; null texts have none."""
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text_col, F.lit(_RUN), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)).alias("word"))


def _near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``words`` (``word``, ``n``) that one inserted, deleted or replaced letter tells apart."""
    def parts(length: str, shift: int) -> str:
        half = f"(({length}) div 2)"
        return (f"struct({length} AS length, 0 AS part, left(word, {half}) AS gram), "
                f"struct({length} AS length, 1 AS part, substring(word, {half} + {1 + shift}) AS gram)")

    own = "length(word)"
    chunks = words.selectExpr("struct(word, n) AS a", f"explode(array({parts(own, 0)})) AS at")
    grams = words.selectExpr("struct(word, n) AS b", f"explode(array({parts(own, 0)}, {parts(own + ' - 1', 1)})) AS at")
    same_start = F.expr("left(a.word, at.length div 2) = left(b.word, at.length div 2)")
    once = ((F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word"))) & ((F.col("at.part") == 0) | ~same_start)
    return chunks.join(grams, "at").filter(once & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Where the chain of ``form`` from each ``word`` ends, as ``root``; each round doubles the steps taken."""
    spark, roots, number = forms.sparkSession, forms.select("word", F.col("form").alias("root")), 0
    while True:
        number += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                   F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{number}")
        stored = spark.read.parquet(f"{folder}/roots-{number}")
        roots = stored.select("word", "root")
        if stored.filter("moved").isEmpty():
            return roots


def group_variants(runs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The variants among the words in ``runs`` (``word``, a row per occurrence).

    Words count from ``min_length`` letters and ``min_count`` occurrences on. Returns, per word, ``n``
    occurrences, ``n_near`` words one edit away, its ``form``: the most frequent of these (the first by letters
    among equals) if it occurs at least ``ratio`` times as often, with its count ``form_n``; and ``root``, the
    last word that the forms lead to, or the word itself. Words without a form have nulls there. Null words are
    left out, and an empty table gives an empty result.
    """
    spark, folder = runs.sparkSession, scratch_path(runs.sparkSession, "spelling")
    counts = runs.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts.filter(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    _near_words(words).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    links = near.select("a.word", "a.n", F.col("b").alias("other")).unionByName(near.select("b.word", "b.n", F.col("a").alias("other")))
    best = links.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other.n")).alias("least"), "other.word")).alias("best"))
    most = -F.col("best.least")
    form = F.when(most >= F.col("n") * ratio, F.struct(F.col("best.word").alias("form"), most.alias("form_n")))
    best.select("word", "n_near", form.alias("f")).select("word", "n_near", "f.*").write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _last_forms(forms.filter("form IS NOT NULL"), folder)
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
