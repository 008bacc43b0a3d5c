"""Exact copies, near copies and repeated spans against brute force, with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from viewsync.llm.exact_dedup import directory, drop_copies, mark_copies
from viewsync.llm.near_dedup import drop_near_copies, estimate, group_copies
from viewsync.llm.repeated_spans import cut_repeats, matched_strings, window_minima

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int = 1) -> list[tuple]:
    """Random texts, edited copies of them, exact copies, nulls, empty and repeated rows."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(1, 90))) for _ in range(30)]
    for text in texts[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts += [" ".join(words), text.upper(), text.replace(" ", "\n\t")]
    rows = [(k, t) for k, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \n"), (None, texts[0]), (3, texts[3])]
    return rows + [(950 + k, "passage " * 30 + texts[k]) for k in range(4)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in made_up_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)


def test_exact_copies(docs):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in made_up_documents()]
    want = []
    for i, text in texts:
        group = [j for j, other in texts if other == text]
        keep = min((j for j in group if j is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, mark_copies(docs).collect()), key=str) == sorted(want, key=str)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for _, t in texts})
    assert mark_copies(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    low = spark.range(400).selectExpr("id key")  # all in the first slot until the directory is deep
    slots, depth = directory(low.unionByName(spark.range(10).selectExpr("-id - 1 key")), 100)
    assert depth == 58
    assert slots.agg({"bits": "min"}).first()[0] == 1 and slots.select("bucket").distinct().count() >= 5


def test_full_last_level_keeps_its_entries(spark):
    same = spark.range(300).selectExpr("id % 4 key")
    slots, depth = directory(same, 10)
    assert depth == 60 and slots.count() == 1 and slots.first().bits == 60


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies(docs):
    rows = made_up_documents()
    sets = [shingles(t, 3) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    want = []
    for (i, _), group, mine in zip(rows, root, sets):
        ids = [rows[k][0] for k, r in enumerate(root) if r == group and rows[k][0] is not None]
        want.append((i, len(mine), min(ids) if mine else i))
    got = group_copies(docs, shingle_words=3, percent=85)
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect()), key=str) == sorted(want, key=str)
    assert drop_near_copies(docs).columns == docs.columns
    assert group_copies(docs.limit(0)).count() == 0


def test_estimate_takes_chance_off():
    rng = np.random.default_rng(0)
    packed = rng.integers(0, 2**64, (40, 16), dtype=np.uint64)
    guess = estimate(packed, packed, 256)
    assert np.allclose(np.diag(guess), 1) and abs(guess[~np.eye(40, dtype=bool)].mean()) < 0.01


def cut(texts, length):
    """Texts without bytes in repeated strings, by counting all strings."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for text in raw:
        for k in range(len(text) - length + 1):
            seen[text[k:k + length]] = seen.get(text[k:k + length], 0) + 1
    for text in raw:
        gone = {k + d for k in range(len(text) - length + 1) if seen[text[k:k + length]] > 1 for d in range(length)}
        yield len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(text) if k not in gone)


def test_repeated_spans(docs):
    rows = made_up_documents()
    want = [(i, *rest) for (i, _), rest in zip(rows, cut([t for _, t in rows], 40))]
    got = [(*r[:4], bytes(r.kept)) for r in cut_repeats(docs, length=40).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert cut_repeats(docs.limit(0), length=40).count() == 0


def test_first_place_of_a_repeated_span_stays(spark):
    block = "".join(random.Random(4).choices("abcdefgh ", k=120))
    docs = spark.createDataFrame([(1, "xx" + block), (2, block + "yy"), (3, block)], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in cut_repeats(docs, length=60, keep_first=True).collect()}
    assert kept == {1: "xx" + block, 2: "yy", 3: ""}


def test_matched_strings_and_minima():
    pieces = [b"abcabcab", b"xxabcabx"]
    first = matched_strings(pieces, np.arange(2), 5, keep_first=True)
    both = matched_strings(pieces, np.arange(2), 5, keep_first=False)
    assert [m.tolist() for m in first] == [[False, False, False, True], [False, False, True, False]]
    assert [m.tolist() for m in both] == [[True, False, False, True], [False, False, True, False]]
    values = np.random.default_rng(2).integers(0, 99, 50)
    assert window_minima(values, 7).tolist() == [values[k:k + 7].min() for k in range(44)]
