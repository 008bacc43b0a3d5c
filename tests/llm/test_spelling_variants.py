"""Spelling variants equal a comparison of all pairs of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from viewsync.llm.spelling_variants import group_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[k + (len(a) == len(b)):] == b[k + 1:]


def variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng, counts = random.Random(5), Counter()
    for _ in range(40):
        word = "".join(rng.choices("abé", k=rng.randint(4, 9)))
        for _ in range(12):
            k = rng.randrange(len(word) + 1)
            word = word[:k] + rng.choice(["", "a", "b", "ü"]) + word[k + rng.randint(0, 1):]
            counts[word] = 2 ** rng.randint(0, 7)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = group_variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()
    assert len(got) == len({r.word for r in got}) and set(map(tuple, got)) == variants(counts)
    assert max(r.n_near for r in got) > 3 and any(r.form != r.root for r in got if r.form)


def test_runs_of_letters(spark):
    texts = ["Über-Maß ÉTÉ's", None, "", "x1Y×z Āa中b", "Aa" * 50_000]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    want = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), run))
            for k, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, word_runs(docs).collect())) == sorted(want)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []
