"""The pipeline stage by stage against plain Python, on a small table with odd rows and clashing column names."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from viewsync.llm.quality_classifier import train
from viewsync.session import scratch_path
from viewsync.sources.sinks import StepStore

#: Names that jobs use while they work, as columns of the documents.
OWN_NAMES = ["row", "id", "key", "sha", "bucket", "slot", "copies", "good", "kept_id", "_id", "_key", "text_hash"]


def made_up_rows() -> list[tuple]:
    """Invented prose, edited and exact copies of it, junk, nulls, and rows that are there twice."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(600)]
    prose = [" ".join(rng.choices(words, k=rng.randint(40, 120))) + "." for _ in range(60)]
    junk = [" ".join(f"$$%{rng.choice(words).upper()}||" for _ in range(60)) for _ in range(30)]
    texts = prose + [t.replace(" ", " \n", 3) for t in prose[:10]] + [t + " Edited." for t in prose[10:20]] + junk
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(texts)]
    return [*rows, rows[5], (900, None, None, None, None), (901, "", "en", "s1", 0), (None, prose[30], "en", "s2", 1)]


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "test-pipeline")
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string, n_chars int")
    for k, name in enumerate(OWN_NAMES):
        docs = docs.selectExpr("*", f"{k} AS `{name}`")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 80)) for k in range(0, 110, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_stages_equal_plain_python(spark, folder):
    result = corpus_pipeline.run(spark, folder, f"{folder}/run")
    store, everything = StepStore(spark, f"{folder}/run"), spark.read.parquet(f"{folder}/documents.parquet")
    stages = {name: store.get(name) for name, _ in corpus_pipeline.STAGES}
    assert all(stages[name].columns == everything.columns for name, _ in corpus_pipeline.STAGES[:-1])
    rows = {name: [(r.doc_id, r.text, r.source) for r in table.select("doc_id", "text", "source").collect()]
            for name, table in stages.items() if name != "bpe"}

    good = Counter((i, t) for i, t, _ in rows["quality_classifier"])
    prose = Counter((i, t) for i, t, *_ in made_up_rows() if t and "$$%" not in t)
    assert good - Counter({(900, None): 1, (901, ""): 1}) == prose

    least = {}
    for i, text, _ in rows["quality_classifier"]:
        least.setdefault(" ".join((text or "").split()), []).append(i)
    least = {text: min((i for i in ids if i is not None), default=None) for text, ids in least.items()}
    assert Counter(" ".join((t or "").split()) for _, t, _ in rows["exact_dedup"]) == Counter(least.keys())
    assert all(least[" ".join((t or "").split())] == i for i, t, _ in rows["exact_dedup"])

    kept = []  # copies here come in pairs, so the least id of each pair stays
    for i, text, _ in sorted(rows["exact_dedup"]):
        mine = shingles(text)
        if not any(mine and len(mine & other) >= 0.8 * len(mine | other) for other in map(shingles, (t for _, t in kept))):
            kept.append((i, text))
    assert sorted((i, t or "") for i, t, _ in rows["near_dedup"]) == sorted((i, t or "") for i, t in kept)

    before, after = Counter(rows["near_dedup"]), Counter(rows["source_mix"])
    assert all(0 < n <= 2 * before[row] for row, n in after.items())
    sizes = {s: sum(len(t.split()) * n for (_, t, source), n in before.items() if source == s) for s in ("s0", "s1", "s2")}
    taken = {s: sum(len(t.split()) * n for (_, t, source), n in after.items() if source == s) for s in sizes}
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 3 * 121
    assert taken["s0"] > taken["s2"] > taken["s1"]

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows["source_mix"])
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in result.collect()) == want


def test_stopped_run_goes_on(spark, folder, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("near_dedup", stop)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, f"{folder}/stopped")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stop) for name, _ in stages[:2]] + stages[2:])
    whole, again = (corpus_pipeline.run(spark, folder, f).count() for f in (f"{folder}/run", f"{folder}/stopped"))
    assert whole == again > 0


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_one_row_per_labelled_id_is_learnt(spark):
    docs = spark.createDataFrame([(2 * (k % 3), f"text {k}") for k in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(2 * k, k % 2) for k in range(3)], "doc_id long, quality int")
    one, two = (train(docs.repartition(n), labels) for n in (1, 5))
    assert np.array_equal(one.weights, two.weights) and one.cut == two.cut
