"""Quality scores and rules, word encoding, chat format, mixing and line templates, with odd rows."""

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewsync.llm import jobs
from viewsync.llm.bpe import tokenize
from viewsync.llm.chat_format import encode_turns, escape, read_conversations, unescape
from viewsync.llm.line_templates import drop_template_lines
from viewsync.llm.quality_classifier import held_out, train
from viewsync.llm.quality_classifier import score as score_texts
from viewsync.llm.quality_rules import judge, measure
from viewsync.llm.source_mix import mix_documents, plan_mix, source_targets
from viewsync.llm.word_model import _discounts, blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_scores_rank_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("quality is not null")
    rows = jobs.quality_scores(spark, root).filter("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 80 and (rows.predicted == rows.quality).mean() > 0.95


def test_classifier_learns_from_every_label(spark):
    # Texts made up for the test; the few bad ones come last by the hash of their id.
    ids = spark.range(33_000).withColumnRenamed("id", "doc_id").filter(~held_out(F.col("doc_id")))
    order = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id")).collect()]
    assert len(order) > 21_000
    bad = set(order[21_000:])
    docs = spark.createDataFrame([(i, "# $ # $ %" if i in bad else "some plain words") for i in order], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in order], "doc_id long, quality int")
    assert {r.doc_id for r in score_texts(docs, train(docs, labels)).filter("predicted = 0").collect()} == bad


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in score_texts(docs, train(docs, none)).collect()] == [0.5] * 3
    assert docs.filter(held_out(docs.doc_id)).count() == sum(
        crc32(str(i).encode()) % 3 == 1 for i in (1, 2))


def statistics(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_rules_count_like_brute_force(spark):
    texts = [None, "", "\n\n", "é# ü|\né# ü|\n é# ü|", "a b c d e " * 4, "one two three four five six seven eight nine ten"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert [tuple(got[k][1:6]) for k in range(len(texts))] == [statistics(t) for t in texts]
    assert [got[k].kept for k in range(len(texts))] == [False] * 5 + [True]
    assert judge(docs.limit(0)).count() == 0


def half_of(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return next(blocks(data, np.array([0, len(data)])))[1][1]


def kneser_ney(texts):
    """Probability of a word behind two others, counted plainly."""
    counts = {3: Counter(g for t in texts for w in [["", "", *t.split()]] for g in zip(w, w[1:], w[2:]))}
    for order in (2, 1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    cuts = {k: _discounts([sum(n == m for n in counts[k].values()) for m in (1, 2, 3, 4)]) for k in counts}

    def prob(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        cut, follow = cuts[len(gram)], [n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]]
        if not follow:
            return prob(gram[1:])
        n = counts[len(gram)][gram]
        return (n - cut[min(n, 3)] + sum(cut[min(m, 3)] for m in follow) * prob(gram[1:])) / sum(follow)
    return prob


def test_perplexity_equals_plain_counts(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 12) % 50) for _ in range(60)]
    got = {r.doc_id: r.log_perplexity for r in measure(
        spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)).collect()}
    models = [kneser_ney([t for t in texts if half_of(t) != k]) for k in (0, 1)]
    for k, text in enumerate(texts):
        words = ["", "", *text.split()]
        first = [i for i in range(2, len(words)) if words[i] not in words[2:i]]
        assert got[k] == pytest.approx(-np.mean([np.log(models[half_of(text)](tuple(words[i - 2:i + 1]))) for i in first]))


def test_perplexity_rejects_junk_and_keeps_prose(spark):
    # Texts made up for the test: prose of common and rare words, invented words, menus, and lists of common words.
    rng = np.random.default_rng(5)
    weights = 1 / np.arange(1, 2001)
    prose = [" ".join(f"w{x}" for x in rng.choice(2000, 80, p=weights / weights.sum())) for _ in range(400)]
    junk = [" ".join(f"q{x}$$$" for x in rng.integers(0, 10**9, 60)) for _ in range(5)]
    junk += [" | ".join(f"m{x}" for x in rng.integers(0, 10**9, 60)) for _ in range(5)]
    junk += [" ".join(f"w{x}" for x in rng.permutation(14)) for _ in range(5)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    got = judge(docs).toPandas().set_index("doc_id").sort_index()
    assert not got.base_failed.any()
    assert got.kept[:400].mean() > 0.95 and not got.kept[400:].any()


def test_word_tokens_equal_the_library(spark):
    texts = ["Hello WÖRLD it's 2024!", "<|endoftext|>x<|startoftext|> y", "ΑΣ ΟΔΟΣ İ", "a\x1cb c", "", None, "antidisestablishment" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in tokenize(docs, tokenizer_file("word_bpe_49k.json"), decoded=True).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ["", "\\", "a\\\\", "### ", "\\### x: </turn>", "</turn>\\", "\\\\\\: \\"])
def test_escaping_is_reversible(text):
    # Texts made up to look like the template's control strings.
    assert unescape(escape(text)) == text


def test_loss_covers_assistant_texts_only(spark):
    # Turns made up for the test.
    turns = [(1, 2, "assistant", "yes </turn>"), (1, 1, "user", "really?"), (1, 3, "assistant", None), (None, None, None, "x")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    file = tokenizer_file("byte_bpe_50k.json")
    got = {r.conv_id: r for r in read_conversations(encode_turns(turns, file), file).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns, got[None].loss_chars) == (3, 11, 1, 0)


def test_targets_share_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got["a"] == 20 and got[None] == 0
    assert got["b"] == pytest.approx(295 / 3) and got["c"] == pytest.approx(590 / 3)


def test_mix_comes_near_its_targets(spark):
    rows = [(k, " ".join("w" * (k % 17)), f"s{k % 5 and 1}") for k in range(900)] + [(5, None, None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    plan = plan_mix(docs).toPandas()
    for _, rows in plan.groupby("source"):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 17
    assert plan.copies.between(0, 2).all() and mix_documents(docs).count() == plan.copies.sum()
    assert plan_mix(docs.limit(0)).count() == 0


def test_recurring_templates_go(spark):
    boiler = "Printed on {} May by the office of {} for all readers of this page"
    docs = [(k, f"own line number {'x' * k}\n" + boiler.format(k, "abc"[k % 3] * (k + 1))) for k in range(8)] + [(99, None)]
    got = {r.doc_id: r for r in drop_template_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_texts=6).collect()}
    assert all(got[k].n_dropped == 1 and got[k].text == f"own line number {'x' * k}" for k in range(8))
    assert (got[99].n_lines, got[99].text) == (0, "")


def dropped_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.n_dropped for r in drop_template_lines(docs).orderBy("doc_id").collect()]


def test_ordinary_short_lines_and_number_rows_stay(spark):
    rng = np.random.default_rng(7)
    common = ["the", "of", "and", "a"]
    texts = [f"And.\nThe of.\n{k} {k * 7} {k + 3} {k * k}\n" + "\n".join(" ".join(rng.choice(common, 3)) for _ in range(6))
             for k in range(60)]
    assert dropped_lines(spark, texts) == [0] * 60


def test_boilerplate_in_few_texts_goes(spark):
    line = "All rights to this page stay with the people who first wrote it down"
    own = [" ".join(f"w{c}{k:c}" for c in "abcdefgh") for k in range(200, 260)]
    assert dropped_lines(spark, [f"{o}\n{line}" if k < 6 else o for k, o in enumerate(own)]) == [1] * 6 + [0] * 54


def test_fields_lie_anywhere(spark):
    names, towns = ["Anna", "Ben", "Zoe", "Carl", "Dora"], ["Berlin", "Rome", "Oslo", "Bonn"]
    short = [f"Posted by {names[k % 5]} in {towns[k % 4]}" for k in range(19)] + ["Posted by Ute in Graz"]
    long = [f"Sent out by {n} to all of the readers who live near {t} this year" for n in names for t in towns]
    assert dropped_lines(spark, [f"{a}\n{b}" for a, b in zip(short, long)]) == [2] * 20


def test_versions_of_a_text_keep_their_lines(spark):
    # Six versions of one text, each with another changed line, among others that only share a boilerplate line.
    rng = np.random.default_rng(9)
    line = "All rights to this page stay with the people who first wrote it down"
    text = [" ".join(f"v{x}" for x in rng.integers(0, 10**6, 9)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(21)]
    versions = ["\n".join([*text[:k], text[k] + " changed", *text[k + 1:]]) for k in range(6)]
    others = ["\n".join(" ".join(rng.choice(list("klmnopqrstu"), 9)) + f" {c}" for c in "xyz") + f"\n{line}" for _ in range(12)]
    assert dropped_lines(spark, versions + others) == [0] * 6 + [1] * 12
