"""From raw documents to token ids, in stages that each write what they keep.

Documents that the quality classifier rejects go first, then exact copies, then all but one
document of each group of near copies. The rest is mixed to the source weights and encoded.

Every stage takes null texts as empty ones, null sources and languages as values of their own, and an empty
table as one without results. Columns beside those of the documents are carried along, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewsync.llm import bpe, exact_dedup, near_dedup, quality_classifier, source_mix
from viewsync.session import scratch_path
from viewsync.sources.sinks import StepStore


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the cut learnt from the labels; without labels of both kinds, none."""
    return quality_classifier.keep_good(
        docs, quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each distinct text; runs of white space count as one space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles; all without words stay."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights; sources without words go."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, none for an empty one; repeated rows stay repeated."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's output is written before the next reads it.

    A stopped run that is started again with the same ``folder`` on shared storage goes on behind its last
    finished stage.
    """
    store = StepStore(spark, folder or scratch_path(spark, "corpus_pipeline"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.get_or_put(name, lambda: stage(spark, docs, sf_dir))
    return docs
