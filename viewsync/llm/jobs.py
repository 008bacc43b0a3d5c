"""The operators over whole tables; every job takes ``(spark, root)``, the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.llm import bpe, chat_format, exact_dedup, line_templates, near_dedup, page_text, quality_classifier, quality_rules, repeated_spans, secret_scan, source_mix


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another text exactly, and which of each group stays."""
    return exact_dedup.mark_copies(_documents(spark, root))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.plan_mix(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, access keys and other credentials."""
    return secret_scan.scan(_documents(spark, root))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = bpe.tokenize(_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and report what each one reads back as."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat_format.read_conversations(chat_format.encode_turns(turns, tokenizer), tokenizer)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents text statistics and perplexity bands reject."""
    return quality_rules.judge(_documents(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, learnt from the labelled ones."""
    docs = _documents(spark, root)
    model = quality_classifier.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_classifier.score(docs, model)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.group_copies(_documents(spark, root), shingle_words=3, percent=85).drop("text_key")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    return repeated_spans.cut_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def template_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that follow a template which recurs across them."""
    return line_templates.drop_template_lines(_documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and what else its site repeats."""
    return page_text.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
