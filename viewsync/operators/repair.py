"""Repairing the local log: corrected times, pruning and per-item rollups.

Each operator returns the next snapshot of a table (Parquet has no UPDATE or
DELETE); aggregates that feed a rollup are computed once per key and joined
back, never as correlated per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsync.config import RECONCILED_SECTIONS


def time_corrections(paired: DataFrame) -> DataFrame:
    """The ``paired`` candidates whose times differ, with the time to write back."""
    return paired.filter("time_diff != 0").select(
        "account_id", "local_id", "remote_id", F.col("local_time").alias("old_viewed_at"),
        F.col("remote_time").alias("new_viewed_at"), "time_diff")


def apply_corrections(views: DataFrame, corrections: DataFrame) -> DataFrame:
    """``viewed_at`` replaced for corrected ids; every other value unchanged."""
    fix = corrections.select(F.col("local_id").alias("id"), F.col("new_viewed_at").alias("_new"),
                             F.lit(True).alias("_fixed"))
    return views.join(fix, "id", "left").select(
        *[F.when(F.col("_fixed"), F.col("_new")).otherwise(F.col("viewed_at")).alias("viewed_at")
          if c == "viewed_at" else F.col(c) for c in views.columns])


def mark_doomed(views: DataFrame, pairs: DataFrame, accounts: DataFrame, sections=RECONCILED_SECTIONS) -> DataFrame:
    """``views`` with ``doomed``: unpaired plays of prunable accounts in the reconciled sections go.

    The plays that go are found from their ids and accounts; whole rows are shuffled once, by their own id.
    """
    reconciled = F.col("library_section_id").isin(*sections)
    unpaired = (views.filter(F.coalesce(reconciled, F.lit(True))).select("id", "account_id")
                .join(accounts.select("account_id"), "account_id", "left_semi")
                .join(pairs.select(F.col("local_id").alias("id")), "id", "left_anti")
                .groupBy("id").agg(F.collect_set("account_id").alias("_unpaired")))
    doomed = reconciled & F.coalesce(F.array_contains("_unpaired", F.col("account_id")), F.lit(False))
    return views.join(unpaired, "id", "left").select(*views.columns, doomed.alias("doomed"))


def prune_staged(staged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Staged plays that are part of a pair."""
    return staged.join(pairs.select(F.col("local_id").alias("id")).distinct(), "id", "left_semi")


def prunable_accounts(plays: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each of ``accounts`` with ``null_guid``: whether a play without guid is left there, NULL if no play is."""
    left = plays.groupBy("account_id").agg(F.max(F.col("guid").isNull()).alias("null_guid"))
    return accounts.select("account_id").distinct().join(left, "account_id", "left")


def _item_totals(settings: DataFrame, plays: DataFrame) -> DataFrame:
    """``settings`` with the number ``_n`` of plays of their item, NULL for none, and the ``_latest`` time."""
    totals = plays.filter(F.col("guid").isNotNull()).groupBy("account_id", "guid").agg(
        F.count("*").alias("_n"), F.max("viewed_at").alias("_latest"))
    return settings.join(totals, ["account_id", "guid"], "left")


def _prune(settings: DataFrame, plays: DataFrame, prunable: DataFrame) -> DataFrame:
    marked = _item_totals(settings.join(prunable.withColumn("_prunable", F.lit(True)), "account_id", "left"), plays)
    orphan = F.col("guid").isNotNull() & F.col("_n").isNull() & ~F.col("null_guid")
    doomed = F.coalesce("_prunable", F.lit(False)) & (F.col("null_guid").isNull() | orphan)
    return marked.filter(~doomed)


def prune_item_settings(settings: DataFrame, plays: DataFrame, prunable: DataFrame) -> DataFrame:
    """Rollups kept unless their prunable account has no play left for their item.

    With any NULL-guid play left in the account the row stays, since the item of
    that play is unknown. ``prunable`` is what ``prunable_accounts`` gives; once stored it is small enough to
    spare the rollups a shuffle by account.
    """
    return _prune(settings, plays, prunable).select(*settings.columns)


def repair_item_settings(settings: DataFrame, plays: DataFrame, prunable: DataFrame, last_viewed: bool = True,
                         view_count: bool = True) -> DataFrame:
    """``prune_item_settings``, then either refresh or both, from one count of the plays."""
    kept = _prune(settings, plays, prunable)
    values = ({"last_viewed_at": F.col("_latest")} if last_viewed else {}) | ({"view_count": _fresh_count()} if view_count else {})
    return kept.select(*[values.get(c, F.col(c)).alias(c) for c in settings.columns])


def last_viewed(views: DataFrame) -> DataFrame:
    """Latest play time per (account, item); NULL guid is its own group."""
    return views.groupBy("account_id", "guid").agg(F.max("viewed_at").alias("last_viewed_at"))


def view_counts(views: DataFrame) -> DataFrame:
    """Play count per (account, item), NULL times included."""
    return views.groupBy("account_id", "guid").agg(F.count("*").alias("plays"))


def _fresh_count() -> Column:
    # A window over the joined rows finds the keys that disagree, where joining them back would shuffle the rollups again.
    stale = F.max(F.col("view_count") != F.col("_n")).over(Window.partitionBy("account_id", "guid"))
    return F.when(stale, F.col("_n").cast("int")).otherwise(F.col("view_count"))


def refresh_view_count(settings: DataFrame, plays: DataFrame) -> DataFrame:
    """``view_count`` set to the play count where some rollup of the key disagrees.

    A key's rows change only when the key has plays and at least one of its rows
    holds a non-NULL count different from the play count; NULL-only keys and
    keys without plays keep their values.
    """
    counts = view_counts(plays.filter(F.col("guid").isNotNull())).withColumnRenamed("plays", "_n")
    joined = settings.join(counts, ["account_id", "guid"], "left")
    return joined.select(*[_fresh_count().alias(c) if c == "view_count" else F.col(c) for c in settings.columns])


def rollup_audit(settings: DataFrame, views: DataFrame) -> DataFrame:
    """Rollups whose stored count or last time disagrees with the play log."""
    actual = (views.filter(F.col("guid").isNotNull()).groupBy("account_id", "guid")
              .agg(F.count("*").alias("_n"), F.max("viewed_at").alias("_last")))
    j = settings.join(actual, ["account_id", "guid"], "left")
    actual_count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    differs = (~F.col("view_count").cast("bigint").eqNullSafe(actual_count)
               | ~F.col("last_viewed_at").eqNullSafe(F.col("_last")))
    return j.filter(differs).select(
        "id", "account_id", "guid", F.col("view_count").alias("stored_count"),
        actual_count.alias("actual_count"), F.col("last_viewed_at").alias("stored_last"),
        F.col("_last").alias("actual_last"))
