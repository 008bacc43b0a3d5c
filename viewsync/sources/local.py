"""The local play log: scoping and staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsync.config import RECONCILED_SECTIONS, STAGED_TYPES
from viewsync.schemas import VIEW_COLUMNS

TITLE_COLUMNS = ["grandparent_title", "parent_title", "title"]


def in_scope(sections=RECONCILED_SECTIONS, types=STAGED_TYPES) -> Column:
    """Plays of the reconciled sections and staged item types."""
    return F.col("library_section_id").isin(*sections) & F.col("metadata_type").isin(*types)


def scope_views(views: DataFrame, sections=RECONCILED_SECTIONS, types=STAGED_TYPES,
                accounts: DataFrame | None = None) -> DataFrame:
    """In-scope local plays, optionally of the accounts listed in ``accounts``."""
    scoped = views.filter(in_scope(sections, types)).select(*VIEW_COLUMNS)
    if accounts is not None:
        scoped = scoped.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    return scoped


def fill_titles(views: DataFrame) -> DataFrame:
    """NULL titles are stored as empty text in the staged copy."""
    return views.fillna("", subset=TITLE_COLUMNS)


def new_views(scoped: DataFrame, staged: DataFrame) -> DataFrame:
    """Scoped plays whose id is not staged yet (ids alone decide)."""
    return scoped.join(staged.select("id"), "id", "left_anti")


def stage_views(library: DataFrame, staged: DataFrame, sections=RECONCILED_SECTIONS,
                types=STAGED_TYPES) -> tuple[DataFrame, DataFrame]:
    """The next staged table and the rows it newly gained."""
    fresh = fill_titles(new_views(scope_views(library, sections, types), staged)).select(*VIEW_COLUMNS)
    return staged.select(*VIEW_COLUMNS).unionByName(fresh), fresh


def both_logs(library: DataFrame, staged: DataFrame, sections=RECONCILED_SECTIONS, types=STAGED_TYPES) -> DataFrame:
    """The play log and its staged copy in one table, for steps that change both: whole plays are shuffled once.

    ``in_log`` marks rows of the play log. ``in_copy`` marks what ``stage_views`` would hold: the rows of the copy,
    and plays in scope whose id it lacks.
    """
    rows = library.select(*VIEW_COLUMNS, F.lit(True).alias("in_log")).unionByName(
        staged.select(*VIEW_COLUMNS, F.lit(False).alias("in_log")))
    copied = F.col("id").isNotNull() & F.max(~F.col("in_log")).over(Window.partitionBy("id"))
    return rows.withColumn("in_copy", ~F.col("in_log") | (F.coalesce(in_scope(sections, types), F.lit(False)) & ~copied))


def staged_rows(both: DataFrame) -> DataFrame:
    """The staged copy within ``both_logs``."""
    filled = [F.when(F.col("in_log"), F.coalesce(c, F.lit(""))).otherwise(F.col(c)).alias(c) if c in TITLE_COLUMNS else F.col(c)
              for c in VIEW_COLUMNS]
    return both.filter("in_copy").select(*filled)
