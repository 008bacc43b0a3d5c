"""Jobs on what whole runs change: write-back lists, doubtful deletions, new rollups, later runs."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_RUN_TS, ReconcileConfig
from viewsync.functions import format_time, instant_seconds, ntz_literal, to_local_time
from viewsync.operators import reports
from viewsync.operators.pairing import rank_within
from viewsync.plans.pipeline import RunResult, reconcile
from viewsync.schemas import ITEM_SETTINGS
from viewsync.session import scratch_path
from viewsync.sources.releases import Releases
from viewsync.sources.sinks import write_snapshot
from viewsync.sources.tables import Tables

# Library section of the plays that each kind of remote history page covers.
KIND_OF_SECTION = {1: "movies", 2: "episodes"}


def _run(spark: SparkSession, root: str, run_dir: str | None) -> RunResult:
    return reconcile(spark, root, run_dir or scratch_path(spark, "run"))


def _row_changes(before: DataFrame, after: DataFrame, delete: str, add: str | None,
                 updates: dict[str, tuple]) -> DataFrame:
    """One row per deletion, addition and changed value between two states of a table keyed by ``id``.

    ``updates`` maps a column to the name of its change and the function that writes it as text.
    """
    columns = ["account_id", "guid", *updates]
    both = (before.select("id", F.struct(*columns).alias("old"))
            .join(after.select("id", F.struct(*columns).alias("new")), "id", "full"))
    gone, fresh = F.col("new").isNull(), F.col("old").isNull()

    def change(when, name: str, row_id, side: str, value):
        return F.when(when, F.struct(F.lit(name).alias("change"), row_id.cast("bigint").alias("row_id"),
                                     F.col(side)["account_id"].alias("account_id"), F.col(side)["guid"].alias("guid"),
                                     value.cast("string").alias("new_value")))

    changes = [change(gone, delete, F.col("id"), "old", F.lit(None))]
    for column, (name, as_text) in updates.items():
        new, old = F.col("new")[column], F.col("old")[column]
        changes.append(change(~gone & ~fresh & ~new.eqNullSafe(old), name, F.col("id"), "new", as_text(new)))
    if add is not None:
        column, (_, as_text) = next(iter(updates.items()))
        changes.append(change(fresh, add, F.lit(None), "new", as_text(F.col("new")[column])))
    return both.select(F.explode(F.filter(F.array(*changes), lambda c: c.isNotNull())).alias("c")).select("c.*")


def write_back_changes(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Every change of a run to the play log and the rollups, to apply to the media server while it is idle."""
    final = _run(spark, root, run_dir).tables
    before = Tables(spark, root)
    plays = _row_changes(before.library_views, final["library_views"], "delete_play", "add_play",
                         {"viewed_at": ("set_viewed_at", format_time)})
    rollups = _row_changes(before.item_settings, final["item_settings"], "delete_rollup", None,
                           {"last_viewed_at": ("set_last_viewed_at", format_time),
                            "view_count": ("set_view_count", lambda c: c)})
    return plays.unionByName(rollups)


def unsafe_deletions(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Plays a run deletes where the account's remote history starts later or lacks pages."""
    run = _run(spark, root, run_dir)
    kind = F.lit(None).cast("string")
    for section, name in KIND_OF_SECTION.items():
        kind = F.when(F.col("library_section_id") == section, F.lit(name)).otherwise(kind)
    views = run.first.tables.library_views
    deleted = views.join(run.tables["library_views"].select("id"), "id", "left_anti").select(
        F.col("id").alias("local_id"), "account_id", kind.alias("kind"), "guid", "viewed_at")

    starts = (run.first.remote_plays
              .groupBy("account_id", F.concat("kind", F.lit("s")).alias("kind"))
              .agg(F.min(to_local_time("watched_at", run.first.config.tz)).alias("_start")))
    pages = run.first.tables.history_pages
    unreadable = (pages.join(run.first.decoded.bad_pages.select("page_id", F.lit(True).alias("_bad")), "page_id", "left")
                  .groupBy("account_id", "kind", "page").agg(F.count("*").alias("_copies"), F.count("_bad").alias("_bad"))
                  .filter("_copies = _bad"))
    incomplete = (reports.page_gaps(pages).select("account_id", "kind")
                  .unionByName(unreadable.select("account_id", "kind")).distinct()
                  .withColumn("_incomplete", F.lit(True)))
    early = F.col("_start").isNull() | F.coalesce(F.col("viewed_at") < F.col("_start"), F.lit(False))
    return (deleted.join(starts, ["account_id", "kind"], "left").join(incomplete, ["account_id", "kind"], "left")
            .select("local_id", "account_id", "kind", "guid", "viewed_at", early.alias("before_history"),
                    F.coalesce("_incomplete", F.lit(False)).alias("pages_missing"))
            .filter("before_history OR pages_missing"))


def create_watched_rollups(spark: SparkSession, root: str, run_dir: str | None = None,
                           table_dir: str | None = None) -> DataFrame:
    """Rollups for backfilled items that have none, so that the media server shows them as watched.

    The rollup table with the new rows is written as the next snapshot under ``table_dir``.
    """
    run = _run(spark, root, run_dir)
    before = Tables(spark, root)
    known = before.library_views.select("id", F.lit(True).alias("_known"))
    items = (run.tables["library_views"].join(known, "id", "left").groupBy("account_id", "guid")
             .agg(F.count("*").alias("view_count"), F.max("viewed_at").alias("last_viewed_at"),
                  F.count("_known").alias("_known"))
             .filter("_known < view_count").drop("_known"))
    missing = items.join(before.item_settings.select("account_id", "guid"), ["account_id", "guid"], "left_anti")
    missing = run.first.store.get_or_put("new_rollups", lambda: missing)

    top = before.item_settings.agg(F.max("id")).first()[0] or 0
    numbered = rank_within(missing, [], [F.col("account_id"), F.col("guid")], name="_n")
    values = {"id": F.lit(top) + F.col("_n"), "updated_at": ntz_literal(run.first.config.run_ts)}
    rows = numbered.select(*[
        values.get(f.name, F.col(f.name) if f.name in missing.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ITEM_SETTINGS.fields])
    write_snapshot(run.tables["item_settings"].unionByName(rows), table_dir or scratch_path(spark, "item_settings"))
    return missing.select("account_id", "guid", "view_count", "last_viewed_at")


def _regular_runs(spark: SparkSession, root: str, cutoff: dt.datetime, run_ts: dt.datetime, run_dir: str) -> Releases:
    """A run on what arrived before ``cutoff`` (UTC) and a later run on the rest, each published as a release.

    The second run starts from the tables that the first one stored and lands only new deliveries.
    """
    everything, releases = Tables(spark, root), Releases(spark, f"{run_dir}/releases")
    cut = calendar.timegm(cutoff.timetuple())
    arrivals = {"movie_history": "received_at", "episode_history": "received_at", "history_pages": "fetched_at"}

    def arrived(later: bool) -> dict[str, DataFrame]:
        return {name: everything.read(name).filter((instant_seconds(column) >= cut) == F.lit(later))
                for name, column in arrivals.items()}

    first = reconcile(spark, root, f"{run_dir}/first", ReconcileConfig(run_ts=cutoff),
                      everything.with_overrides(**arrived(False)), releases=releases).tables
    stored = {name: first[name] for name in ("remote_movies", "remote_episodes", "library_views", "staged_views",
                                             "prior_pairs", "item_settings")}
    reconcile(spark, root, f"{run_dir}/second", ReconcileConfig(run_ts=run_ts),
              everything.with_overrides(**arrived(True), **stored), releases=releases)
    return releases


def _log_by_run(spark: SparkSession, root: str, releases: Releases) -> DataFrame:
    """The current play log with each play's remote play and the number of the run that added it."""
    first, now = (releases.read(release) for release in (releases.all()[0], releases.latest()))
    original = Tables(spark, root).library_views.select("id", F.lit(True).alias("_original"))
    after_first = first["library_views"].select("id", F.lit(True).alias("_first"))
    pairs = now["prior_pairs"].select(F.col("local_id").alias("id"), "remote_id")
    added_in = F.when(F.col("_first").isNull(), F.lit(2)).when(F.col("_original").isNull(), F.lit(1))
    return (now["library_views"].join(after_first, "id", "left").join(original, "id", "left")
            .join(pairs, "id", "left")
            .select("account_id", F.when(added_in.isNull(), F.col("id")).alias("local_id"), "remote_id", "guid",
                    "viewed_at", added_in.alias("backfilled_in")))


def reconcile_new_history(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                          run_ts: dt.datetime = DEFAULT_RUN_TS, run_dir: str | None = None) -> DataFrame:
    """The local play log after a run at ``cutoff`` (UTC) and a later run on what arrived since."""
    return _log_by_run(spark, root, _regular_runs(spark, root, cutoff, run_ts, run_dir or scratch_path(spark, "regular")))


def undo_last_run(spark: SparkSession, root: str, accounts: tuple[int, ...] = (1,), cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                  run_ts: dt.datetime = DEFAULT_RUN_TS, run_dir: str | None = None) -> DataFrame:
    """The local play log once the later of two runs is undone for ``accounts``; others stay as it left them."""
    releases = _regular_runs(spark, root, cutoff, run_ts, run_dir or scratch_path(spark, "undo"))
    releases.undo_last_run(tuple(accounts))
    return _log_by_run(spark, root, releases)
