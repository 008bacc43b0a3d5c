"""Jobs of the reconciliation pass: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``. Jobs that
need pairing run the pairing rounds when called (their step stores live under
``spark.checkpoint.dir``) and return a lazily evaluated result.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_RUN_TS, DEFAULT_TZ, ReconcileConfig
from viewsync.functions import parse_guid as guid_parts
from viewsync.functions import to_local_time as wall_clock
from viewsync.functions import instant_seconds, ntz_literal, time_diff
from viewsync.functions import parse_watched_at as parse_text
from viewsync.operators import backfill, linking, pairing, repair
from viewsync.plans.context import Pass
from viewsync.schemas import REMOTE_EPISODE_COLUMNS, REMOTE_MOVIE_COLUMNS, VIEW_COLUMNS
from viewsync.session import scratch_path
from viewsync.sources import local, pages, remote
from viewsync.sources.sinks import StepStore, read_latest, write_snapshot
from viewsync.sources.tables import Tables


def _pass(spark, root, **cfg) -> Pass:
    return Pass(spark, root, ReconcileConfig(**cfg) if cfg else None, keys_only=True)


def _stored(table: DataFrame, table_dir: str | None, name: str) -> DataFrame:
    """``table`` as the next snapshot under ``table_dir``, read back from there."""
    spark = table.sparkSession
    return spark.read.parquet(write_snapshot(table, table_dir or scratch_path(spark, name)))


def _ingest(spark: SparkSession, root: str, kind: str, run_ts: dt.datetime, table_dir: str | None) -> DataFrame:
    """Land the plays of one kind into the table under ``table_dir``, whose stored rows stay as they are."""
    flatten, land, history = {"movies": (remote.flatten_movies, remote.land_movies, "movie_history"),
                              "episodes": (remote.flatten_episodes, remote.land_episodes, "episode_history")}[kind]
    table_dir = table_dir or scratch_path(spark, f"remote_{kind}")
    t = Tables(spark, root)
    plays = pages.decode_pages(t.history_pages).plays
    landed = _stored(land(t.read(history), plays, run_ts, read_latest(spark, table_dir)), table_dir, kind)
    delivered = flatten(t.read(history)).unionByName(flatten(plays.filter(F.col("kind") == kind)))
    write_snapshot(remote.unreadable_watched_at(delivered), f"{table_dir}/unreadable")
    return landed


# ---- ingest --------------------------------------------------------------------------------

def parse_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per play element of every landed page (invalid pages and elements quarantined)."""
    decoded = pages.decode_pages(Tables(spark, root).history_pages)
    return pages.page_play_rows(decoded.plays)


def history_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Pages and elements that are not valid plays, with the reason."""
    decoded = pages.decode_pages(Tables(spark, root).history_pages)
    bad_pages = decoded.bad_pages.select("page_id", F.lit(None).cast("int").alias("position"),
                                         "account_id", "kind", "reason")
    return bad_pages.unionByName(decoded.bad_elements.select(
        "page_id", F.col("position").cast("int"), "account_id", "kind", "reason"))


def ingest_remote_movies(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                         table_dir: str | None = None) -> DataFrame:
    """The remote movie table with the plays that history rows and movie pages deliver.

    It is written as the next snapshot under ``table_dir``; only plays absent from the one before are added.
    ``unreadable`` beside it counts, per account, the deliveries whose time can't be read.
    """
    return _ingest(spark, root, "movies", run_ts, table_dir).select(*REMOTE_MOVIE_COLUMNS)


def ingest_remote_episodes(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                           table_dir: str | None = None) -> DataFrame:
    """The remote episode table with what history rows and episode pages deliver, stored like the movie table."""
    return _ingest(spark, root, "episodes", run_ts, table_dir).select(*REMOTE_EPISODE_COLUMNS)


def parse_watched_at(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct delivered (id, watched_at text) with its parsed UTC time."""
    t = Tables(spark, root)
    raw = (t.movie_history.select("id", F.col("watched_at").alias("raw"))
           .unionByName(t.episode_history.select("id", F.col("watched_at").alias("raw"))).distinct())
    ts = parse_text("raw")
    return raw.select("id", "raw", ts.alias("watched_at"), ts.isNotNull().alias("valid"))


def merge_remote_batch(spark: SparkSession, root: str,
                       cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                       run_ts: dt.datetime = DEFAULT_RUN_TS, table_dir: str | None = None) -> DataFrame:
    """Merge the movie plays received at or after ``cutoff`` into the table landed before it.

    The merged table is written as the next snapshot under ``table_dir`` and read back from there.
    """
    t = Tables(spark, root)
    cut = calendar.timegm(cutoff.timetuple())
    received = instant_seconds("received_at")
    before = t.movie_history.filter(received < cut)
    batch = t.movie_history.filter(received >= cut)
    existing = remote.land_movies(before, None, cutoff)
    merged = remote.land_movies(batch, None, run_ts, existing=existing)
    return _stored(merged, table_dir, "remote_movies").select("id", "account_id", "title", "watched_at", "date_added")


def stage_local_views(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The next staged table, written under ``table_dir``: stored rows plus in-scope plays not staged yet."""
    t = Tables(spark, root)
    return _stored(local.stage_views(t.library_views, t.staged_views)[0], table_dir, "staged_views")


# ---- functions over plays ------------------------------------------------------------------

def parse_guid(spark: SparkSession, root: str) -> DataFrame:
    """Agent, key and query flag of every local play's guid."""
    return Tables(spark, root).library_views.select("id", "account_id", *guid_parts("guid"))


def build_key(spark: SparkSession, root: str) -> DataFrame:
    """The primary and TMDB catalog search keys of every remote play."""
    p = _pass(spark, root)
    keyed = backfill.keyed_events(p.remote_movies, p.remote_episodes)
    kinds = p.remote_plays.select(F.col("id").alias("remote_id"), "kind")
    return keyed.join(kinds, "remote_id").select("account_id", "remote_id", "kind",
                                                 "primary_key", "tmdb_key")


def to_local_time(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every remote play's UTC time as wall clock in ``tz``."""
    p = _pass(spark, root)
    plays = p.remote_plays.filter(F.col("watched_at").isNotNull())
    local_time = wall_clock("watched_at", tz)
    return plays.select(F.col("id").alias("remote_id"), "watched_at", local_time.alias("local_time"),
                        time_diff(F.col("watched_at"), local_time).cast("int")
                        .alias("offset_seconds"))


def dst_ambiguous_plays(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Remote plays in the repeated autumn hour; occurrence 1 is the daylight reading."""
    p = _pass(spark, root)
    w = F.col("watched_at")
    here = wall_clock(w, tz)
    earlier = wall_clock(F.timestamp_add("HOUR", F.lit(-1), w), tz)
    later = wall_clock(F.timestamp_add("HOUR", F.lit(1), w), tz)
    plays = p.remote_plays.filter(w.isNotNull())
    return (plays.select(F.col("id").alias("remote_id"), "account_id", "watched_at",
                         here.alias("local_time"),
                         F.when(here == later, F.lit(1)).when(here == earlier, F.lit(2))
                         .alias("occurrence"))
            .filter(F.col("occurrence").isNotNull()))


# ---- linking -------------------------------------------------------------------------------

def link_candidates(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every staged local play with each remote play of the same title and account."""
    p = _pass(spark, root, tz=tz)
    return linking.link_candidates(p.staged, p.remote_movies, p.remote_episodes, tz)


def match_movies(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return linking.match_movies(p.scoped_views, p.remote_movies)


def match_episodes(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return linking.match_episodes(p.scoped_views, p.remote_episodes)


def classify_candidates(spark: SparkSession, root: str) -> DataFrame:
    return linking.classify_candidates(_pass(spark, root).candidates)


def unlinked_local_plays(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return linking.unlinked_local_plays(p.scoped_views, p.remote_movies, p.remote_episodes)


def agent_mix(spark: SparkSession, root: str) -> DataFrame:
    return linking.agent_mix(local.scope_views(Tables(spark, root).library_views))


def tmdb_collisions(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return linking.tmdb_collisions(p.remote_movies, p.remote_episodes)


# ---- pairing -------------------------------------------------------------------------------

def _pair(spark: SparkSession, root: str, pairs: str, run_dir: str | None, table_dir: str | None) -> DataFrame:
    """The new pairs, appended to the stored ones in the next snapshot of the pairs table."""
    p = Pass(spark, root, store=StepStore(spark, run_dir or scratch_path(spark, "pass")), keys_only=True)
    new = getattr(p, pairs)
    added = new.select("remote_id", "local_id", "account_id", ntz_literal(p.config.run_ts).alias("date_added"))
    _stored(p.prior_pairs.select(*added.columns).unionByName(added), table_dir, "pairs")
    return new


def pair_exact(spark: SparkSession, root: str, run_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Plays whose times agree to the second, paired one-to-one and appended to the table under ``table_dir``."""
    return _pair(spark, root, "exact_pairs", run_dir, table_dir)


def pair_greedy(spark: SparkSession, root: str, run_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """The full one-to-one pairing: equal times first, then the nearest ones, title by title.

    A stopped call given the same ``run_dir`` goes on from its finished steps. New pairs are appended to the
    pairs table under ``table_dir``.
    """
    return _pair(spark, root, "new_pairs", run_dir, table_dir).select("account_id", "local_id", "remote_id", "time_diff", "exact")


def open_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates still pairable after the exact pass."""
    p = _pass(spark, root)
    taken = p.prior_pairs.select("local_id", "remote_id").unionByName(
        p.exact_pairs.select("local_id", "remote_id"))
    return pairing.open_candidates(*p.shared_plays, taken)


def rank_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each account's open candidates numbered in the greedy walk's order."""
    return pairing.rank_candidates(open_candidates(spark, root))


def time_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose times differ, with the remote time in local wall clock to write back."""
    return _pass(spark, root).corrections


def apply_corrections(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The local play log with corrected times, written under ``table_dir``; ``staged`` there is the corrected staged copy."""
    p = _pass(spark, root)
    table_dir = table_dir or scratch_path(spark, "library_views")
    logs = p.store.get_or_put("corrected_logs", lambda: p.corrected_logs)
    write_snapshot(local.staged_rows(logs), f"{table_dir}/staged")
    return _stored(logs.filter("in_log").select(*VIEW_COLUMNS), table_dir, "library_views")


def prune_views(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The corrected local log minus unpaired plays of prunable accounts in reconciled sections."""
    return _stored(_pass(spark, root).pruned_views, table_dir, "library_views").select(
        "id", "account_id", "guid", "metadata_type", "library_section_id", "title", "viewed_at")


def pruned_plays(spark: SparkSession, root: str) -> DataFrame:
    """The change set of prune_views: every local play the pruning deletes, all columns."""
    return _pass(spark, root).deleted_views


def prune_staged(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The corrected staged copy restricted to paired plays, written under ``table_dir``."""
    return _stored(_pass(spark, root).pruned_staged, table_dir, "staged_views").select("id", "account_id", "guid", "viewed_at")


def prune_item_settings(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The rollups whose item still has plays after pruning, written under ``table_dir``."""
    return _stored(_pass(spark, root).pruned_settings, table_dir, "item_settings").select(
        "id", "account_id", "guid", "view_count", "last_viewed_at")


def last_viewed(spark: SparkSession, root: str) -> DataFrame:
    return repair.last_viewed(Tables(spark, root).library_views)


def view_counts(spark: SparkSession, root: str) -> DataFrame:
    return repair.view_counts(Tables(spark, root).library_views)


def refresh_last_viewed(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The kept rollups with the last play times of the pruned log, written under ``table_dir``."""
    p = _pass(spark, root)
    return _stored(p.refreshed_settings(view_count=False), table_dir, "item_settings").select(
        "id", "account_id", "guid", "last_viewed_at")


def refresh_view_count(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The kept rollups with the play counts of the pruned log, written under ``table_dir``."""
    p = _pass(spark, root)
    return _stored(p.refreshed_settings(last_viewed=False), table_dir, "item_settings").select(
        "id", "account_id", "guid", "view_count")


def rollup_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repair.rollup_audit(t.item_settings, t.library_views)


# ---- backfill ------------------------------------------------------------------------------

def exclude_ignored(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return p.kept_episodes.select("account_id", F.col("id").alias("remote_id"), "show_tvdb",
                                  "season", "episode", "watched_at")


def keyed_events(spark: SparkSession, root: str) -> DataFrame:
    return _pass(spark, root).keyed_events


def find_missing_plays(spark: SparkSession, root: str) -> DataFrame:
    return _pass(spark, root).missing_plays.select("account_id", "remote_id", "primary_key",
                                                   "tmdb_key", "watched_at")


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    return backfill.build_catalog(Tables(spark, root).library_items).select(
        "item_id", "guid", "library_section_id", "metadata_type", "title", "in_scope")


def match_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _pass(spark, root).catalog_matches.select("account_id", "remote_id", "item_id", "guid",
                                                     "watched_at")


def catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    p = _pass(spark, root)
    return backfill.catalog_gaps(p.missing_plays, p.catalog_matches).select(
        "account_id", "remote_id", "primary_key", "tmdb_key", "watched_at")


def backfill_views(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   table_dir: str | None = None) -> DataFrame:
    """One new local play per catalog match; the play log with them is written under ``table_dir``."""
    p = _pass(spark, root, run_ts=run_ts)
    _stored(p.tables.library_views.select(*VIEW_COLUMNS).unionByName(backfill.as_view_rows(p.backfilled)), table_dir, "library_views")
    return p.backfilled
