"""Jobs on plays that identifiers don't link, and on the clock that local times are written in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.functions import ntz_literal
from viewsync.operators import linking, unlinked
from viewsync.plans.context import Pass
from viewsync.session import scratch_path
from viewsync.sources.sinks import write_snapshot

#: Zones that servers are commonly set to.
ZONES = ("America/New_York", "America/Chicago", "America/Denver", "America/Los_Angeles", "UTC", "Europe/London", "Europe/Berlin",
         "Asia/Tokyo", "Australia/Sydney")


def _rescued(p: Pass) -> DataFrame:
    return p.store.get_or_put("rescued", lambda: unlinked.pair_by_title(
        p.staged, p.tables.library_items, p.remote_movies, p.remote_episodes, p.shared_plays[1], p.all_pairs, p.config.tz))


def rescue_unlinked_plays(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Pairs by title of plays that no identifier links, so that a run corrects rather than deletes them.

    The pairs table with them is written as the next snapshot under ``table_dir``.
    """
    p = Pass(spark, root)
    rescued = _rescued(p)
    pairs = p.all_pairs.unionByName(rescued.select("account_id", "local_id", "remote_id"))
    stamped = pairs.join(p.prior_pairs.select("local_id", "date_added"), "local_id", "left").withColumn(
        "date_added", F.coalesce("date_added", ntz_literal(p.config.run_ts)))
    write_snapshot(stamped, table_dir or scratch_path(spark, "pairs"))
    return rescued


def plays_to_upload(spark: SparkSession, root: str, refused_dir: str | None = None) -> DataFrame:
    """Viewings that only the local log holds, to add to the remote history before a run deletes them.

    Unpaired plays that can't be uploaded are written with the reason under ``refused_dir``.
    """
    p = Pass(spark, root)
    pairs = p.all_pairs.select("local_id").unionByName(_rescued(p).select("local_id"))
    viewings, refused = unlinked.local_viewings(p.scoped_views, pairs, p.config.tz)
    write_snapshot(refused, refused_dir or scratch_path(spark, "not_uploaded"))
    return viewings


def infer_server_zones(spark: SparkSession, root: str, zones: tuple[str, ...] = ZONES) -> DataFrame:
    """How well each account's local play times fit the clocks of ``zones``, and which fits best."""
    p = Pass(spark, root)
    return unlinked.zone_agreement(p.scoped_views, linking.remote_aliases(p.remote_movies, p.remote_episodes), tuple(zones))
