"""Report jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_TZ
from viewsync.functions import parse_watched_at, to_local_time
from viewsync.operators import pairing, reports
from viewsync.operators.linking import LINK, linked_remote, paired_candidates
from viewsync.operators.graph import connected_components
from viewsync.plans.context import Pass
from viewsync.sources.local import in_scope
from viewsync.sources.sinks import StepStore, first_per_key
from viewsync.sources.tables import Tables
from viewsync.session import scratch_path


def title_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Remote plays and distinct viewers per title."""
    return reports.title_play_counts(Pass(spark, root, store_landed=False).remote_with_kind())


def top_titles_per_account(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each account's ``k`` most-played titles."""
    return reports.top_titles_per_account(Pass(spark, root, store_landed=False).remote_with_kind(), k)


def rewatch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Titles an account watched more than once."""
    return reports.rewatch_counts(Pass(spark, root, store_landed=False).remote_with_kind())


def remote_only_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles watched remotely that the library catalog lacks, per account."""
    p = Pass(spark, root)
    return reports.remote_only_titles(p.remote_movies, p.remote_episodes, p.catalog)


def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per account."""
    return reports.approx_distinct_titles(Pass(spark, root).remote_with_kind())


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """The most-played titles (above a tenth of a percent of all plays)."""
    return reports.approx_top_titles(Pass(spark, root).remote_with_kind())


def approx_drift_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of absolute drift among new pairs, per account."""
    pairs = Pass(spark, root).new_pairs.withColumn("_abs", F.abs("time_diff"))
    return reports.approx_quantiles(pairs, ["account_id"], "_abs")


def monthly_account_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account and New York month: remote plays, paired plays and their share."""
    p = Pass(spark, root)
    plays = p.remote_plays.filter(F.col("watched_at").isNotNull())
    paired = p.all_pairs.select(F.col("remote_id").alias("id"), F.lit(1).alias("_paired"))
    month = F.trunc(F.to_date(to_local_time("watched_at", p.config.tz)), "month")
    return (plays.join(paired, "id", "left").groupBy("account_id", month.alias("month"))
            .agg(F.count("*").alias("remote_plays"),
                 F.count("_paired").alias("paired"))
            .withColumn("paired_share", F.col("paired") / F.col("remote_plays")))


def title_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identifier strings of different systems joined when they co-occur on a play."""
    p = Pass(spark, root)
    m = p.remote_movies.select(F.array(
        *[F.concat(F.lit(f"{s}:"), F.col(s)) for s in ("trakt", "imdb", "tmdb")]).alias("n"))
    e = p.remote_episodes.select(F.array(
        *[F.concat(F.lit(f"{s}:"), F.col(s)) for s in ("show_trakt", "show_tvdb", "show_imdb",
                                                       "show_tmdb")]).alias("n"))
    nodes_per_play = m.unionByName(e).select(F.filter("n", lambda x: x.isNotNull()).alias("n"))
    nodes_per_play = nodes_per_play.filter(F.size("n") > 0)
    edges = (nodes_per_play.select(F.col("n")[0].alias("a"), F.explode("n").alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    nodes = nodes_per_play.select(F.explode("n").alias("node")).distinct()
    comps = connected_components(nodes, edges, StepStore(spark, scratch_path(spark, "clusters")))
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select("node", F.col("component").alias("cluster"), "size")


def local_only_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with local plays but no remote history (never pruned)."""
    p = Pass(spark, root, store_landed=False)
    views = p.tables.library_views
    return (views.join(p.remote_accounts, "account_id", "left_anti").groupBy("account_id")
            .agg(F.count("*").alias("local_plays"),
                 F.sum(in_scope().cast("int")).cast("bigint").alias("in_scope_local"),
                 F.max("viewed_at").alias("last_viewed_at")))


def account_scope(spark: SparkSession, root: str) -> DataFrame:
    """Per account: remote and local log sizes and whether pruning may touch it."""
    p = Pass(spark, root, store_landed=False)
    r = p.remote_plays.groupBy("account_id").agg(F.count("*").alias("remote_plays"))
    r = r.select("account_id", "remote_plays", F.lit(0).cast("bigint").alias("local_plays"),
                 F.lit(0).cast("bigint").alias("in_scope_local"))
    loc = p.tables.library_views.groupBy("account_id").agg(
        F.count("*").alias("local_plays"), F.sum(in_scope().cast("int")).cast("bigint")
        .alias("in_scope_local"))
    loc = loc.select("account_id", F.lit(0).cast("bigint").alias("remote_plays"), "local_plays",
                     "in_scope_local")
    return (r.unionByName(loc).groupBy("account_id")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("remote_plays", "local_plays", "in_scope_local")])
            .withColumn("prunable", F.col("remote_plays") >= 1))


def show_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per account and show: plays, distinct regular episodes, first and last watch."""
    return reports.show_progress(Pass(spark, root, store_landed=False).remote_episodes)


def daily_activity(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Plays per account and local calendar day, remote beside local."""
    p = Pass(spark, root, store_landed=False)
    return reports.daily_activity(p.remote_plays, p.tables.library_views, tz)


def watch_sessions(spark: SparkSession, root: str, gap_seconds: int = 14400) -> DataFrame:
    """Viewing sessions per account, split at gaps longer than ``gap_seconds``."""
    return reports.watch_sessions(Pass(spark, root).remote_plays, gap_seconds)


def duplicate_local_plays(spark: SparkSession, root: str) -> DataFrame:
    """Local plays logged again within two seconds of the previous play of the item."""
    return reports.duplicate_local_plays(Tables(spark, root).library_views)


def drift_by_account(spark: SparkSession, root: str) -> DataFrame:
    """How far local times were from remote times among the new pairs, per account."""
    return reports.drift_by_account(Pass(spark, root).new_pairs)


def drift_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Median signed drift per playback device among new pairs."""
    p = Pass(spark, root)
    dev = p.staged.select(F.col("id").alias("local_id"), "device_id")
    return reports.drift_by_device(p.new_pairs.join(dev, "local_id"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per account and watch month: plays and those that landed over a week late."""
    t = Tables(spark, root)
    rows = (t.movie_history.select("id", "account_id", "watched_at", "received_at")
            .unionByName(t.episode_history.select("id", "account_id", "watched_at", "received_at")))
    first = first_per_key(rows, ["id"], ["received_at", F.xxhash64("account_id", "watched_at")])
    first = first.withColumn("watched_at", parse_watched_at("watched_at"))
    return reports.late_arrivals(first)


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Page numbers missing below the highest landed page, per account and kind."""
    return reports.page_gaps(Tables(spark, root).history_pages)


def staged_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staged plays whose local row changed or vanished since staging."""
    t = Tables(spark, root)
    return reports.staged_drift(t.staged_views, t.library_views)


def remote_replay_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Remote play ids delivered more than once with differing content."""
    t = Tables(spark, root)
    return (reports.remote_replay_conflicts(t.movie_history, "movie")
            .unionByName(reports.remote_replay_conflicts(t.episode_history, "episode")))


def sample_pairs_for_review(spark: SparkSession, root: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of up to ``k`` new pairs per account."""
    return reports.sample_per_account(Pass(spark, root).new_pairs, k, seed)


def null_time_plays(spark: SparkSession, root: str) -> DataFrame:
    """Staged plays without a time, with how many remote plays they link to."""
    p = Pass(spark, root)
    nulls = p.staged.filter(F.col("viewed_at").isNull()).select(
        F.col("id").alias("local_id"), "account_id", "guid")
    linked = p.linked_plays.groupBy(*LINK).agg(F.countDistinct("remote_id").alias("linked_remote"))
    links = p.local_plays.filter(F.col("local_time").isNull()).join(linked, LINK).select("local_id", "linked_remote")
    return nulls.join(links, "local_id", "left").select(
        "local_id", "account_id", "guid",
        F.coalesce("linked_remote", F.lit(0)).cast("bigint").alias("linked_remote"))


def reconciled_history(spark: SparkSession, root: str) -> DataFrame:
    """Every remote play with its paired local play, if any."""
    p = Pass(spark, root)
    plays = p.remote_with_kind()
    pairs = p.all_pairs.select("remote_id", "local_id")
    views = p.tables.library_views.select(F.col("id").alias("local_id"),
                                          F.col("viewed_at").alias("local_viewed_at"))
    return (plays.join(pairs, "remote_id", "left").join(views, "local_id", "left")
            .select("account_id", "remote_id", "kind", "title", "watched_at",
                    to_local_time("watched_at", p.config.tz).alias("remote_local_time"),
                    "local_id", "local_viewed_at"))


def unpaired_remote_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per account: remote plays, paired, unpaired, and unpaired without any candidate."""
    p = Pass(spark, root)
    paired = p.all_pairs.select(F.col("remote_id").alias("id"), F.lit(1).alias("_paired"))
    linked = linked_remote(*p.shared_plays).select(F.col("remote_id").alias("id"), F.lit(1).alias("_linked"))
    j = p.remote_plays.join(paired, "id", "left").join(linked, "id", "left")
    unpaired = F.col("_paired").isNull()
    return j.groupBy("account_id").agg(
        F.count("*").alias("remote_plays"), F.count("_paired").alias("paired"),
        F.sum(unpaired.cast("int")).cast("bigint").alias("unpaired"),
        F.sum((unpaired & F.col("_linked").isNull()).cast("int")).cast("bigint").alias("no_candidate"))


def pair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored pairs whose local or remote play is gone or belongs to another account."""
    p = Pass(spark, root)
    loc = p.tables.library_views.select(F.col("id").alias("local_id"),
                                        F.col("account_id").alias("_lacct"))
    rem = p.remote_plays.select(F.col("id").alias("remote_id"), F.col("account_id").alias("_racct"))
    j = p.prior_pairs.join(loc, "local_id", "left").join(rem, "remote_id", "left")
    lm = F.col("_lacct").isNull()
    rm = F.col("_racct").isNull()
    mismatch = ((~lm & (F.col("_lacct") != F.col("account_id")))
                | (~rm & (F.col("_racct") != F.col("account_id"))))
    return (j.select("remote_id", "local_id", "account_id", lm.alias("local_missing"),
                     rm.alias("remote_missing"), F.coalesce(mismatch, F.lit(False)).alias("account_mismatch"))
            .filter(F.col("local_missing") | F.col("remote_missing") | F.col("account_mismatch")))


def pair_stability(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that only the runs so far, or only one full run on the same plays, would choose."""
    p = Pass(spark, root, keys_only=True)
    full = pairing.pair_plays(*p.shared_plays, p.prior_pairs.filter(F.lit(False)),
                              StepStore(spark, scratch_path(spark, "full-pairing")))
    sides = (p.all_pairs.select("account_id", "local_id", "remote_id", F.lit("incremental").alias("chosen_by"))
             .unionByName(full.select("account_id", "local_id", "remote_id", F.lit("full").alias("chosen_by"))))
    once = (sides.groupBy("local_id", "remote_id").agg(
        F.min("account_id").alias("account_id"), F.min("chosen_by").alias("chosen_by"), F.count("*").alias("n"))
        .filter("n = 1"))
    stored = p.prior_pairs.select("local_id", "remote_id", F.lit(True).alias("stored"))
    known = paired_candidates(once, *p.shared_plays).select("local_id", "remote_id", "time_diff")
    return (once.join(stored, ["local_id", "remote_id"], "left").join(known, ["local_id", "remote_id"], "left")
            .select("account_id", "local_id", "remote_id", "chosen_by", F.coalesce("stored", F.lit(False)).alias("stored"),
                    F.col("time_diff").cast("bigint").alias("time_diff")))
