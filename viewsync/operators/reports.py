"""Reports over the remote and local logs: popularity, progress, drift, audits.

All are aggregations with map-side partial combine; per-group orderings use the
salted top-k or the distributed rank so no account or title is ever gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.config import LINKABLE_AGENTS
from viewsync.functions import time_diff, to_local_time, wall_seconds
from viewsync.operators.linking import keyed_local, remote_aliases
from viewsync.operators.ranking import lower_median, top_k_per_group
from viewsync.sources.local import in_scope


def titled(plays: DataFrame) -> DataFrame:
    """Plays with a title id (movie trakt or episode trakt)."""
    return plays.filter(F.col("title_trakt").isNotNull())


def title_play_counts(plays: DataFrame) -> DataFrame:
    return (titled(plays).groupBy("kind", "title_trakt")
            .agg(F.count("*").alias("plays"), F.countDistinct("account_id").alias("accounts"),
                 F.max("watched_at").alias("last_watched")))


def account_title_counts(plays: DataFrame) -> DataFrame:
    return (titled(plays).groupBy("account_id", "kind", "title_trakt")
            .agg(F.count("*").alias("plays"), F.min("watched_at").alias("first_watched"),
                 F.max("watched_at").alias("last_watched")))


def rewatch_counts(plays: DataFrame) -> DataFrame:
    return account_title_counts(plays).filter(F.col("plays") >= 2)


def top_titles_per_account(plays: DataFrame, k: int = 10) -> DataFrame:
    counts = account_title_counts(plays)
    order = [F.col("plays").desc(), F.col("kind").asc(), F.col("title_trakt").asc()]
    top = top_k_per_group(counts, ["account_id"], order, k,
                          salt_of=F.pmod(F.xxhash64("kind", "title_trakt"), F.lit(16)))
    return top.select("account_id", F.col("rank").cast("int").alias("rank"), "kind",
                      "title_trakt", "plays")


def approx_distinct_titles(plays: DataFrame) -> DataFrame:
    """Titles played per account; each (account, title) is combined before the shuffle, so counts are exact."""
    return (titled(plays).select("account_id", "kind", "title_trakt").distinct()
            .groupBy("account_id").agg(F.count("*").alias("titles")))


def approx_top_titles(plays: DataFrame, share: float = 0.001) -> DataFrame:
    """Titles above ``share`` of all plays, with their counts (partial-aggregated, exact)."""
    counts = titled(plays).groupBy("kind", "title_trakt").agg(F.count("*").alias("est_plays"))
    total = counts.agg(F.sum("est_plays")).first()[0] or 0
    return counts.filter(F.col("est_plays") > F.lit(share * total))


def approx_quantiles(values: DataFrame, group: list[str], value: str,
                     qs=(0.5, 0.9, 0.99), accuracy: int = 100000) -> DataFrame:
    """Greenwald-Khanna style approximate quantiles per group (``percentile_approx``)."""
    names = [f"p{int(round(q * 100))}" for q in qs]
    agg = values.groupBy(*group).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def show_progress(episodes: DataFrame) -> DataFrame:
    e = episodes.filter(F.col("show_trakt").isNotNull())
    regular = F.when((F.col("season") >= 1) & F.col("episode").isNotNull(),
                     F.struct("season", "episode"))
    latest = F.struct(F.col("watched_at").isNotNull(), F.col("watched_at"), F.col("id"))
    return (e.groupBy("account_id", "show_trakt")
            .agg(F.max_by("show_title", latest).alias("show_title"),
                 F.count("*").alias("plays"),
                 F.countDistinct(regular).alias("episodes"),
                 F.min("watched_at").alias("first_watched"),
                 F.max("watched_at").alias("last_watched")))


def daily_activity(remote_plays: DataFrame, views: DataFrame, tz: str) -> DataFrame:
    r = (remote_plays.filter(F.col("watched_at").isNotNull())
         .groupBy("account_id", F.to_date(to_local_time("watched_at", tz)).alias("day"))
         .agg(F.count("*").alias("remote_plays")).withColumn("local_plays", F.lit(0).cast("bigint")))
    loc = (views.filter(in_scope() & F.col("viewed_at").isNotNull())
           .groupBy("account_id", F.to_date("viewed_at").alias("day"))
           .agg(F.count("*").alias("local_plays")).withColumn("remote_plays", F.lit(0).cast("bigint")))
    return (r.unionByName(loc).groupBy("account_id", "day")
            .agg(F.sum("remote_plays").cast("bigint").alias("remote_plays"),
                 F.sum("local_plays").cast("bigint").alias("local_plays")))


def watch_sessions(remote_plays: DataFrame, gap_seconds: int = 14400,
                   bucket_seconds: int = 86400) -> DataFrame:
    """Sessions split at gaps longer than ``gap_seconds`` (an exact gap stays inside).

    Plays are split into time buckets per account, so a busy account spreads
    over many tasks. Inside a bucket the previous play comes from a window; for
    a bucket's first play it is the last play of the account's nearest earlier
    non-empty bucket, found on the small per-bucket summary. Session numbers are
    the running count of session starts: per-bucket counts are summed over
    earlier buckets, then continued inside the bucket.
    """
    from pyspark.sql import Window

    p = (remote_plays.filter(F.col("watched_at").isNotNull())
         .select("account_id", "kind", "watched_at", wall_seconds("watched_at").alias("_t"))
         .withColumn("_b", F.floor(F.col("_t") / bucket_seconds)))
    in_bucket = Window.partitionBy("account_id", "_b").orderBy("_t")
    p = p.withColumn("_prev", F.lag("_t").over(in_bucket))
    buckets = p.groupBy("account_id", "_b").agg(F.max("_t").alias("_last"))
    by_bucket = Window.partitionBy("account_id").orderBy("_b")
    buckets = buckets.withColumn("_before", F.lag("_last").over(by_bucket))
    p = p.join(buckets.select("account_id", "_b", "_before"), ["account_id", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    p = p.withColumn("_start", (prev.isNull() | (F.col("_t") - prev > gap_seconds)).cast("int"))
    starts = p.groupBy("account_id", "_b").agg(F.sum("_start").alias("_n"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    running = in_bucket.rangeBetween(Window.unboundedPreceding, 0)  # equal times count together
    p = (p.join(starts.select("account_id", "_b", "_offset"), ["account_id", "_b"])
         .withColumn("_session", F.col("_offset") + F.sum("_start").over(running)))
    return (p.groupBy("account_id", "_session")
            .agg(F.min("watched_at").alias("session_start"), F.max("watched_at").alias("session_end"),
                 F.count("*").alias("plays"),
                 F.sum((F.col("kind") == "episode").cast("int")).cast("bigint").alias("episode_plays"))
            .drop("_session"))


def duplicate_local_plays(views: DataFrame, max_gap_seconds: int = 2) -> DataFrame:
    """Plays at most ``max_gap_seconds`` after the previous play of the same account and item.

    The previous play is looked up inside hour buckets; the first play of a
    bucket compares with the last play of the bucket before, which is the only
    earlier play that can be within the gap. Hot items are thus split by time.
    """
    from pyspark.sql import Window

    p = (views.filter(F.col("guid").isNotNull() & F.col("viewed_at").isNotNull())
         .select("id", "account_id", "guid", "viewed_at",
                 F.floor(wall_seconds("viewed_at") / 3600)
                 .alias("_bucket")))
    w = Window.partitionBy("account_id", "guid", "_bucket").orderBy("viewed_at", "id")
    p = p.withColumn("_prev", F.lag(F.struct("viewed_at", "id")).over(w))
    last = (p.groupBy("account_id", "guid", "_bucket")
            .agg(F.max(F.struct("viewed_at", "id")).alias("_last"))
            .withColumn("_bucket", F.col("_bucket") + 1))
    p = p.join(last, ["account_id", "guid", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    gap = time_diff(prev["viewed_at"], F.col("viewed_at"))
    return (p.withColumn("_p", prev).filter(F.col("_p").isNotNull() & (gap <= max_gap_seconds))
            .select(F.col("id").alias("local_id"), "account_id", "guid", "viewed_at",
                    F.col("_p.id").alias("previous_id")))


def drift_by_account(pairs: DataFrame) -> DataFrame:
    absdiff = pairs.withColumn("_abs", F.abs("time_diff"))
    base = absdiff.groupBy("account_id").agg(
        F.count("*").alias("pairs"), F.sum((F.col("time_diff") == 0).cast("int")).cast("bigint")
        .alias("exact_pairs"), F.avg("time_diff").cast("double").alias("mean_diff"),
        F.max("_abs").alias("max_abs"))
    med = lower_median(absdiff, ["account_id"], "_abs", "median_abs")
    return base.join(med, "account_id").select("account_id", "pairs", "exact_pairs", "mean_diff",
                                               "median_abs", "max_abs")


def drift_by_device(pairs_with_device: DataFrame) -> DataFrame:
    g = ["account_id", "device_id"]
    base = pairs_with_device.groupBy(*g).agg(
        F.count("*").alias("pairs"),
        F.avg((F.col("time_diff") == 0).cast("double")).alias("exact_share"))
    med = lower_median(pairs_with_device, g, "time_diff", "median_diff")
    med = med.select(F.col("account_id").alias("_a"), F.col("device_id").alias("_d"), "median_diff")
    joined = base.join(med, (base["account_id"] == med["_a"]) & base["device_id"].eqNullSafe(med["_d"]))
    return joined.select("account_id", "device_id", "pairs", "median_diff", "exact_share")


def late_arrivals(first_copies: DataFrame, late_seconds: int = 604800) -> DataFrame:
    lag = F.unix_micros("received_at") - wall_seconds("watched_at") * 1000000
    p = first_copies.filter(F.col("watched_at").isNotNull()).withColumn("_lag", lag)
    return (p.groupBy("account_id", F.trunc(F.to_date("watched_at"), "month").alias("month"))
            .agg(F.count("*").alias("plays"),
                 F.sum((F.col("_lag") > late_seconds * 1000000).cast("int")).cast("bigint").alias("late"),
                 F.floor(F.max("_lag") / 86400000000).cast("bigint").alias("max_lag_days")))


def page_gaps(pages: DataFrame) -> DataFrame:
    landed = pages.select("account_id", "kind", "page").distinct()
    tops = landed.groupBy("account_id", "kind").agg(F.max("page").alias("_max"))
    expected = tops.select("account_id", "kind",
                           F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("page"))
    return expected.join(landed, ["account_id", "kind", "page"], "left_anti")


def staged_drift(staged: DataFrame, views: DataFrame) -> DataFrame:
    lib = views.select("id", F.col("guid").alias("_guid"), F.col("viewed_at").alias("_viewed"),
                       F.lit(True).alias("_present"))
    j = staged.select("id", "account_id", "guid", "viewed_at").join(lib, "id", "left")
    state = (F.when(F.col("_present").isNull(), F.lit("gone"))
             .when(~F.col("guid").eqNullSafe(F.col("_guid"))
                   | ~F.col("viewed_at").eqNullSafe(F.col("_viewed")), F.lit("changed")))
    return j.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "id", "account_id", "state", F.col("viewed_at").alias("staged_viewed_at"),
        F.col("_viewed").alias("local_viewed_at"))


def remote_replay_conflicts(history: DataFrame, kind: str) -> DataFrame:
    content = [c for c in history.columns if c != "received_at"]
    return (history.groupBy("id")
            .agg(F.min("account_id").alias("account_id"), F.count("*").alias("copies"),
                 F.countDistinct(F.struct(*content)).alias("distinct_versions"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .filter(F.col("distinct_versions") >= 2)
            .select("id", "account_id", F.lit(kind).alias("kind"), "copies", "distinct_versions",
                    "first_received", "last_received"))


def sample_per_account(pairs: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """A uniform sample of ``min(k, n)`` pairs per account, reproducible for a seed.

    Each pair gets a pseudo-random key from a hash of the seed and its ids; the
    ``k`` smallest keys of an account form a uniform random subset.
    """
    key = F.xxhash64(F.lit(seed), F.col("local_id"), F.col("remote_id"))
    keyed = pairs.withColumn("_key", key)
    top = top_k_per_group(keyed, ["account_id"], [F.col("_key"), F.col("local_id")], k,
                          salt_of=F.pmod(F.col("_key"), F.lit(64)))
    return top.select("account_id", "local_id", "remote_id", "time_diff")


def remote_only_titles(movies: DataFrame, episodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles an account watched remotely that no catalog item's guid links to.

    ``same_name`` tells whether an item that can't link (unknown agent) bears the title's name.
    """
    none = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("int")
    names = ["title", "show_title", "season", "episode"]
    plays = (movies.select("account_id", "id", F.lit("movie").alias("kind"), F.col("trakt").alias("title_id"), "title",
                           *[c.alias(n) for c, n in zip(none, names[1:])], "watched_at")
             .unionByName(episodes.select("account_id", "id", F.lit("episode").alias("kind"),
                                          F.col("episode_trakt").alias("title_id"), F.col("episode_title").alias("title"),
                                          *names[1:], "watched_at"))
             .filter(F.col("title_id").isNotNull()))
    linking = F.coalesce(F.col("agent").isin(*LINKABLE_AGENTS), F.lit(False))
    items = keyed_local(catalog)
    held = (remote_aliases(movies, episodes)
            .join(items.filter(linking).select("agent", "join_key"), ["agent", "join_key"], "left_semi")
            .select(F.col("remote_id").alias("id"), "kind").distinct().withColumn("_held", F.lit(True)))
    titles = (plays.join(held, ["id", "kind"], "left").groupBy("account_id", "kind", "title_id")
              .agg(F.count("*").alias("plays"), F.max("watched_at").alias("last_watched"), F.count("_held").alias("_held"),
                   F.max_by(F.struct(*names), F.struct("watched_at", "id")).alias("_latest"))
              .filter("_held = 0").select("*", "_latest.*"))

    movie = F.col("kind") == "movie"
    item_names = items.filter(~linking).select(
        F.when(F.col("metadata_type") == 1, F.lit("movie")).otherwise(F.lit("episode")).alias("kind"),
        "title", "grandparent_title", "parent_index", "index").select(
        "kind", F.when(movie, F.col("title")).otherwise(F.col("grandparent_title")).alias("_name"),
        F.when(movie, F.lit(0)).otherwise(F.col("parent_index")).alias("_season"),
        F.when(movie, F.lit(0)).otherwise(F.col("index")).alias("_episode")).distinct().withColumn("_same", F.lit(True))
    named = (titles.withColumn("_name", F.when(movie, F.col("title")).otherwise(F.col("show_title")))
             .withColumn("_season", F.when(movie, F.lit(0)).otherwise(F.col("season")))
             .withColumn("_episode", F.when(movie, F.lit(0)).otherwise(F.col("episode"))))
    return named.join(item_names, ["kind", "_name", "_season", "_episode"], "left").select(
        "account_id", "kind", "title_id", *names, "plays", "last_watched",
        F.coalesce("_same", F.lit(False)).alias("same_name"))
