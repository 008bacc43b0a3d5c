"""Continuous pairing: local and remote plays both arrive as streams, in any order.

A play that finds no partner in its batch stays in the keyed state of its account and title, so it pairs
with a play of the other log that arrives later. Accepted pairs are appended to a per-batch folder and are
permanent, exactly like pairs of earlier batch runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import ReconcileConfig
from viewsync.functions import ascii_lower, join_parts, parse_watched_at, to_local_time, wall_seconds
from viewsync.operators.linking import keyed_local
from viewsync.operators.title_walk import LOCAL, REMOTE
from viewsync.sources.local import scope_views
from viewsync.sources.pages import decode_pages
from viewsync.sources.remote import flatten_episodes, flatten_movies
from viewsync.streaming.history_stream import BatchSink, query_tag
from viewsync.streaming.keyed_state import first_deliveries, pair_arrivals, start_query

PAIRS_SCHEMA = "account_id bigint, local_id bigint, remote_id bigint, time_diff bigint, exact boolean"
#: What makes one copy of a play the first delivery.
_ARRIVAL = ["arrival", "source", "page_id", "position", "tie"]


def _local_arrivals(views: DataFrame) -> DataFrame:
    """Local plays with the key that their guid names."""
    none = F.lit(0).cast("long")
    return keyed_local(views).select(
        "account_id", "id", F.lit(LOCAL).alias("side"), F.coalesce(F.concat("agent", "join_key"), F.lit("")).alias("names"),
        F.coalesce(F.regexp_extract("join_key", "/.*", 0), F.lit("")).alias("part"),
        F.col("viewed_at").cast("string").alias("raw"), *[none.alias(c) for c in _ARRIVAL])


def _remote_arrivals(flat: DataFrame) -> DataFrame:
    """Flat remote plays with all keys of their title, one a line."""
    if "imdb" in flat.columns:
        part, ids = F.lit(""), {"imdb:": F.col("imdb"), "themoviedb:": F.col("tmdb")}
    else:
        number = ("season", "episode")
        part = F.coalesce(F.concat(F.lit("/"), join_parts(*number)), F.lit(""))
        ids = {"thetvdb:": join_parts("show_tvdb", *number), "themoviedb:": join_parts("show_tmdb", *number)}
    names = F.array(*[F.concat(F.lit(agent), ascii_lower(key)) for agent, key in ids.items()])
    before = F.lit(-1).cast("long")
    return flat.select(
        "account_id", "id", F.lit(REMOTE).alias("side"), F.array_join(names, "\n").alias("names"), part.alias("part"),
        F.col("watched_raw").alias("raw"), F.unix_micros("_arrival").alias("arrival"), F.col("_src").cast("long").alias("source"),
        F.coalesce("_page_id", before).alias("page_id"), F.coalesce(F.col("_position").cast("long"), before).alias("position"),
        F.xxhash64(*[c for c in flat.columns if not c.startswith("_")]).alias("tie"))


def pair_stream(spark: SparkSession, local_plays: DataFrame, movies: DataFrame, episodes: DataFrame, pages: DataFrame | None,
                prior_pairs: DataFrame, sink_root: str, checkpoint_location: str,
                config: ReconcileConfig | None = None, available_now: bool = True):
    """Start the query that pairs the plays of both logs as they arrive.

    All but ``prior_pairs`` are streams: the local log, delivered movie and episode plays, and history pages.
    """
    config = config or ReconcileConfig()
    pairs_sink = BatchSink(spark, f"{sink_root}/pairs", query_tag(checkpoint_location))
    arrivals = (_local_arrivals(scope_views(local_plays, config.sections, config.types))
                .unionByName(_remote_arrivals(flatten_movies(movies))).unionByName(_remote_arrivals(flatten_episodes(episodes))))
    if pages is not None:
        plays = decode_pages(pages).plays
        arrivals = (arrivals.unionByName(_remote_arrivals(flatten_movies(plays.filter("kind = 'movies'"))))
                    .unionByName(_remote_arrivals(flatten_episodes(plays.filter("kind = 'episodes'")))))
    first = first_deliveries(arrivals.withColumn("delivery", F.concat_ws(" ", "side", "id")), _ARRIVAL)
    local = F.col("side") == LOCAL
    time = F.when(local, wall_seconds(F.col("raw").try_cast("timestamp_ntz"))).otherwise(
        wall_seconds(to_local_time(parse_watched_at("raw"), config.tz)))
    earlier = prior_pairs.select("local_id", "remote_id").unionByName(
        BatchSink(spark, f"{sink_root}/pairs").read(PAIRS_SCHEMA).select("local_id", "remote_id"))
    taken = earlier.select(F.explode(F.array(
        F.struct(F.lit(LOCAL).alias("side"), F.col("local_id").alias("id")),
        F.struct(F.lit(REMOTE).alias("side"), F.col("remote_id").alias("id")))).alias("p")).select("p.*")
    free = (first.withColumn("time", time).filter("time IS NOT NULL AND names != ''").join(taken, ["side", "id"], "left_anti")
            .select("account_id", "part", "side", "names", "time", "id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs_sink.take(batch_id, batch.withColumn("exact", F.col("time_diff") == 0), PAIRS_SCHEMA)

    return start_query(pair_arrivals(free), handle, checkpoint_location, available_now)


def streamed_pairs(spark: SparkSession, sink_root: str) -> DataFrame:
    return BatchSink(spark, f"{sink_root}/pairs").read(PAIRS_SCHEMA)
