"""Landing remote plays: flatten deliveries, keep the first copy per play id.

Both the delivered history tables and the plays decoded from landed pages feed
one table per kind. Each play id is stored once; the copy that arrived first
wins, and an existing table only ever gains ids it lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_RUN_TS
from viewsync.functions import ntz_literal, null_sentinel, parse_watched_at
from viewsync.schemas import REMOTE_EPISODE_COLUMNS, REMOTE_MOVIE_COLUMNS
from viewsync.sources.sinks import first_per_key, insert_if_absent


def _text(c: Column) -> Column:
    return null_sentinel(c.cast("string"))


def flatten_movies(rows: DataFrame) -> DataFrame:
    """Nested movie plays (history rows or decoded page plays) to flat columns plus arrival."""
    m = F.col("movie")
    cols = rows.columns
    arrival = F.col("received_at") if "received_at" in cols else F.col("fetched_at")
    src = F.lit(0 if "received_at" in cols else 1)
    page_id = F.col("page_id") if "page_id" in cols else F.lit(None).cast("bigint")
    position = F.col("position") if "position" in cols else F.lit(None).cast("int")
    return rows.select(
        "account_id", "id",
        m["title"].alias("title"), m["year"].alias("year"),
        _text(m["ids"]["tmdb"]).alias("tmdb"), _text(m["ids"]["imdb"]).alias("imdb"),
        _text(m["ids"]["slug"]).alias("slug"), _text(m["ids"]["trakt"]).alias("trakt"),
        F.col("watched_at").alias("watched_raw"),
        arrival.alias("_arrival"), src.alias("_src"), page_id.alias("_page_id"),
        position.alias("_position"))


def flatten_episodes(rows: DataFrame) -> DataFrame:
    """Nested episode plays to flat columns plus arrival."""
    s, e = F.col("show"), F.col("episode")
    cols = rows.columns
    arrival = F.col("received_at") if "received_at" in cols else F.col("fetched_at")
    src = F.lit(0 if "received_at" in cols else 1)
    page_id = F.col("page_id") if "page_id" in cols else F.lit(None).cast("bigint")
    position = F.col("position") if "position" in cols else F.lit(None).cast("int")
    ids = [_text(s["ids"][f]).alias(f"show_{f}") for f in
           ("trakt", "slug", "tvdb", "imdb", "tmdb", "tvrage")]
    ids += [_text(e["ids"][f]).alias(f"episode_{f}") for f in
            ("trakt", "tvdb", "imdb", "tmdb", "tvrage")]
    return rows.select(
        "account_id", "id",
        s["title"].alias("show_title"), s["year"].alias("show_year"),
        e["season"].alias("season"), e["number"].alias("episode"),
        e["title"].alias("episode_title"), *ids,
        F.col("watched_at").alias("watched_raw"),
        arrival.alias("_arrival"), src.alias("_src"), page_id.alias("_page_id"),
        position.alias("_position"))


def first_deliveries(flat: DataFrame) -> DataFrame:
    """Flat remote plays with one row per play id, the one that arrived first, and its ``watched_at``.

    Ties are hashed and times read before the rows are shuffled, so that only the columns a caller uses travel.
    """
    payload = [c for c in flat.columns if not c.startswith("_")]
    keyed = (flat.filter(F.col("id").isNotNull()).withColumn("_tie", F.xxhash64(*payload))
             .withColumn("watched_at", parse_watched_at("watched_raw")))
    return first_per_key(keyed, ["id"], ["_arrival", "_src", "_page_id", "_position", "_tie"]).drop("_tie")


def _land(flat: DataFrame, columns: list[str], run_ts: dt.datetime,
          existing: DataFrame | None) -> DataFrame:
    landed = first_deliveries(flat).withColumn("date_added", ntz_literal(run_ts)).select(*columns)
    return insert_if_absent(existing, landed, ["id"])


def land_movies(history: DataFrame, page_plays: DataFrame | None = None,
                run_ts: dt.datetime = DEFAULT_RUN_TS, existing: DataFrame | None = None) -> DataFrame:
    """The remote movie table: one row per play id, first delivery winning."""
    flat = flatten_movies(history)
    if page_plays is not None:
        flat = flat.unionByName(flatten_movies(page_plays.filter(F.col("kind") == "movies")))
    return _land(flat, REMOTE_MOVIE_COLUMNS, run_ts, existing)


def land_episodes(history: DataFrame, page_plays: DataFrame | None = None,
                  run_ts: dt.datetime = DEFAULT_RUN_TS, existing: DataFrame | None = None) -> DataFrame:
    """The remote episode table: one row per play id, first delivery winning."""
    flat = flatten_episodes(history)
    if page_plays is not None:
        flat = flat.unionByName(flatten_episodes(page_plays.filter(F.col("kind") == "episodes")))
    return _land(flat, REMOTE_EPISODE_COLUMNS, run_ts, existing)


def unreadable_watched_at(flat: DataFrame) -> DataFrame:
    """Per account, delivered rows whose watched_at text cannot be read."""
    return (flat.filter(parse_watched_at("watched_raw").isNull())
            .groupBy("account_id").agg(F.count("*").alias("unreadable")))


def remote_plays(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Both kinds in one narrow table: account, id, kind, watched_at."""
    return (movies.select("account_id", "id", F.lit("movie").alias("kind"), "watched_at")
            .unionByName(episodes.select("account_id", "id", F.lit("episode").alias("kind"),
                                         "watched_at")))
