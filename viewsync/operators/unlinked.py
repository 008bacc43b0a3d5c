"""Plays that no identifier links: pairing them by title, and finding viewings that only the local log holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_TZ
from viewsync.functions import ascii_lower, to_local_time, wall_seconds
from viewsync.operators.linking import LINK, keyed_local, local_plays
from viewsync.operators.pairing import walk_titles
from viewsync.operators.title_walk import LOCAL, REMOTE

#: What a guid must hold after its agent to name a title in the remote history, and how that system is called.
_USABLE = {"imdb:": ("imdb", "^tt[0-9]+$"), "themoviedb:": ("tmdb", "^[0-9]+(/[0-9]{1,9}/[0-9]{1,9})?$"),
           "thetvdb:": ("tvdb", "^[0-9]+/[0-9]{1,9}/[0-9]{1,9}$")}


def _title(column: str) -> Column:
    """A title without case and surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(ascii_lower(column)), F.lit(""))


def pair_by_title(staged: DataFrame, items: DataFrame, movies: DataFrame, episodes: DataFrame, linked: DataFrame,
                  pairs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pair staged plays that link to none of the ``linked`` remote plays by title, nearest times first.

    Episodes match by show title, season and number, movies by title, unless the years of both are known and
    differ; a local movie has the years of the ``items`` with its guid. Plays in ``pairs`` stay out.
    Returns ``account_id, local_id, remote_id, time_diff`` and ``new_viewed_at``, the remote time in ``tz``.
    """
    alone = (local_plays(staged).join(linked.select(*LINK).distinct(), LINK, "left_anti")
             .join(pairs.select("local_id"), "local_id", "left_anti").select(F.col("local_id").alias("id")))
    local = staged.join(alone, "id").filter("viewed_at IS NOT NULL")
    years = items.filter("year IS NOT NULL").groupBy("guid").agg(F.collect_set(F.col("year").cast("string")).alias("years"))

    def plays(table: DataFrame, side: int, time: Column, title: Column, keys: Column, numbers=(None, None)) -> DataFrame:
        season, episode = (F.lit(None).cast("int") if n is None else F.col(n).cast("int") for n in numbers)
        named = table.select("account_id", "id", F.lit(side).alias("side"), time.alias("time"), season.alias("season"),
                             episode.alias("episode"), title.alias("agent"), F.explode(keys).alias("join_key"))
        return named.filter("agent IS NOT NULL AND time IS NOT NULL")

    # Keys meet where both years are equal, where only the local one is known, and where it isn't.
    own = F.when(F.col("years").isNull(), F.array(F.lit("any"))).otherwise(F.array_append("years", F.lit("unknown")))
    other = F.array(F.coalesce(F.col("year").cast("string"), F.lit("unknown")), F.lit("any"))
    remote_time = to_local_time("watched_at", tz)
    whole = F.array(F.lit("episode"))
    found = (plays(local.filter("metadata_type = 1").join(years, "guid", "left"), LOCAL, F.col("viewed_at"), _title("title"), own)
             .unionByName(plays(movies, REMOTE, remote_time, _title("title"), other))
             .unionByName(plays(local.filter("metadata_type = 4"), LOCAL, F.col("viewed_at"), _title("grandparent_title"), whole,
                                ("parent_index", "index")).filter("season IS NOT NULL AND episode IS NOT NULL"))
             .unionByName(plays(episodes, REMOTE, remote_time, _title("show_title"), whole, ("season", "episode"))
                          .filter("season IS NOT NULL AND episode IS NOT NULL")))
    free = found.join(pairs.select(F.lit(REMOTE).alias("side"), F.col("remote_id").alias("id")), ["side", "id"], "left_anti")
    accepted = walk_titles(free.withColumn("title", F.xxhash64("account_id", "agent", "season", "episode"))
                           .withColumn("agent", F.concat_ws("/", "agent", "season", "episode")).withColumn("web_id", F.lit(""))
                           .withColumn("stored", F.lit(False)).withColumn("partner", F.lit(None).cast("bigint")))
    return accepted.select("account_id", "local_id", "remote_id", "time_diff", F.col("remote_time").alias("new_viewed_at"))


def usable_key(agent: Column, key: Column) -> Column:
    """The name of the identifier system if the key names a title there, else NULL."""
    system = F.lit(None).cast("string")
    for name, (known_as, pattern) in _USABLE.items():
        system = F.when((agent == name) & key.rlike(pattern), F.lit(known_as)).otherwise(system)
    return system


def local_viewings(scoped: DataFrame, pairs: DataFrame, tz: str = DEFAULT_TZ, gap_seconds: int = 2) -> tuple[DataFrame, DataFrame]:
    """Viewings that only the local log holds, as the remote history names them, and plays it can't take.

    Plays of one title at most ``gap_seconds`` apart are one viewing; it is left out if any of them is in
    ``pairs``. The second table has the unpaired plays without a time or a usable guid, with the ``reason``.
    """
    paired = pairs.select(F.col("local_id").alias("id"), F.lit(True).alias("paired")).distinct()
    plays = keyed_local(scoped).join(paired, "id", "left").withColumn("id_system", usable_key(F.col("agent"), F.col("join_key")))
    reason = (F.when(F.col("guid").isNull(), "no_guid").when(F.col("id_system").isNull(), "no_usable_id")
              .when(F.col("viewed_at").isNull(), "no_time"))
    plays = plays.withColumn("reason", reason)
    refused = plays.filter("reason IS NOT NULL AND paired IS NULL").select(F.col("id").alias("local_id"), "account_id", "guid", "reason")
    by_time = Window.partitionBy(*LINK).orderBy("viewed_at", "id")
    starts = F.coalesce(wall_seconds("viewed_at") - wall_seconds(F.lag("viewed_at").over(by_time)) > gap_seconds, F.lit(True))
    numbered = (plays.filter("reason IS NULL").withColumn("starts", starts)
                .withColumn("viewing", F.sum(F.col("starts").cast("int")).over(by_time)))
    viewings = numbered.groupBy(*LINK, "id_system", "viewing").agg(F.min(F.struct("viewed_at", "id")).alias("first"), F.count("paired").alias("paired"))
    parts = F.split("join_key", "/")
    return viewings.filter("paired = 0").select(
        "account_id", F.col("first.id").alias("local_id"), "id_system", parts[0].alias("title_id"), F.get(parts, F.lit(1)).cast("int").alias("season"),
        F.get(parts, F.lit(2)).cast("int").alias("episode"),
        F.convert_timezone(F.lit(tz), F.lit("UTC"), "first.viewed_at").alias("watched_at")), refused


def zone_agreement(scoped: DataFrame, aliases: DataFrame, zones: tuple[str, ...]) -> DataFrame:
    """Per account and zone, how many linked local plays have the time of a remote play on that zone's clock.

    ``aliases`` are remote plays by the keys of their title. ``plays`` counts the linked plays, ``agreeing``
    those that agree, and ``best`` marks the account's zone with the most, the first one listed among equals.
    """
    local = local_plays(scoped).filter("local_time IS NOT NULL")
    remote = aliases.filter("watched_at IS NOT NULL").select(*LINK, "watched_at").distinct()
    # One row per play and zone is many times what the planner expects of the stored table, so none of this is broadcast.
    linked = local.join(remote.select(*LINK).distinct().hint("merge"), LINK, "left_semi")
    clocks = F.array(*[F.struct(F.lit(n).alias("place"), to_local_time("watched_at", zone).alias("local_time")) for n, zone in enumerate(zones)])
    watched = remote.join(local.select(*LINK).distinct().hint("merge"), LINK, "left_semi")
    walls = watched.select(*LINK, F.inline(clocks))
    agreeing = (linked.join(walls.hint("merge"), [*LINK, "local_time"]).select("account_id", "local_id", "place").distinct()
                .groupBy("account_id", "place").agg(F.count("*").alias("agreeing")))
    listed = F.array(*[F.struct(F.lit(n).alias("place"), F.lit(zone).alias("zone")) for n, zone in enumerate(zones)])
    counts = (linked.groupBy("account_id").agg(F.count("*").alias("plays")).select("account_id", "plays", F.inline(listed))
              .join(agreeing, ["account_id", "place"], "left").fillna(0, ["agreeing"]))
    best = counts.groupBy("account_id").agg(F.max(F.struct("agreeing", -F.col("place"))).alias("top"))
    return counts.join(best, "account_id").select(
        "account_id", "zone", "plays", "agreeing", ((F.col("agreeing") > 0) & (F.struct("agreeing", -F.col("place")) == F.col("top"))).alias("best"))
