"""Linking local plays to remote plays through external identifier systems.

Every remote play is expanded once into its aliases, one per identifier
system that can name it, as ``(account_id, agent, key)``. Local plays carry the
same triple parsed from their guid, so all four identifier systems link in a
single equi-join instead of four joins on computed guid substrings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_TZ, LINKABLE_AGENTS
from viewsync.functions import ascii_lower, guid_agent, guid_key, join_parts, time_diff, to_local_time


#: What a local and a remote play of one title have in common.
LINK = ["account_id", "agent", "join_key"]


def _alias(agent: str, system: str, key, web_id, season, episode, kind: str):
    return F.struct(F.lit(agent).alias("agent"), F.lit(system).alias("id_system"),
                    ascii_lower(key).alias("join_key"), web_id.cast("string").alias("web_id"),
                    season.cast("int").alias("season"), episode.cast("int").alias("episode"),
                    F.lit(kind).alias("kind"))


def movie_aliases(movies: DataFrame) -> DataFrame:
    """IMDB and TMDB aliases of remote movie plays."""
    none = F.lit(None).cast("int")
    return (movies.select(
        "account_id", F.col("id").alias("remote_id"), "watched_at",
        F.explode(F.array(
            _alias("imdb:", "imdb", F.col("imdb"), F.col("imdb"), none, none, "movie"),
            _alias("themoviedb:", "tmdb", F.col("tmdb"), F.col("tmdb"), none, none, "movie"),
        )).alias("a"))
        .select("account_id", "remote_id", "watched_at", "a.*")
        .filter(F.col("join_key").isNotNull()))


def episode_aliases(episodes: DataFrame) -> DataFrame:
    """TVDB and TMDB ``show/season/episode`` aliases of remote episode plays."""
    s, e = F.col("season"), F.col("episode")
    return (episodes.select(
        "account_id", F.col("id").alias("remote_id"), "watched_at",
        F.explode(F.array(
            _alias("thetvdb:", "tvdb", join_parts("show_tvdb", s, e), F.col("show_tvdb"), s, e,
                   "episode"),
            _alias("themoviedb:", "tmdb", join_parts("show_tmdb", s, e), F.col("show_tmdb"), s, e,
                   "episode"),
        )).alias("a"))
        .select("account_id", "remote_id", "watched_at", "a.*")
        .filter(F.col("join_key").isNotNull()))


def remote_aliases(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """All aliases of all remote plays."""
    return movie_aliases(movies).unionByName(episode_aliases(episodes))


def keyed_local(views: DataFrame) -> DataFrame:
    """Local plays with the ``(agent, join_key)`` their guid links through."""
    return views.withColumn("agent", guid_agent("guid")).withColumn(
        "join_key", ascii_lower(guid_key("guid")))


def local_plays(views: DataFrame) -> DataFrame:
    """Local plays by the key that names their title: one side of all candidates."""
    return keyed_local(views).select("account_id", "agent", "join_key", F.col("id").alias("local_id"),
                                     F.col("viewed_at").alias("local_time"))


def remote_plays(movies: DataFrame, episodes: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Remote plays by every key that names their title, on the wall clock of ``tz``: the other side."""
    return remote_aliases(movies, episodes).select("account_id", "agent", "join_key", "remote_id", "web_id", "season", "episode",
                                                   to_local_time("watched_at", tz).alias("remote_time"))


def shared_titles(local: DataFrame, remote: DataFrame) -> DataFrame:
    """The plays of both logs, in one table, whose title the other log has too: all that candidates consist of.

    A remote play is listed under two keys, of which local plays mostly use one, so later steps shuffle far fewer rows.
    """
    none = F.lit(None)
    both = (local.filter(F.col("agent").isin(*LINKABLE_AGENTS))
            .select(*LINK, F.lit(True).alias("is_local"), F.col("local_id").alias("id"), F.col("local_time").alias("time"),
                    none.cast("string").alias("web_id"), none.cast("int").alias("season"), none.cast("int").alias("episode"))
            .unionByName(remote.select(*LINK, F.lit(False).alias("is_local"), F.col("remote_id").alias("id"),
                                       F.col("remote_time").alias("time"), "web_id", "season", "episode"))
            .dropna(subset=LINK))
    title = Window.partitionBy(*LINK)
    in_both = F.max("is_local").over(title) & ~F.min("is_local").over(title)
    return both.withColumn("in_both", in_both).filter("in_both").drop("in_both")


def split_logs(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The local and the remote plays of ``shared_titles``, with the columns that they had before."""
    return (plays.filter("is_local").select(*LINK, F.col("id").alias("local_id"), F.col("time").alias("local_time")),
            plays.filter("NOT is_local").select(*LINK, F.col("id").alias("remote_id"), "web_id", "season", "episode",
                                                F.col("time").alias("remote_time")))


def paired_candidates(pairs: DataFrame, local: DataFrame, remote: DataFrame) -> DataFrame:
    """The candidates that ``pairs`` hold, found by their ids; pairs of plays that don't link give none."""
    ids = pairs.select("local_id", "remote_id")
    linked = ids.join(local, "local_id").join(remote, ["remote_id", "account_id", "agent", "join_key"])
    return linked.withColumn("time_diff", time_diff(F.col("local_time"), F.col("remote_time")))


def linked_remote(local: DataFrame, remote: DataFrame) -> DataFrame:
    """The ids of remote plays that at least one of the ``local`` plays links to."""
    return remote.join(local.select(*LINK).distinct(), LINK, "left_semi").select("remote_id").distinct()


def _link(views: DataFrame, aliases: DataFrame, how: str) -> DataFrame:
    local = keyed_local(views).withColumnRenamed("id", "local_id")
    return local.join(aliases, ["account_id", "agent", "join_key"], how)


def link_candidates(staged: DataFrame, movies: DataFrame, episodes: DataFrame,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Every (staged local play, remote play of the same title and account).

    A local play that links to nothing keeps one row with NULL remote columns.
    Times: ``local_time`` is the local wall clock; ``remote_time`` is the remote
    UTC instant shown in ``tz``; ``time_diff`` is remote minus local in seconds.
    """
    linked = _link(staged, remote_aliases(movies, episodes), "left")
    remote_time = to_local_time("watched_at", tz)
    return linked.select(
        "account_id", "local_id", "remote_id", "guid", "web_id", "grandparent_title", "title",
        "season", "episode", F.col("viewed_at").alias("local_time"),
        remote_time.alias("remote_time"),
        time_diff(F.col("viewed_at"), remote_time).alias("time_diff"))


def match_movies(scoped: DataFrame, movies: DataFrame) -> DataFrame:
    """Local plays linked to remote movie plays by IMDB or TMDB id."""
    return _link(scoped, movie_aliases(movies), "inner").select(
        "account_id", "local_id", "remote_id", "id_system", "web_id")


def match_episodes(scoped: DataFrame, episodes: DataFrame) -> DataFrame:
    """Local plays linked to remote episode plays by show id, season and episode."""
    return _link(scoped, episode_aliases(episodes), "inner").select(
        "account_id", "local_id", "remote_id", "id_system", "web_id", "season", "episode")


def classify_candidates(candidates: DataFrame) -> DataFrame:
    """Per account and class (exact, drifted, unpairable): rows, local plays, remote plays."""
    cls = (F.when(F.col("time_diff").isNull(), F.lit("unpairable"))
           .when(F.col("time_diff") == 0, F.lit("exact")).otherwise(F.lit("drifted")))
    return (candidates.withColumn("class", cls).groupBy("account_id", "class")
            .agg(F.count("*").alias("candidates"),
                 F.countDistinct("local_id").alias("local_plays"),
                 F.count_distinct("remote_id").alias("remote_plays")))


def unlinked_local_plays(scoped: DataFrame, movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Scoped local plays with no link, and why: no guid, unknown agent or no remote play."""
    local = keyed_local(scoped)
    aliases = remote_aliases(movies, episodes).select("account_id", "agent", "join_key").distinct()
    unlinked = local.join(aliases, ["account_id", "agent", "join_key"], "left_anti")
    reason = (F.when(F.col("guid").isNull(), F.lit("no_guid"))
              .when(~F.coalesce(F.col("agent").isin(*LINKABLE_AGENTS), F.lit(False)),
                    F.lit("unknown_agent"))
              .otherwise(F.lit("no_remote_play")))
    return unlinked.select(F.col("id").alias("local_id"), "account_id", "guid",
                           reason.alias("reason"))


def agent_mix(scoped: DataFrame) -> DataFrame:
    """Scoped local plays per account and guid agent."""
    agent = F.coalesce(guid_agent("guid"), F.lit("none"))
    return (scoped.groupBy("account_id", agent.alias("agent"))
            .agg(F.count("*").alias("plays"))
            .withColumn("linkable", F.col("agent").isin(*LINKABLE_AGENTS)))


def tmdb_collisions(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """TMDB ids used by a remote movie and by a remote show."""
    m = movies.filter(F.col("tmdb").isNotNull()).select(
        F.col("tmdb"), "account_id", F.lit(1).alias("m"), F.lit(0).alias("e"))
    e = episodes.filter(F.col("show_tmdb").isNotNull()).select(
        F.col("show_tmdb").alias("tmdb"), "account_id", F.lit(0).alias("m"), F.lit(1).alias("e"))
    return (m.unionByName(e).groupBy("tmdb")
            .agg(F.sum("m").cast("bigint").alias("movie_plays"),
                 F.sum("e").cast("bigint").alias("episode_plays"),
                 F.countDistinct("account_id").alias("accounts"))
            .filter((F.col("movie_plays") > 0) & (F.col("episode_plays") > 0)))
