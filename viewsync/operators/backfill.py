"""Backfilling remote plays that the local log lacks.

A remote play is *missing* when it has no pair and no unpaired local play links
to it. Its two search keys (``agent://id?``) are looked up inside the guids of
catalog items, and each hit becomes a new local play for the next pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.config import DEFAULT_RUN_TS, RECONCILED_SECTIONS
from viewsync.functions import episode_key, movie_key, ntz_literal
from viewsync.operators.linking import linked_remote
from viewsync.operators.pairing import rank_within

# Agents whose names can precede '://' in a search key, longest first.
KEY_AGENTS = ("themoviedb", "thetvdb", "imdb")


def exclude_ignored(episodes: DataFrame, ignored: DataFrame) -> DataFrame:
    """Remote episode plays minus shows the account switched off (``enable = 1``)."""
    off = (ignored.filter((F.col("enable") == 1) & F.col("tvdb").isNotNull())
           .select("account_id", F.col("tvdb").alias("show_tvdb")).distinct())
    return episodes.join(off, ["account_id", "show_tvdb"], "left_anti")


def keyed_events(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row per remote play with its primary and TMDB catalog search keys."""
    m = movies.select("account_id", F.col("id").alias("remote_id"),
                      movie_key("imdb", "imdb").alias("primary_key"),
                      movie_key("themoviedb", "tmdb").alias("tmdb_key"), "watched_at")
    e = episodes.select("account_id", F.col("id").alias("remote_id"),
                        episode_key("thetvdb", "show_tvdb", "season", "episode").alias("primary_key"),
                        episode_key("themoviedb", "show_tmdb", "season", "episode").alias("tmdb_key"),
                        "watched_at")
    return m.unionByName(e)


def find_missing_plays(keyed: DataFrame, pairs: DataFrame, local: DataFrame, remote: DataFrame) -> DataFrame:
    """Those of the ``keyed`` remote plays, none of which has a pair, without an unpaired ``local`` play of their title.

    A local play counts with or without a time.
    """
    blocking = linked_remote(local.join(pairs.select("local_id"), "local_id", "left_anti"), remote)
    return keyed.join(blocking, "remote_id", "left_anti")


def build_catalog(items: DataFrame, sections=RECONCILED_SECTIONS) -> DataFrame:
    """Movie and episode items of all movie and show sections, marking reconciled sections."""
    kept = items.filter(((F.col("section_type") == "movie") & (F.col("metadata_type") == 1))
                        | ((F.col("section_type") == "show") & (F.col("metadata_type") == 4)))
    return kept.select(F.col("id").alias("item_id"), "guid", "library_section_id", "metadata_type",
                       "title", "grandparent_title", "parent_index", "index",
                       F.col("library_section_id").isin(*sections).alias("in_scope"))


def guid_search_keys(catalog: DataFrame) -> DataFrame:
    """Every ``agent://key?`` text that occurs in an item guid, one row per occurrence.

    A search key is ``<agent>://<id>?`` with an id free of ``?``, so it occurs in
    a guid exactly when some ``://`` is preceded by the agent name and followed
    by the id up to the next ``?``. Enumerating those occurrences turns the
    substring search into an equi-join.
    """
    parts = F.split(F.col("guid"), "://")
    n = F.size(parts)
    pairs = F.arrays_zip(F.slice(parts, 1, n - 1).alias("before"),
                         F.slice(parts, 2, n - 1).alias("after"))
    occ = catalog.filter(F.col("guid").contains("://")).withColumn("_o", F.explode(pairs))
    before, after = F.col("_o.before"), F.col("_o.after")
    agent = F.lit(None).cast("string")
    for name in reversed(KEY_AGENTS):
        agent = F.when(before.endswith(name), F.lit(name)).otherwise(agent)
    key = F.when(F.instr(after, "?") > 0,
                 F.concat(agent, F.lit("://"), F.substring_index(after, "?", 1), F.lit("?")))
    return occ.withColumn("search_key", key).filter(F.col("search_key").isNotNull()).drop("_o")


def match_catalog(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """(item, missing play) pairs where either search key occurs in the item guid."""
    keys = missing.select("account_id", "remote_id", "watched_at",
                          F.explode(F.array("primary_key", "tmdb_key")).alias("search_key")
                          ).filter(F.col("search_key").isNotNull())
    occurrences = guid_search_keys(catalog.filter("in_scope"))
    hits = keys.join(occurrences, "search_key")
    return hits.dropDuplicates(["remote_id", "item_id"]).select(
        "account_id", "remote_id", "item_id", "guid", "watched_at", "metadata_type",
        "library_section_id", "title", "grandparent_title", "parent_index", "index")


def catalog_gaps(missing: DataFrame, matches: DataFrame) -> DataFrame:
    """Missing plays no catalog item matches."""
    return missing.join(matches.select("remote_id").distinct(), "remote_id", "left_anti")


def backfill_views(matches: DataFrame, taken: DataFrame,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One new local play per catalog match, with ids above every ``id`` in ``taken``.

    ``taken`` must hold the ids of staged and paired plays too, since those outlive their plays.

    Ids come from a distributed rank over ``(remote_id, item_id)``, so they are
    deterministic and never need a single-task numbering.
    """
    top = taken.agg(F.max("id")).first()[0] or 0
    ranked = rank_within(matches, [], [F.col("remote_id"), F.col("item_id")], name="_n")
    return ranked.select(
        (F.lit(top) + F.col("_n")).alias("id"), "account_id", "guid", "metadata_type",
        "library_section_id", "grandparent_title", "parent_index", "index", "title",
        ntz_literal(run_ts).alias("viewed_at"))


def as_view_rows(new_rows: DataFrame) -> DataFrame:
    """New plays widened to the 15 local-log columns (missing ones NULL)."""
    from viewsync.schemas import LIBRARY_VIEWS

    cols = []
    for f in LIBRARY_VIEWS.fields:
        if f.name in new_rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new_rows.select(*cols)
