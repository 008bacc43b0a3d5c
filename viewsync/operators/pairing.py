"""One-to-one pairing of local and remote plays.

The pairing is defined as a sequential walk: sort all candidates by a total order and accept one when
neither its local nor its remote play was taken earlier. Candidates of different titles never compete,
so each title is walked on its own, in one pass over its plays. What is shuffled and held are the plays
of both logs, never their combinations.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewsync.functions import time_diff
from viewsync.operators.graph import connected_components
from viewsync.operators.linking import LINK
from viewsync.operators.title_walk import LOCAL, REMOTE, pair_title
from viewsync.sources.sinks import StepStore


def _nulls_first(name: str, c: Column, default) -> list[tuple[str, Column]]:
    """Two non-NULL fields that sort like ``c`` ascending with NULLs first."""
    return [(f"{name}_set", c.isNotNull().cast("int")), (name, F.coalesce(c, F.lit(default)))]


def candidate_order() -> list[tuple[str, Column]]:
    """The order in which the walk visits candidates of unequal times, as non-NULL sort fields.

    ``web_id`` as lower-case text, season, episode, absolute time difference, and the two ids as the
    final tie-break, all ascending with NULLs first.
    """
    return [*_nulls_first("web", F.lower(F.col("web_id")), ""), *_nulls_first("season", F.col("season"), 0),
            *_nulls_first("episode", F.col("episode"), 0), ("distance", F.abs(F.col("time_diff"))),
            ("local_id", F.col("local_id")), ("remote_id", F.col("remote_id"))]


def title_keys(remote: DataFrame, store: StepStore) -> DataFrame:
    """Which keys name the same title: each ``key`` that shares a play with another one, and its ``title``.

    Most titles have two keys that no other key shares a play with, and need no search. Only the rest is
    searched for connected components.
    """
    plays = remote.groupBy("remote_id").agg(F.collect_set("key").alias("keys")).filter(F.size("keys") > 1)
    links = store.get_or_put("key-links", lambda: plays.select(
        F.array_min("keys").alias("a"), F.explode("keys").alias("b")).filter("a != b").distinct())
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = ends.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
    others = ends.select(F.col("a").alias("b"), F.col("n").alias("others"))
    alone = (F.col("n") == 1) & (F.col("others") == 1)
    titles = store.get_or_put("titles", lambda: ends.join(others, "b").select(
        F.col("a").alias("key"), F.when(alone, F.least("a", "b")).alias("title")))
    wide = titles.filter("title IS NULL").select(F.col("key").alias("node"))
    if wide.isEmpty():
        return titles
    links = links.join(wide.select(F.col("node").alias("a")), "a", "left_semi")
    found = connected_components(wide, links, StepStore(store.spark, f"{store.root}/wide-titles"))
    return titles.filter("title IS NOT NULL").unionByName(found.select(F.col("node").alias("key"), F.col("component").alias("title")))


def pair_plays(local: DataFrame, remote: DataFrame, pairs: DataFrame, store: StepStore, exact_only: bool = False) -> DataFrame:
    """The pairs that the walk over all candidates accepts, in one pass over the plays of each title.

    ``local`` has ``account_id, agent, join_key, local_id, local_time``; ``remote`` has, for each key that
    names a play, the same columns and ``web_id, season, episode``. Plays in ``pairs`` and plays without a
    time don't pair. Returns ``account_id, local_id, remote_id, time_diff`` and ``exact``; with
    ``exact_only``, only plays of equal times pair. Steps are kept in ``store``, so a stopped run resumes.
    """
    found = walk_plays(local, remote, pairs, store, exact_only).filter("NOT stored")
    return found.select("account_id", "local_id", "remote_id", "time_diff").withColumn("exact", F.col("time_diff") == 0)


def walk_plays(local: DataFrame, remote: DataFrame, pairs: DataFrame, store: StepStore, exact_only: bool = False) -> DataFrame:
    """What ``pair_plays`` finds, and those of ``pairs`` whose plays link, marked as ``stored``; all with both times.

    Both come from one reading of the titles, as the times of stored pairs would take two more joins over all plays.
    """
    key = F.xxhash64("account_id", "agent", "join_key").alias("key")
    name = F.struct("account_id", "agent", "join_key").alias("name")
    # Keys without a local play can't make two titles compete, so only the others are searched for shared plays.
    # Paired plays may stay in that search: at most, titles are walked together that needn't be.
    linked = remote.select("remote_id", key).join(local.select(key).distinct().hint("merge"), "key", "left_semi")
    titles = title_keys(linked, store)
    stored = F.coalesce("stored", F.lit(False)).alias("stored")
    local = local.filter("local_time IS NOT NULL").join(
        pairs.select("local_id", F.col("remote_id").alias("partner"), F.lit(True).alias("stored")), "local_id", "left")
    local = local.select(key, name, F.lit(LOCAL).alias("side"), F.lit(None).cast("string").alias("web_id"), F.lit(None).cast("int").alias("season"),
                         F.lit(None).cast("int").alias("episode"), F.col("local_time").alias("time"), F.col("local_id").alias("id"), stored, "partner")
    remote = remote.filter("remote_time IS NOT NULL").join(
        pairs.select("remote_id", F.lit(True).alias("stored")).distinct(), "remote_id", "left")
    remote = remote.select(key, name, F.lit(REMOTE).alias("side"), F.lower("web_id").alias("web_id"), "season", "episode",
                           F.col("remote_time").alias("time"), F.col("remote_id").alias("id"), stored, F.lit(None).cast("bigint").alias("partner"))
    plays = (local.unionByName(remote).join(titles, "key", "left")
             .select("title", "name.*", "side", "web_id", "season", "episode", "time", "id", "stored", "partner"))
    return store.get_or_put("pairs", lambda: walk_titles(plays, exact_only))


def walk_titles(plays: DataFrame, exact_only: bool = False) -> DataFrame:
    """Walk the plays of each ``title``: ``account_id, local_id, remote_id, time_diff`` and both times of the accepted pairs.

    Plays that can pair are equal in ``account_id``, ``agent`` and ``join_key``. A title is read once, in order.
    ``stored`` plays pair no more; a local one is returned with the remote play whose id is its ``partner``.
    Where ``title`` is null, the hash of these three stands for it, which is not shuffled but worked out again.
    """
    title = F.coalesce("title", F.xxhash64("account_id", "agent", "join_key"))
    columns = ["title", "side", "account_id", "agent", "join_key", "web_id", "season", "episode", "time", "id", "stored", "partner"]
    number = columns.index("time")

    def walk(batches):
        # Times are microseconds on the wall clock; plays pair by whole seconds.
        rows = (row for batch in batches for row in zip(*((c.cast(pa.int64()) if n == number else c).to_pylist()
                                                          for n, c in enumerate(batch.columns))))
        found = []
        for _, group in groupby(rows, itemgetter(0)):
            accounts, times, partners, taken = {}, ({}, {}), [], defaultdict(list)

            def listed():
                for _, side, account, agent, join_key, web, season, episode, time, play, stored, partner in group:
                    if stored and side == LOCAL:
                        partners.append(((account, agent, join_key, partner), play, time))
                    elif stored:
                        taken[account, agent, join_key, play].append(time)
                    else:
                        if side == LOCAL:
                            accounts[play] = account
                        times[side][play] = time
                        yield side, (account, agent, join_key), (web, season is not None, season, episode), time // 1_000_000, play

            found += [(accounts[a], a, b, diff, times[LOCAL][a], times[REMOTE][b], False) for a, b, diff in pair_title(listed(), exact_only)]
            found += [(key[0], play, key[3], other // 1_000_000 - time // 1_000_000, time, other, True)
                      for key, play, time in partners for other in taken.get(key, ())]
            if len(found) >= 10_000:
                yield _pair_batch(found)
                found = []
        yield _pair_batch(found)

    return (plays.select(columns).repartition(title).withColumn("title", title).sortWithinPartitions("title")
            .mapInArrow(walk, "account_id long, local_id long, remote_id long, time_diff long, "
                              "local_time timestamp_ntz, remote_time timestamp_ntz, stored boolean"))


def _pair_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"account_id": pa.int64(), "local_id": pa.int64(), "remote_id": pa.int64(), "time_diff": pa.int64(),
             "local_time": pa.timestamp("us"), "remote_time": pa.timestamp("us"), "stored": pa.bool_()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def timed_candidates(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Every combination of a title's plays whose times are known."""
    timed = local.filter("local_time IS NOT NULL").join(remote.filter("remote_time IS NOT NULL"), LINK)
    return timed.select("account_id", "local_id", "remote_id", "web_id", "season", "episode", "local_time", "remote_time",
                        time_diff("local_time", "remote_time").alias("time_diff"))


def free_plays(local: DataFrame, remote: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plays of both logs that ``pairs`` leave over."""
    return (local.join(pairs.select("local_id"), "local_id", "left_anti"),
            remote.join(pairs.select("remote_id"), "remote_id", "left_anti"))


def open_candidates(local: DataFrame, remote: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidates that can still pair: known time difference, both ids free.

    Paired plays go before plays are combined, as a title has far fewer plays than combinations.
    """
    return timed_candidates(*free_plays(local, remote, pairs))


def count_open(local: DataFrame, remote: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per account, the number ``n`` of ``open_candidates``, from the free plays of each title."""
    free_local, free_remote = free_plays(local.filter("local_time IS NOT NULL"), remote.filter("remote_time IS NOT NULL"), pairs)
    sizes = free_local.groupBy(*LINK).agg(F.count("*").alias("m")).join(free_remote.groupBy(*LINK).agg(F.count("*").alias("n")), LINK)
    return sizes.groupBy("account_id").agg(F.sum(F.col("m") * F.col("n")).alias("n"))


def rank_within(df: DataFrame, part: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Number rows 1, 2, ... per ``part`` in a total ``order`` without one task per group.

    Rows are range-partitioned on ``part + order`` and sorted inside each
    partition; a row's rank is its offset inside its partition's run of the
    group plus the sizes of the group's runs in earlier partitions. A group
    larger than a partition simply spans several partitions. ``keep`` names the
    columns that are still needed once rows are in order, all by default.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(p) for p in part] + order
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).select(*(keep or df.columns))
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    runs = ranged.groupBy(*part, "__pid").agg(F.min("__pos").alias("__first"),
                                             F.count("*").alias("__n"))
    before = Window.partitionBy(*part).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    runs = runs.select(*[F.col(c).alias(f"__g_{c}") for c in part], F.col("__pid").alias("__g_pid"),
                       "__first", "__n", "__offset")
    cond = [ranged["__pid"] == runs["__g_pid"]] + [ranged[c].eqNullSafe(runs[f"__g_{c}"]) for c in part]
    return (ranged.join(runs, cond)
            .drop(*[f"__g_{c}" for c in part], "__g_pid")
            .withColumn(name, (F.col("__pos") - F.col("__first") + 1 + F.col("__offset")).cast("bigint"))
            .drop("__pid", "__pos", "__first", "__n", "__offset"))


def rank_candidates(open_: DataFrame) -> DataFrame:
    """Each account's open candidates numbered in the order the walk visits them."""
    order = [c for _, c in candidate_order()]
    return rank_within(open_, ["account_id"], order, keep=["account_id", "local_id", "remote_id"])
