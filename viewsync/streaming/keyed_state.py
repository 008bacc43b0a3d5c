"""Streaming state that Spark keeps by key in RocksDB between batches: deliveries seen, and plays still free.

A batch only touches the state of the keys it brings, so no batch reads what earlier ones wrote, and a
restarted query goes on from its checkpoint.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from viewsync.operators.title_walk import REMOTE, pair_title

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups that the keys seen are spread over.
_BUCKETS = 256


@contextmanager
def state_in_rocksdb(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; each copies the settings when it starts."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def start_query(stream: DataFrame, handle, checkpoint_location: str, available_now: bool):
    """Start a query that hands each batch to ``handle`` and keeps its state in RocksDB."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_in_rocksdb(stream.sparkSession):
        return writer.start()


class _FirstDeliveries(StatefulProcessor):
    def __init__(self, order: list[str]):
        self.order = order

    def init(self, handle):
        self.seen = handle.getMapState("seen", "delivery string", "known boolean")

    def handleInputRows(self, key, rows, timers):
        rows = pd.concat(list(rows)).sort_values(self.order, kind="stable").drop_duplicates("delivery")
        fresh = rows[[not self.seen.containsKey((d,)) for d in rows["delivery"]]]
        for delivery in fresh["delivery"]:
            self.seen.updateValue((delivery,), (True,))
        yield fresh.drop(columns="bucket")

    def handleInitialState(self, key, rows, timers):
        for delivery in rows["delivery"]:
            self.seen.updateValue((delivery,), (True,))

    def close(self):
        pass


def first_deliveries(stream: DataFrame, order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """The first row of each ``delivery`` in ``stream``: of one batch the least by ``order``, later ones never.

    ``stored`` names deliveries that a new query must take for seen. Numbers in ``stream`` can't be null.
    """
    bucket = F.pmod(F.xxhash64("delivery"), F.lit(_BUCKETS)).alias("bucket")
    known = None if stored is None else stored.select(bucket, "delivery").groupBy("bucket")
    return stream.select("*", bucket).groupBy("bucket").transformWithStateInPandas(
        _FirstDeliveries(order), stream.schema, "Append", "none", known)


def _order(name: str) -> tuple:
    """Where the walk visits a title's key: by id text, season and episode, those without the latter first."""
    agent, key = name.split(":", 1)
    web, *numbers = key.rsplit("/", 2) if agent != "imdb" else [key]
    return web, bool(numbers), *map(int, numbers)


class _FreePlays(StatefulProcessor):
    """Pairs the plays of an account as they arrive, and keeps those left over by the keys of their title."""

    def init(self, handle):
        self.free = handle.getMapState("free", "name string", "plays string")

    def _read(self, name: str) -> dict:
        """Free plays under a key: log and id to time and all keys."""
        if not self.free.containsKey((name,)):
            return {}
        return {(side, play): (time, names) for side, play, time, names in json.loads(self.free.getValue((name,))[0])}

    def handleInputRows(self, key, rows, timers):
        fresh = {(r.side, r.id): (r.time, r.names.split("\n") if r.side == REMOTE else [r.names])
                 for part in rows for r in part.itertuples(index=False)}
        names = {name for _, found in fresh.values() for name in found}
        lists = {name: self._read(name) for name in names}
        plays = {play: value for found in lists.values() for play, value in found.items()} | fresh
        pairs = list(pair_title((side, name, _order(name) if side == REMOTE else None, time, play)
                                for (side, play), (time, found) in plays.items() for name in found))
        gone = {(side, ids[side]) for ids in pairs for side in (0, 1)}
        for play, (_, found) in fresh.items():
            for name in found:
                lists[name][play] = fresh[play]
        for name in {name for play in gone for name in plays[play][1]} - lists.keys():
            lists[name] = self._read(name)
        for name, found in lists.items():
            left = [(*play, *value) for play, value in found.items() if play not in gone]
            self.free.updateValue((name,), (json.dumps(left),))
        yield pd.DataFrame([(key[0], *pair) for pair in pairs], columns=["account_id", "local_id", "remote_id", "time_diff"], dtype="int64")

    def close(self):
        pass


def pair_arrivals(plays: DataFrame) -> DataFrame:
    """Pairs of plays of both logs, whichever of them arrives first.

    ``plays`` streams ``account_id``, ``part`` (what all keys of a title share: season and episode, or
    nothing), ``side``, ``names`` (the keys of the title, one a line), ``time`` and ``id``.
    """
    return plays.groupBy("account_id", "part").transformWithStateInPandas(
        _FreePlays(), "account_id long, local_id long, remote_id long, time_diff long", "Append", "none")
