"""Jobs that change a table write its next snapshot and leave stored rows as they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewsync.functions import parse_watched_at
from viewsync.operators import pairing
from viewsync.plans import reconcile_jobs
from viewsync.session import scratch_path
from viewsync.sources.sinks import list_snapshots, read_latest, write_snapshot
from viewsync.sources.tables import Tables


def test_ingest_only_adds_absent_plays(spark, odd):
    folder = scratch_path(spark, "test-remote")
    whole = reconcile_jobs.ingest_remote_movies(spark, odd)
    part = whole.filter("id % 3 = 0").withColumn("title", F.lit("stored earlier"))
    write_snapshot(part, folder)
    landed = reconcile_jobs.ingest_remote_movies(spark, odd, table_dir=folder)
    assert landed.filter("id % 3 = 0").exceptAll(part).isEmpty() and landed.filter("id % 3 = 0").count() == part.count()
    assert landed.filter("id % 3 != 0").exceptAll(whole).isEmpty() and landed.count() == whole.count()
    assert len(list_snapshots(spark, folder)) == 2

    unreadable = {r.account_id: r.unreadable for r in read_latest(spark, f"{folder}/unreadable").collect()}
    delivered = Tables(spark, odd).movie_history.filter(parse_watched_at("watched_at").isNull()).groupBy("account_id").count().collect()
    assert delivered and all(unreadable[r.account_id] >= r["count"] for r in delivered)


def test_pairs_are_appended_and_a_stopped_pairing_resumes(spark, odd, monkeypatch):
    run, table = scratch_path(spark, "test-run"), scratch_path(spark, "test-pairs")
    new = reconcile_jobs.pair_greedy(spark, odd, run, table)
    prior = Tables(spark, odd).prior_pairs
    stored = read_latest(spark, table)
    assert stored.count() == prior.count() + new.count() and prior.select(*stored.columns).exceptAll(stored).isEmpty()
    # The walk is done: calling again with the same folder reads its result.
    monkeypatch.setattr(pairing, "pair_title", None)
    again = reconcile_jobs.pair_greedy(spark, odd, run, table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))
