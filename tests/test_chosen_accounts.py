"""Runs for chosen accounts, pairs that a full run would choose otherwise, snapshots and medians."""

from __future__ import annotations

import random
from collections import defaultdict

from viewsync.operators.ranking import lower_median
from viewsync.plans import report_jobs
from viewsync.session import scratch_path
from viewsync.sources.sinks import read_latest, write_snapshot


def test_full_pairs_share_an_id_with_stored_ones(spark, odd):
    rows = report_jobs.pair_stability(spark, odd).collect()
    for side in ("full", "incremental"):
        ids = [r.remote_id for r in rows if r.chosen_by == side]
        assert ids and len(ids) == len(set(ids))
    assert not any(r.stored for r in rows if r.chosen_by == "full")


def test_a_crashed_write_does_not_block_later_ones(spark):
    root = scratch_path(spark, "snapshots")
    write_snapshot(spark.range(1), root)
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v000002")
    assert write_snapshot(spark.range(3), root).endswith("v000003")
    assert read_latest(spark, root).count() == 3


def test_lower_median_with_many_equal_values(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([0, 0, 0, 1, -5, rng.randint(-10**6, 10**6)])) for g in (1, 2, None) for _ in range(rng.randint(1, 400))]
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    got = lower_median(spark.createDataFrame(rows, "g int, v bigint"), ["g"], "v", "m").collect()
    assert {r.g: r.m for r in got} == {g: sorted(v)[(len(v) - 1) // 2] for g, v in groups.items()} and len(got) == 3
