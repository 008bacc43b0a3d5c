"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from viewsync.plans import model_jobs, report_jobs
from viewsync.plans.context import Pass


def test_sketches_meet_their_bounds(spark, odd):
    plays = Pass(spark, odd).remote_with_kind().filter(F.col("title_trakt").isNotNull()).collect()
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in plays:
        exact[r.account_id].add((r.kind, r.title_trakt))
        counts[(r.kind, r.title_trakt)] += 1
    est = {r.account_id: r.titles for r in report_jobs.approx_distinct_titles(spark, odd).collect()}
    assert set(est) == set(exact)
    for acct, titles in exact.items():
        n = len(titles)
        assert est[acct] == n if n <= 100 else abs(est[acct] - n) <= 0.05 * n
    total = sum(counts.values())
    top = {(r.kind, r.title_trakt): r.est_plays for r in report_jobs.approx_top_titles(spark, odd).collect()}
    for key, n in counts.items():
        if n > 0.001 * total:
            assert key in top
        if n < 0.0005 * total:
            assert key not in top
    for key, est_n in top.items():
        assert counts[key] - 0.0005 * total <= est_n <= counts[key]


def test_drift_quantiles_within_rank_tolerance(spark, odd):
    pairs = Pass(spark, odd).new_pairs.collect()
    values = defaultdict(list)
    for r in pairs:
        values[r.account_id].append(abs(r.time_diff))
    got = {r.account_id: r for r in report_jobs.approx_drift_quantiles(spark, odd).collect()}
    for acct, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            v = got[acct][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tolerance = max(1, 0.01 * n) if n > 100 else 0
            assert ranks and min(abs(r - want_rank) for r in ranks) <= tolerance


def test_sample_is_reproducible_and_sized(spark, odd):
    pairs = {(r.local_id, r.remote_id, r.account_id, r.time_diff)
             for r in Pass(spark, odd).new_pairs.collect()}
    per_account = defaultdict(int)
    for p in pairs:
        per_account[p[2]] += 1
    first = report_jobs.sample_pairs_for_review(spark, odd, k=20, seed=3).collect()
    again = report_jobs.sample_pairs_for_review(spark, odd, k=20, seed=3).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = defaultdict(int)
    for r in first:
        assert (r.local_id, r.remote_id, r.account_id, r.time_diff) in pairs
        got[r.account_id] += 1
    assert dict(got) == {a: min(20, n) for a, n in per_account.items()}


def test_identity_clusters_equal_union_find(spark, odd):
    p = Pass(spark, odd)
    groups = []
    for r in p.remote_movies.collect():
        groups.append([f"{s}:{getattr(r, s)}" for s in ("trakt", "imdb", "tmdb") if getattr(r, s) is not None])
    for r in p.remote_episodes.collect():
        groups.append([f"{s}:{getattr(r, s)}" for s in ("show_trakt", "show_tvdb", "show_imdb", "show_tmdb")
                       if getattr(r, s) is not None])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        for node in g:
            find(node)
        for node in g[1:]:
            parent[find(node)] = find(g[0])
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.node: (r.cluster, r.size) for r in report_jobs.title_identity_clusters(spark, odd).collect()}
    assert got == want


def test_match_scorer_beats_chance_on_held_out_plays(spark, tiny):
    scored = model_jobs.match_score_model(spark, tiny)
    row = scored.select("heldout_auc").first()
    assert row.heldout_auc > 0.8


def test_device_offsets_are_lower_medians(spark, odd):
    p = Pass(spark, odd)
    devices = {r.id: r.device_id for r in p.staged.select("id", "device_id").collect()}
    diffs = defaultdict(list)
    for r in p.new_pairs.collect():
        diffs[(r.account_id, devices[r.local_id])].append(r.time_diff)
    want = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in diffs.items()}
    got = {(r.account_id, r.device_id): r.median_diff for r in report_jobs.drift_by_device(spark, odd).collect()}
    assert got == want


def test_sessions_with_many_equal_times(spark):
    from pyspark.sql import functions as F

    from viewsync.operators.reports import watch_sessions

    # Eight plays at each of 60 times; a new session every third time, 5 hours after the last.
    plays = spark.range(480).select(
        F.lit(1).alias("account_id"), F.when(F.col("id") % 2 == 0, "movie").otherwise("episode").alias("kind"),
        F.timestamp_seconds(F.floor(F.col("id") / 8) * 60 + F.floor(F.col("id") / 24) * 18000).cast(
            "timestamp_ntz").alias("watched_at")).repartition(7)
    assert [(r.plays, r.episode_plays) for r in watch_sessions(plays).collect()] == [(24, 12)] * 20
