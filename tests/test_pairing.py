"""Pairing equals the sequential walk; ranking and grouping helpers equal plain Python."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewsync.operators import linking, pairing
from viewsync.operators.graph import connected_components
from viewsync.operators.ranking import lower_median, top_k_per_group
from viewsync.operators.title_walk import LOCAL, REMOTE, pair_title
from viewsync.session import scratch_path
from viewsync.sources.sinks import StepStore

START = dt.datetime(2024, 1, 10, 12)
LOCAL_SCHEMA = "account_id bigint, agent string, join_key string, local_id bigint, local_time timestamp_ntz"
REMOTE_SCHEMA = ("account_id bigint, agent string, join_key string, remote_id bigint, web_id string, season int, "
                 "episode int, remote_time timestamp_ntz")
PAIR_SCHEMA = "account_id bigint, local_id bigint, remote_id bigint"


def _store(spark):
    return StepStore(spark, scratch_path(spark, f"test-{uuid.uuid4().hex[:8]}"))


def walk(local, remote, prior=(), exact_only=False):
    """The sequential definition: sort all candidates by the visit order, accept when both ids are free."""
    used_l, used_r = {p[1] for p in prior}, {p[2] for p in prior}
    rows = [(l[3], r[3], r[4].lower(), r[5], r[6], r[7] - l[4]) for l in local for r in remote
            if l[:3] == r[:3] and l[4] is not None and r[7] is not None]

    def key(row):
        lid, rid, web, season, episode, diff = row
        return diff != 0, web, season is not None, season or 0, episode is not None, episode or 0, abs(diff), lid, rid

    out = set()
    for row in sorted(rows, key=key):
        if row[0] not in used_l and row[1] not in used_r and not (exact_only and row[5]):
            used_l.add(row[0])
            used_r.add(row[1])
            out.add((row[0], row[1], row[5]))
    return out


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def frames(spark, local, remote, prior=()):
    return (spark.createDataFrame([(*row[:4], at(row[4])) for row in local], LOCAL_SCHEMA),
            spark.createDataFrame([(*row[:7], at(row[7])) for row in remote], REMOTE_SCHEMA),
            spark.createDataFrame(list(prior), PAIR_SCHEMA))


def pairs(spark, local, remote, prior=(), exact_only=False):
    found = pairing.pair_plays(*frames(spark, local, remote, prior), _store(spark), exact_only).collect()
    assert all(r.account_id == 1 + r.local_id // 100 and r.exact == (r.time_diff == 0) for r in found)
    return {(r.local_id, r.remote_id, r.time_diff) for r in found}


def imdb(play, seconds):
    """A local play of the movie tt1, known by its IMDB id."""
    return 1, "imdb:", "tt1", play, seconds


def tmdb(play, seconds):
    return 1, "themoviedb:", "9", play, seconds


def movie(play, seconds):
    """A remote play of tt1, under both of its ids."""
    return [(1, "imdb:", "tt1", play, "tt1", None, None, seconds), (1, "themoviedb:", "9", play, "9", None, None, seconds)]


def test_greedy_is_not_optimal(spark):
    # Local A 12:00, B 12:10; remote 1 12:06, 2 12:17: B-1 is nearest, then A-2.
    assert pairs(spark, [imdb(10, 0), imdb(11, 600)], movie(1, 360) + movie(2, 1020)) == {(11, 1, -240), (10, 2, 1020)}


def test_identifier_order_beats_distance(spark):
    # Remote 1 is reachable by IMDB 'tt1' (A, 60 s away) and TMDB '9' (B, 3 h away).
    assert pairs(spark, [imdb(10, 60), tmdb(11, 10800)], movie(1, 0)) == {(11, 1, -10800)}


def test_exact_beats_identifier_order(spark):
    assert pairs(spark, [imdb(10, 0), tmdb(11, 10800)], movie(1, 0)) == {(10, 1, 0)}


def test_exact_ties_break_by_ids(spark):
    assert pairs(spark, [imdb(11, 0), imdb(10, 0)], movie(2, 0) + movie(1, 0)) == {(10, 1, 0), (11, 2, 0)}


def test_prior_pairs_are_permanent(spark):
    local, remote = [imdb(11, 0), imdb(10, 0)], movie(1, 0)
    assert pairs(spark, local, remote, prior=[(1, 10, 1)]) == set()
    assert pairs(spark, local, remote + movie(2, 5), prior=[(1, 10, 1)]) == {(11, 2, 5)}


def test_no_distance_limit(spark):
    three_years = 3 * 365 * 86400
    assert pairs(spark, [imdb(10, 0)], movie(1, three_years)) == {(10, 1, three_years)}


KEYS = [("themoviedb:", "1/2/3", "1", 2, 3), ("thetvdb:", "1/2/3", "1", 2, 3), ("thetvdb:", "70/2/3", "70", 2, 3),
        ("themoviedb:", "1", "1", None, None), ("imdb:", "tt1", "TT1", None, None)]
times = st.one_of(st.none(), st.integers(0, 40))
local_rows = st.lists(st.tuples(st.integers(1, 2), st.sampled_from(KEYS), times), min_size=1, max_size=14)
remote_rows = st.lists(st.tuples(st.integers(1, 2), st.sets(st.sampled_from(KEYS), min_size=1, max_size=3), times), min_size=1, max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(local_rows, remote_rows, st.booleans())
def test_pairs_equal_sequential_walk(spark, local, remote, exact_only):
    # Remote plays with any mix of keys tie several titles together.
    local = [(a, key[0], key[1], a * 100 - 100 + k, t) for k, (a, key, t) in enumerate(local)]
    remote = [(a, key[0], key[1], k, *key[2:], t) for k, (a, keys, t) in enumerate(remote) for key in keys]
    assert pairs(spark, local, remote, exact_only=exact_only) == walk(local, remote, exact_only=exact_only)


def test_title_walk_equals_sequential_walk():
    for seed in range(3000):
        rng = random.Random(seed)
        local = [(1, *rng.choice(KEYS)[:2], k, rng.randint(0, 30)) for k in range(rng.randint(0, 10))]
        remote = [(1, key[0], key[1], k, *key[2:], t) for k in range(rng.randint(0, 10)) for t in [rng.randint(0, 30)]
                  for key in rng.sample(KEYS, 2)]
        plays = [(LOCAL, row[:3], None, row[4], row[3]) for row in local]
        plays += [(REMOTE, r[:3], (r[4].lower(), r[5] is not None, r[5], r[6]), r[7], r[3]) for r in remote]
        assert set(pair_title(plays)) == walk(local, remote)


def test_often_played_title_needs_no_more_jobs(spark):
    """Gaps that shrink are the worst case: each pair only becomes the nearest once the one before is taken."""
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for n in (10, 1000):
        local = [imdb(k, 3 * (n - k) * (n - k)) for k in range(n)]
        remote = [row for k in range(n) for row in movie(k, 3 * (n - k) * (n - k) + n - k)]
        spark.sparkContext.setJobGroup(f"plays-{n}", "pairing")
        found = pairing.pair_plays(*frames(spark, local, remote), _store(spark)).count()
        jobs.append(len(tracker.getJobIdsForGroup(f"plays-{n}")))
        assert found == n
    assert jobs[1] <= jobs[0]


def test_open_candidates_are_counted_from_plays(spark):
    local, remote, prior = frames(spark, [imdb(1, 0), imdb(2, 5), imdb(3, None), tmdb(4, 1), (2, "imdb:", "tt1", 5, 0)],
                                  movie(1, 3) + movie(2, 9) + movie(3, None) + movie(4, 2), [(1, 1, 4)])
    assert [tuple(r) for r in pairing.count_open(local, remote, prior).collect()] == [(1, 4)]


def test_paired_plays_leave_before_plays_are_combined(spark):
    local, remote, prior = frames(spark, [imdb(1, 0), imdb(2, 5), imdb(3, None), tmdb(4, 1)],
                                  movie(1, 3) + movie(2, 9) + movie(3, None) + movie(4, 2), [(1, 1, 4)])
    found = pairing.open_candidates(local, remote, prior)
    assert {(r.local_id, r.remote_id, r.time_diff) for r in found.collect()} == {(2, 1, -2), (2, 2, 4), (4, 1, 2), (4, 2, 8)}


def test_rank_within_spans_partitions(spark):
    # One group far larger than a partition, plus NULL and small groups.
    rows = [(1, i % 97, i) for i in range(3000)] + [(None, 5, 1), (None, 1, 2), (2, 0, 3)]
    df = spark.createDataFrame(rows, "g bigint, v bigint, id bigint")
    ranked = pairing.rank_within(df, ["g"], [F.col("v"), F.col("id")], partitions=7)
    got = {r.id: r["rank"] for r in ranked.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_top_k_per_group(spark):
    rows = [(i % 3, (i * 37) % 101, i) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = {(r.g, r["rank"], r.id) for r in
           top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 5, salt_buckets=8).collect()}
    want = set()
    for g in range(3):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        want |= {(g, i + 1, r[2]) for i, r in enumerate(ordered)}
    assert got == want


def test_lower_median(spark):
    rows = [(1, v) for v in [5, 1, 9, 3]] + [(2, v) for v in [7, 7, 2]] + [(None, 4)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {(r.g, r.m) for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == {(1, 3), (2, 7), (None, 4)}


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "g")]
    nodes = sorted({n for e in edges for n in e} | {"z"})
    e = spark.createDataFrame(edges, "a string, b string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in connected_components(n, e, _store(spark)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "h": "a", "d": "d", "e": "d",
                   "f": "f", "z": "z"}


def test_only_keys_with_local_plays_are_searched_for_titles(spark):
    time = START
    remote = spark.createDataFrame([(1, "imdb:", "tt1", 7, "w", None, None, time), (1, "themoviedb:", "5", 7, "w", None, None, time)], REMOTE_SCHEMA)
    local = spark.createDataFrame([(1, "imdb:", "tt1", 3, time), (1, "themoviedb:", "5", 4, time)], LOCAL_SCHEMA)
    for plays, titles in ((local, 2), (local.filter("local_id = 3"), 0)):
        store = _store(spark)
        pairs = pairing.pair_plays(plays, remote, spark.createDataFrame([], PAIR_SCHEMA), store)
        assert [(r.local_id, r.remote_id) for r in pairs.collect()] == [(3, 7)]
        assert store.get("titles").count() == titles


def test_only_titles_of_both_logs_take_part(spark):
    local, remote, _ = frames(spark, [imdb(1, 0), imdb(2, None), (1, "imdb:", "tt8", 3, 0), (1, None, None, 4, 0), (2, "imdb:", "tt1", 5, 0)],
                              movie(7, 3) + [(1, "imdb:", "tt9", 8, "tt9", None, None, 0)])
    shared = linking.split_logs(linking.shared_titles(local, remote))
    assert [side.columns for side in shared] == [local.columns, ["account_id", "agent", "join_key", "remote_id", "web_id", "season", "episode", "remote_time"]]
    assert {(r.local_id, r.local_time) for r in shared[0].collect()} == {(1, at(0)), (2, None)}
    assert [(r.agent, r.remote_id, r.web_id, r.remote_time) for r in shared[1].collect()] == [("imdb:", 7, "tt1", at(3))]
