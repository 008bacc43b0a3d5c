"""Whole runs: staging is idempotent, a stopped run resumes to the same tables, plans stay lean."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from viewsync import schemas

from viewsync.operators import linking, repair
from viewsync.plans import reconcile_jobs
from viewsync.plans.context import Pass
from viewsync.sources import remote
from viewsync.sources.local import both_logs, stage_views, staged_rows
from viewsync.sources.sinks import insert_if_absent, read_latest
from viewsync.sources.tables import Tables


def _worked_inputs(spark):
    """A made-up account 1 with five plays, and account 2, which has no remote history."""
    def at(*parts):
        return dt.datetime(2024, *parts)

    def movie(play, watched, number):
        return {"id": play, "account_id": 1, "watched_at": watched, "action": "watch", "received_at": at(8, 1),
                "movie": {"title": f"Movie {number}", "year": 2000, "ids": {"trakt": number, "slug": "m", "imdb": f"tt{number}", "tmdb": number}}}

    def view(play, account, guid, kind, section, viewed):
        return {"id": play, "account_id": account, "guid": guid, "metadata_type": kind, "library_section_id": section, "viewed_at": viewed}

    def rollup(number, account, guid, plays):
        return {"id": number, "account_id": account, "guid": guid, "view_count": plays, "last_viewed_at": at(1, 1), "updated_at": at(1, 1)}

    guid = "com.medialib.agent.{}?lang=en".format
    rows = {
        "movie_history": [movie(1, "2024-01-10T17:00:00.000Z", 1), movie(2, "2024-01-11T01:30:00.000Z", 2)],
        "episode_history": [{"id": 3, "account_id": 1, "watched_at": "2024-07-01T00:00:00.000Z", "action": "watch", "received_at": at(8, 1),
                             "show": {"title": "Show", "year": 2000, "ids": {"tvdb": 70}},
                             "episode": {"season": 1, "number": 2, "title": "Two", "ids": {}}}],
        "library_views": [
            view(10, 1, guid("imdb://tt1"), 1, 1, at(1, 10, 12, 5)),      # five minutes late: corrected
            view(11, 1, guid("thetvdb://70/1/2"), 4, 2, at(6, 30, 20)),   # equal on the New York clock
            view(12, 1, guid("imdb://tt9"), 1, 1, at(2, 1)),              # never watched remotely: deleted
            view(13, 1, guid("lastfm://x"), 10, 3, at(2, 2)),             # music stays
            view(14, 2, guid("imdb://tt1"), 1, 1, at(2, 3))],             # an account without remote history stays
        "library_items": [{"id": 100, "guid": guid("imdb://tt2"), "section_type": "movie", "library_section_id": 1, "metadata_type": 1,
                           "title": "Movie 2", "added_at": at(1, 1)}],
        "item_settings": [rollup(1, 1, guid("imdb://tt1"), 5), rollup(2, 1, guid("imdb://tt9"), 1), rollup(3, 2, guid("imdb://tt1"), None)],
    }
    return guid, at, Tables(spark, "").with_overrides(**{
        name: spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in rows.get(name, [])], schema)
        for name, schema in schemas.INPUTS.items()})


def test_corrections_reach_the_staged_copy(spark, odd, tmp_path):
    views = reconcile_jobs.apply_corrections(spark, odd, str(tmp_path))
    staged = read_latest(spark, f"{tmp_path}/staged")
    times = {r.id: r.viewed_at for r in views.select("id", "viewed_at").collect()}
    copied = {r.id: r.viewed_at for r in staged.select("id", "viewed_at").collect()}
    fixed = {r.local_id: r.new_viewed_at for r in reconcile_jobs.time_corrections(spark, odd).collect()}
    assert fixed and all(copied[play] == time == times.get(play, time) for play, time in fixed.items())


def test_corrections_equal_the_candidates_of_all_pairs(spark, odd):
    p = Pass(spark, odd)
    joined = repair.time_corrections(linking.paired_candidates(p.all_pairs, *p.shared_plays))
    assert p.prior_pairs.count() and sorted(p.corrections.collect()) == sorted(joined.select(*p.corrections.columns).collect())


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "kept")], "id bigint, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "added")], "id bigint, v string")
    got = {tuple(r) for r in insert_if_absent(stored, batch, ["id"]).collect()}
    assert got == {(1, "old"), (2, "kept"), (3, "added")}


def test_prune_keeps_paired_out_of_scope_and_local_only_rows(spark):
    views = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, 1, 10), (3, 1, 3, 1), (4, 2, 1, 1)],
        "id bigint, account_id bigint, library_section_id int, metadata_type int")
    pairs = spark.createDataFrame([(1, 100)], "local_id bigint, remote_id bigint")
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    marked = repair.mark_doomed(views, pairs, accounts)
    # Paired play stays; type-10 play in section 1 goes; section 3 and a local-only account stay.
    assert {r.id for r in marked.filter("NOT doomed").collect()} == {1, 3, 4}
    assert {r.id for r in marked.filter("doomed").collect()} == {2}


def test_rollup_refresh_rules(spark):
    settings = spark.createDataFrame(
        [(1, 1, "g1", None, None), (2, 1, "g2", 5, None), (3, 1, "g3", 1, None),
         (4, 1, None, 3, None)],
        "id bigint, account_id bigint, guid string, view_count int, last_viewed_at timestamp_ntz")
    plays = spark.createDataFrame(
        [(1, "g1", None), (1, "g1", None), (1, "g3", None), (1, "g3", None)],
        "account_id bigint, guid string, viewed_at timestamp_ntz")
    got = {r.id: r.view_count for r in repair.refresh_view_count(settings, plays).collect()}
    # NULL count stays NULL; no plays keeps 5; stale 1 becomes 2; NULL guid never matches.
    assert got == {1: None, 2: 5, 3: 2, 4: 3}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_avoid_cartesian_and_nested_loops(spark, tiny):
    for job in (reconcile_jobs.link_candidates, reconcile_jobs.match_catalog,
                reconcile_jobs.apply_corrections):
        plan = _plan(job(spark, tiny))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(reconcile_jobs.parse_guid(spark, tiny))
    assert "ReadSchema: struct<id:bigint,account_id:bigint,guid:string>" in plan
    views = Tables(spark, tiny).library_views.filter(F.col("library_section_id") == 1).select("id")
    assert "PushedFilters: [IsNotNull(library_section_id), EqualTo(library_section_id,1)]" in _plan(views)


def _shuffles_with(df, column: str) -> int:
    """How many shuffles of the plan carry ``column``."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\]]*\b{column}#", plan.getvalue()))


def test_pruning_shuffles_whole_plays_once(spark, tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert _shuffles_with(Pass(spark, tiny).marked_views, "grandparent_title") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repairing_both_logs_shuffles_whole_plays_once(spark, tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert _shuffles_with(Pass(spark, tiny).marked_logs, "grandparent_title") == 1
        assert _shuffles_with(Pass(spark, tiny).pruned_staged, "grandparent_title") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_refreshing_counts_shuffles_rollups_once(spark):
    settings = spark.createDataFrame([(1, 1, "g", 5)], "id bigint, account_id bigint, guid string, view_count int")
    plays = spark.createDataFrame([(1, "g")], "account_id bigint, guid string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert _shuffles_with(repair.refresh_view_count(settings, plays), "view_count") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_landing_shuffles_only_what_is_used(spark, tiny):
    plays = remote.land_episodes(Tables(spark, tiny).episode_history).select("id", "show_tvdb", "watched_at")
    assert _shuffles_with(plays, "show_tvdb") == 1
    assert _shuffles_with(plays, "episode_title") == _shuffles_with(plays, "watched_raw") == 0
