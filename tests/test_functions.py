"""Scalar functions, page decoding and catalog search against hand-worked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewsync.functions import episode_key, movie_key, parse_guid, parse_watched_at, time_diff
from viewsync.functions import to_local_time
from viewsync.operators.backfill import match_catalog
from viewsync.sources.pages import decode_pages, page_play_rows

PREFIX = "com.medialib.agent."


def test_parse_guid(spark):
    rows = [(PREFIX + "imdb://tt0000001?lang=en",), (PREFIX + "THEMOVIEDB://501/2/5",),
            ("short://x?y",), ("lib://movie/abc",), ("no-slashes?q",), (None,),
            (PREFIX + "thetvdb://7001/2/5?a=b?c",)]
    df = spark.createDataFrame(rows, "guid string").select("guid", *parse_guid("guid"))
    got = {r.guid: (r.agent, r.key, r.has_query) for r in df.collect()}
    assert got[PREFIX + "imdb://tt0000001?lang=en"] == ("imdb:", "tt0000001", True)
    assert got[PREFIX + "THEMOVIEDB://501/2/5"] == ("themoviedb:", "501/2/5", False)
    assert got["short://x?y"] == ("", "x", True)
    assert got["lib://movie/abc"] == ("", "movie/abc", False)
    assert got["no-slashes?q"] == (None, None, True)
    assert got[None] == (None, None, None)
    assert got[PREFIX + "thetvdb://7001/2/5?a=b?c"] == ("thetvdb:", "7001/2/5", True)


def test_parse_watched_at(spark):
    cases = {
        "2024-01-10T17:00:00.000Z": dt.datetime(2024, 1, 10, 17, 0, 0),
        "2024-01-10T17:00:00Z": dt.datetime(2024, 1, 10, 17, 0, 0),
        "2024-01-10T17:00:00.5Z": dt.datetime(2024, 1, 10, 17, 0, 1),
        "2024-01-10T17:00:00.499999999Z": dt.datetime(2024, 1, 10, 17, 0, 0),
        "2024-12-31T23:59:59.999Z": dt.datetime(2025, 1, 1, 0, 0, 0),
        "2024-02-29T10:00:00Z": dt.datetime(2024, 2, 29, 10, 0, 0),
        "2023-02-29T10:00:00Z": None,
        "2024-01-10T24:00:00Z": None,
        "2024-01-10T23:59:60Z": None,
        "2024-01-10T17:00:00.000z": None,
        "2024-01-10 17:00:00Z": None,
        "2024-01-10T17:00:00.0000000000Z": None,
        " 2024-01-10T17:00:00Z": None,
        "": None,
        "01/10/2024": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.ts for r in df.select("raw", parse_watched_at("raw").alias("ts")).collect()}
    assert got == cases


def test_wall_clock_and_daylight_saving(spark):
    ntz = "timestamp_ntz"
    df = spark.createDataFrame(
        [(dt.datetime(2021, 11, 7, 5, 30), dt.datetime(2021, 11, 7, 6, 30),
          dt.datetime(2021, 3, 14, 7, 0), dt.datetime(2021, 3, 14, 1, 59))],
        f"a {ntz}, b {ntz}, c {ntz}, local {ntz}")
    r = df.select(to_local_time("a", "America/New_York").alias("a"),
                  to_local_time("b", "America/New_York").alias("b"),
                  time_diff(F.col("local"), to_local_time("c", "America/New_York")).alias("d")).first()
    # The repeated autumn hour collapses; the spring gap makes 01:59 -> 03:00 an hour and a minute.
    assert r.a == r.b == dt.datetime(2021, 11, 7, 1, 30)
    assert r.d == 3660


def test_wall_clock_math_ignores_session_zone(spark):
    ntz = "timestamp_ntz"
    df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 1, 59), dt.datetime(2021, 3, 14, 7, 0))],
                               f"local {ntz}, remote {ntz}")
    expr = time_diff(F.col("local"), to_local_time("remote", "America/New_York")).alias("d")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(expr).first().d == 3660
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_search_keys(spark):
    df = spark.createDataFrame([("tt1", 603, 7001, 2, None)],
                               "imdb string, tmdb bigint, show bigint, season int, episode int")
    r = df.select(movie_key("imdb", "imdb").alias("a"), movie_key("themoviedb", "tmdb").alias("b"),
                  episode_key("thetvdb", "show", "season", F.lit(5)).alias("c"),
                  episode_key("thetvdb", "show", "season", "episode").alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == ("imdb://tt1?", "themoviedb://603?", "thetvdb://7001/2/5?", None)


def test_decode_pages(spark):
    # Made-up page bodies covering valid, empty, truncated and non-array pages.
    good = ('[{"id": 1, "watched_at": "2024-01-10T17:00:00.000Z", "movie": {"title": "Caf\\u00e9", '
            '"year": 1999, "ids": {"trakt": 5, "slug": null, "imdb": "tt1", "tmdb": 9}}}, '
            '{"id": "2"}, 7, {"id": 3.5}, {"watched_at": "x"}, {"id": 4}]')
    ts = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame(
        [(1, 1, "movies", 1, ts, good), (2, 1, "movies", 2, ts, ""), (3, 1, "movies", 3, ts, "[]"),
         (4, 1, "movies", 4, ts, '[{"id": 1'), (5, 1, "episodes", 1, ts, "<html>oops</html>"),
         (6, 1, "episodes", 2, ts, '{"id": 1}')],
        "page_id bigint, account_id bigint, kind string, page int, fetched_at timestamp, body string")
    decoded = decode_pages(pages)
    plays = {(r.page_id, r.position): r for r in page_play_rows(decoded.plays).collect()}
    assert set(plays) == {(1, 0), (1, 5)}
    assert plays[(1, 0)].title == "Café" and plays[(1, 0)].tmdb == 9 and plays[(1, 0)].imdb == "tt1"
    assert plays[(1, 5)].watched_at is None
    bad_pages = {r.page_id: r.reason for r in decoded.bad_pages.collect()}
    assert bad_pages == {2: "empty_body", 4: "invalid_json", 5: "invalid_json", 6: "not_an_array"}
    bad = {(r.page_id, r.position) for r in decoded.bad_elements.collect()}
    assert bad == {(1, 1), (1, 2), (1, 3), (1, 4)}


def test_match_catalog_equals_substring_search(spark):
    # Made-up catalog guids, including ones without the query tail and odd agents.
    guids = [PREFIX + "imdb://tt1?lang=en", PREFIX + "imdb://tt1", PREFIX + "themoviedb://9?x",
             PREFIX + "themoviedb://99?x", PREFIX + "thetvdb://7001/2/5?lang=en",
             "x.fooimdb://tt1?", PREFIX + "themoviedb://501/1/1?lang=en", None,
             PREFIX + "imdb://TT1?lang=en", "a.imdb://tt1?b=themoviedb://9?"]
    items = spark.createDataFrame(
        [(i, g, 1, 1, "t", None, None, None, True) for i, g in enumerate(guids)],
        "item_id bigint, guid string, library_section_id int, metadata_type int, title string, "
        "grandparent_title string, parent_index int, index int, in_scope boolean")
    keys = [(1, 100, "imdb://tt1?", "themoviedb://9?"), (1, 101, "thetvdb://7001/2/5?", None),
            (1, 102, None, "themoviedb://501/1/1?"), (1, 103, "imdb://tt2?", "themoviedb://99?")]
    missing = spark.createDataFrame([(*k, None) for k in keys],
                                    "account_id bigint, remote_id bigint, primary_key string, "
                                    "tmdb_key string, watched_at timestamp_ntz")
    got = {(r.remote_id, r.item_id) for r in match_catalog(missing, items).collect()}
    want = {(k[1], i) for k in keys for i, g in enumerate(guids)
            if g is not None and any(key is not None and key in g for key in k[2:])}
    assert got == want


def test_line_break_behind_a_time_is_not_accepted(spark):
    from viewsync.functions.time import parse_watched_at

    df = spark.createDataFrame([("2024-01-10T17:00:00Z",), ("2024-01-10T17:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_watched_at("t")).collect()] == [False, True]


def test_only_whole_json_arrays_are_pages(spark):
    from viewsync.sources.pages import decode_pages

    # Page bodies deliberately corrupted for the test; the first two are valid.
    bodies = ['[{"id":1}]', '[{"id":2,"action":"a","action":"b"}]', '[{"id":3}] <html>', '[{"id":4}][{"id":5}]',
              '[{"id":6}],[{"id":7}]', '[{"id":8}]]', '{"id":9}', "", None, '[{"id":10}']
    pages = spark.createDataFrame([(k, 1, "movies", None, b) for k, b in enumerate(bodies)],
                                  "page_id long, account_id long, kind string, fetched_at timestamp, body string")
    decoded = decode_pages(pages)
    assert sorted(r.id for r in decoded.plays.select("id").collect()) == [1, 2]
    reasons = {r.page_id: r.reason for r in decoded.bad_pages.collect()}
    assert sorted(reasons) == [*range(2, 10)] and reasons[6] == "not_an_array" and reasons[7] == "empty_body"
