"""Pairing by title, viewings to upload and server zones equal plain Python over the odd tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from viewsync.operators.unlinked import zone_agreement
from viewsync.plans import unlinked_jobs
from viewsync.plans.context import Pass
from viewsync.session import scratch_path
from viewsync.sources.sinks import read_latest

NEW_YORK, UTC = ZoneInfo("America/New_York"), dt.timezone.utc


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def clock(time, zone=NEW_YORK):
    return time.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None)


@pytest.fixture(scope="module")
def data(spark, odd):
    """The landed and staged tables as rows, and the remote plays of each local key."""
    p = Pass(spark, odd)
    movies, episodes = p.remote_movies.collect(), p.remote_episodes.collect()
    names = defaultdict(list)
    for m in movies:
        for agent, key in (("imdb", m.imdb), ("themoviedb", m.tmdb)):
            if key:
                names[m.account_id, agent, lower(key)].append(m)
    for e in episodes:
        for agent, show in (("thetvdb", e.show_tvdb), ("themoviedb", e.show_tmdb)):
            if None not in (show, e.season, e.episode):
                names[e.account_id, agent, f"{show}/{e.season}/{e.episode}"].append(e)
    return p, movies, episodes, names


def key(row):
    match = re.match(r"^.{19}([^/]*):/{2}([^?]*)", row.guid or "", re.S)
    return (row.account_id, match[1].lower(), lower(match[2])) if match else None


def expected_rescue(data):
    p, movies, episodes, names = data
    local_taken = {r.local_id for r in p.all_pairs.collect()}
    remote_taken = {r.remote_id for r in p.all_pairs.collect()}
    years = defaultdict(set)
    for item in p.tables.library_items.select("guid", "year").collect():
        if item.year is not None:
            years[item.guid].add(item.year)
    by_title = defaultdict(list)
    for m in movies:
        by_title[m.account_id, 1, lower(m.title or "").strip(" ")].append(m)
    for e in episodes:
        by_title[e.account_id, 4, lower(e.show_title or "").strip(" "), e.season, e.episode].append(e)
    matches = []
    for v in p.staged.collect():
        if names.get(key(v)) or v.id in local_taken or v.viewed_at is None:
            continue
        title = lower((v.title if v.metadata_type == 1 else v.grandparent_title) or "").strip(" ")
        numbers = () if v.metadata_type == 1 else (v.parent_index, v["index"])
        for r in by_title.get((v.account_id, v.metadata_type, title, *numbers), ()) if title and None not in numbers else ():
            known = years[v.guid]
            if r.watched_at and r.id not in remote_taken and (numbers or not known or r.year is None or r.year in known):
                diff = int((clock(r.watched_at) - v.viewed_at.replace(microsecond=0)).total_seconds())
                matches.append((abs(diff), v.id, r.id, diff, clock(r.watched_at), v.account_id))
    out = {}
    for _, local, remote, diff, time, account in sorted(matches):
        if local not in out and remote not in remote_taken:
            remote_taken.add(remote)
            out[local] = (account, local, remote, diff, time)
    return set(out.values())


def test_rescue_and_upload(spark, odd, data):
    p, *_ = data
    table, refused = scratch_path(spark, "test-pairs"), scratch_path(spark, "test-refused")
    rescued = unlinked_jobs.rescue_unlinked_plays(spark, odd, table).collect()
    assert rescued and set(map(tuple, rescued)) == expected_rescue(data)
    stored = read_latest(spark, table).collect()
    assert len(stored) == p.all_pairs.count() + len(rescued) == len({r.local_id for r in stored}) and all(r.date_added for r in stored)

    paired = {r.local_id for r in stored}
    usable = {"imdb": r"tt[0-9]+", "themoviedb": r"[0-9]+(/[0-9]{1,9}){2}|[0-9]+", "thetvdb": r"[0-9]+(/[0-9]{1,9}){2}"}
    system = {"imdb": "imdb", "themoviedb": "tmdb", "thetvdb": "tvdb"}
    titles, not_usable = defaultdict(list), set()
    for v in p.scoped_views.collect():
        k = key(v)
        if v.viewed_at is not None and k and k[1] in usable and re.fullmatch(usable[k[1]], k[2]):
            titles[k].append((v.viewed_at, v.id))
        elif v.id not in paired:
            not_usable.add(v.id)
    want = set()
    for (account, agent, name), plays in titles.items():
        chain = []
        for play in [*sorted(plays), None]:
            if chain and (play is None or (play[0] - chain[-1][0]).total_seconds() > 2):
                if not paired & {i for _, i in chain}:
                    web, *numbers = name.split("/")
                    utc = chain[0][0].replace(tzinfo=NEW_YORK).astimezone(UTC).replace(tzinfo=None)
                    want.add((account, chain[0][1], system[agent], web, *(map(int, numbers) if numbers else (None, None)), utc))
                chain = []
            chain.append(play)
    assert want and set(map(tuple, unlinked_jobs.plays_to_upload(spark, odd, refused).collect())) == want
    assert {r.local_id for r in read_latest(spark, refused).collect()} == not_usable


def test_server_zones(spark, odd, data):
    p, _, _, names = data
    plays, agreeing = Counter(), Counter()
    for v in p.scoped_views.filter("viewed_at IS NOT NULL").collect():
        times = {r.watched_at for r in names.get(key(v), ()) if r.watched_at}
        plays[v.account_id] += bool(times)
        for zone in unlinked_jobs.ZONES:
            agreeing[v.account_id, zone] += v.viewed_at in {clock(t, ZoneInfo(zone)) for t in times}
    want = set()
    for account, n in plays.items():
        best = max(unlinked_jobs.ZONES, key=lambda z: agreeing[account, z])
        want |= {(account, z, n, agreeing[account, z], z == best and agreeing[account, z] > 0) for z in unlinked_jobs.ZONES if n}
    assert want and set(map(tuple, unlinked_jobs.infer_server_zones(spark, odd).collect())) == want


def test_zone_clocks_are_never_broadcast(spark):
    views = spark.createDataFrame([(1, 1, "com.plexapp.agents.imdb://tt1?lang=en", dt.datetime(2024, 1, 1, 7))],
                                  "id long, account_id long, guid string, viewed_at timestamp_ntz")
    aliases = spark.createDataFrame([(1, "imdb:", "tt1", dt.datetime(2024, 1, 1, 12))],
                                    "account_id long, agent string, join_key string, watched_at timestamp_ntz")
    found = zone_agreement(views, aliases, ("UTC", "America/New_York"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin \[[^]]*join_key", plan)
    assert set(map(tuple, found.collect())) == {(1, "UTC", 1, 0, False), (1, "America/New_York", 1, 1, True)}
