"""Chunked scans, pairing, best players and components against direct Python versions.

Inputs are random with many ties, and chunks are made tiny so that keys span many of
them; the distributed results must equal the naive definitions exactly.
"""

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from duelstat.functions.scans import running_sums
from duelstat.operators import graph, maps, matches, sessions


def test_running_sums_across_chunks(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(0, 200), i, rnd.randrange(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    got = {r.i: r.s for r in running_sums(df, ["k"], "t", ["t", "i"], {"s": F.col("v")}, chunk_seconds=7).collect()}
    for k in ("a", "b", None):
        total = 0
        for _, t, i, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            total += v
            assert got[i] == total


def test_sessions_across_chunks(spark):
    rnd = random.Random(11)
    rows, eid = [], 0
    for user in ("p", "q", "r"):
        t = 0
        for _ in range(150):
            t += rnd.choice([0, 30, 60, 119, 120, 121, 300, 2000])
            eid += 1
            rows.append((eid, t, user, rnd.choice(["iOS", "Android"])))
    pings = spark.createDataFrame(rows, "id long, ts long, user_id string, device_os string")
    flagged = sessions.flag_session_starts(pings, 120, chunk_seconds=100)
    got = sorted((r.user_id, r.session_start, r.session_end, r.device_os)
                 for r in sessions.sessions_by_user(flagged).collect())
    expected = []
    for user in ("p", "q", "r"):
        mine = sorted((r for r in rows if r[2] == user), key=lambda r: (r[1], r[0]))
        current = None
        for _, ts, _, os_ in mine:
            if current is None or ts - current[2] > 120:
                if current:
                    expected.append(tuple(current))
                current = [user, ts, ts, os_]
            else:
                current[2] = ts
                current[3] = min(current[3], os_)
        expected.append(tuple(current))
    assert got == sorted(expected)


def test_admit_and_pair_against_counting_definition(spark):
    rnd = random.Random(3)
    starts, finishes, eid = [], [], 0
    for key in ("k1", "k2", "k3"):
        for _ in range(60):
            eid += 1
            ts = rnd.randrange(0, 400)
            if rnd.random() < 0.5:
                starts.append((eid, "a", key, "m", ts))
            else:
                finishes.append((eid, "a", key, "m", ts, rnd.choice([0.0, 0.5, 1.0])))
    starts = list({(s[1], s[2], s[3], s[4]): s for s in starts}.values())  # one start per second
    s_df = spark.createDataFrame(starts, "id long, player_a string, player_b string, map_id string, ts long")
    f_df = spark.createDataFrame(finishes, "id long, player_a string, player_b string, map_id string, ts long, "
                                           "outcome double")
    ranked = matches.rank_reports(s_df, f_df, chunk_seconds=13)
    admitted = matches.admit_finishes(ranked, chunk_seconds=13)
    paired = matches.pair_matches(matches.sequence_starts(ranked), admitted)
    got = sorted((r.player_b, r.start_ts, r.finish_ts) for r in paired.collect())
    expected = []
    for key in ("k1", "k2", "k3"):
        ks = sorted((s for s in starts if s[2] == key), key=lambda s: (s[4], s[0]))
        kf = sorted((f for f in finishes if f[2] == key), key=lambda f: (f[4], f[0]))
        ok = []
        for f in kf:
            rank = sum(1 for g in kf if g[4] < f[4] or (g[4] == f[4] and g[0] <= f[0]))
            if rank <= sum(1 for s in ks if s[4] <= f[4]):
                ok.append(f)
        expected += [(key, s[4], f[4]) for s, f in zip(ks, ok)]
    assert got == sorted(expected)


def test_cumulative_best_player_against_rescan(spark):
    rnd = random.Random(5)
    day0 = date(2026, 2, 1)
    rows = [(rnd.choice(["u1", "u2", "u3", "u4"]), rnd.choice(["m1", "m2"]),
             day0 + timedelta(days=rnd.randrange(0, 40)), rnd.choice([0.0, 0.5, 1.0])) for _ in range(300)]
    pm = spark.createDataFrame(rows, "user_id string, map_id string, date date, outcome double")
    days = pm.select("map_id", "date").distinct()
    users = spark.createDataFrame([("u1", "one", 1, 1), ("u2", "two", 1, 2)],
                                  "user_id string, username string, ts long, id long").withColumn(
        "country", F.lit("X"))
    got = {(r.map_id, r.date): (r.best_user_id, r.best_ratio, r.best_player_username)
           for r in maps.cumulative_best_player(pm, users, days).collect()}
    names = {"u1": "one", "u2": "two"}
    for (map_id, day) in {(r[1], r[2]) for r in rows}:
        tally = defaultdict(lambda: [0, 0])
        for u, m, d, o in rows:
            if m == map_id and d <= day:
                tally[u][0] += o == 1.0
                tally[u][1] += 1
        best = min(tally, key=lambda u: (-(tally[u][0] / tally[u][1]), u))
        assert got[(map_id, day)] == (best, tally[best][0] / tally[best][1], names.get(best))


def test_components_against_union_find(spark):
    rnd = random.Random(9)
    players = [f"p{i:02d}" for i in range(40)]
    pairs = [tuple(sorted(rnd.sample(players, 2))) for _ in range(35)]
    df = spark.createDataFrame([(a, b) for a, b in pairs], "player_a string, player_b string")
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.opponent_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in {x for pair in pairs for x in pair}:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == expected
