"""Streaming jobs end equal to the batch results, whatever arrives late, across restarts.

All players, ids and payloads here are made up for the tests.
"""

import uuid

from pyspark.sql import functions as F

from duelstat.operators import profiles
from duelstat.plans.model import GameModel
from duelstat.runtime import shared_dir
from duelstat.streaming import jobs as stream
from duelstat.streaming.game_stream import GameStreamPipeline
from duelstat.streaming.state import StreamState
from duelstat.sources.catalog import load_map_catalog
from tests.conftest import event, events_df

MAPS = [("m1", "Forest"), ("m2", "Lake"), (None, "Unnamed")]
OS = {"device_os": "iOS"}


def maps_df(spark):
    return spark.createDataFrame(MAPS, "map_id string, map_name string")


def ping(eid, ts, user="u1", os_="iOS"):
    return event(eid, ts, "session_ping", user, {"state": "in_progress", "device_os": os_})


def start(eid, ts, user, opp, map_id="m1"):
    return event(eid, ts, "match_start", user, {"opponent_id": opp, "map_id": map_id})


def finish(eid, ts, user, opp, outcome, map_id="m1"):
    return event(eid, ts, "match_finish", user, {"opponent_id": opp, "map_id": map_id, "outcome": outcome})


def register(eid, user):
    return event(eid, 0, "registration", user, {"username": user, "country": "SRB", **OS})


# Arrival in two runs; each run lands a list of files.
FIRST_RUN = [
    [register(1, "u1"), register(2, "u2"), ping(3, 0), ping(4, 240), ping(20, 500, "u2"),
     start(11, 900, "u1", "u2"), finish(10, 1000, "u1", "u2", 1, map_id="mX")],
    [ping(5, 10_000), event(None, 50, "session_ping", "u3", {"state": "ended", **OS}),
     start(30, 2000, "u1", "u2", "m2"), finish(31, 2100, "u1", "u2", "draw", "m2"),
     event(6, 3, "bogus", "u1", "{}")],
]
SECOND_RUN = [
    # the mirror that rescues finish 10, a ping bridging 0 and 240, an earlier copy of id 20
    [finish(13, 1000, "u2", "u1", 0), ping(7, 120), ping(20, 400, "u2")],
    # a late, earlier start that moves the first-in, first-out pairing; a late mirror of 31
    [start(14, 800, "u2", "u1"), finish(32, 2100, "u2", "u1", 0.5, "m2"),
     event(None, 40, "session_ping", "u4", {"state": "ended", **OS}), ping(3, 0)],
]


def land(spark, landing, files):
    for rows in files:
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def run_stream(spark, runs):
    root = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:10]}"
    for files in runs:
        land(spark, f"{root}/landing", files)
        stream.run_game_stream(spark, f"{root}/landing", maps_df(spark), f"{root}/state")
    return f"{root}/state"


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def batch_model(spark, all_rows):
    return GameModel(spark, events_df(spark, all_rows), maps_df(spark), materialize=False)


def test_final_tables_equal_batch_results(spark):
    state = run_stream(spark, [FIRST_RUN, SECOND_RUN])
    everything = [r for files in FIRST_RUN + SECOND_RUN for r in files]
    m = batch_model(spark, everything)
    got = {name: stream.maintained_table(spark, state, name) for name in
           ("deduped", "clean_events", "sessions", "playtime", "matches", "daily_map_counts", "user_stats", "map_stats")}
    sessions_by_user = m.sessions_by_user.drop("session_no")
    expected = {
        "deduped": m.deduped,
        "clean_events": m.clean_events,
        "sessions": sessions_by_user,
        "playtime": profiles.total_playtime(sessions_by_user).select("user_id", "total_playtime"),
        "matches": m.matches,
        "daily_map_counts": m.daily_map_activity,
        "user_stats": m.user_stats_all,
        "map_stats": m.map_stats,
    }
    for name, want in expected.items():
        cols = [c for c in want.columns if c in got[name].columns]
        assert rows(got[name], cols) == rows(want, cols), name


def test_late_reports_change_earlier_results(spark):
    state = run_stream(spark, [FIRST_RUN, SECOND_RUN])
    clean_ids = {r.id for r in stream.maintained_table(spark, state, "clean_events").collect()}
    assert 10 in clean_ids and 13 in clean_ids  # rescued by the late mirror
    deduped = stream.maintained_table(spark, state, "deduped")
    assert [r.ts for r in deduped.where(F.col("id") == 20).collect()] == [400]
    u1 = stream.maintained_table(spark, state, "sessions").where(F.col("user_id") == "u1")
    assert sorted((r.session_start, r.session_end) for r in u1.collect()) == [(0, 240), (10_000, 10_000)]
    found = stream.maintained_table(spark, state, "matches").where(F.col("map_id") == "m1")
    assert [(r.start_ts, r.finish_ts) for r in found.collect()] == [(800, 1000)]


def test_first_run_alone_matches_batch_over_first_files(spark):
    state = run_stream(spark, [FIRST_RUN])
    m = batch_model(spark, [r for files in FIRST_RUN for r in files])
    assert rows(stream.maintained_table(spark, state, "clean_events")) == rows(m.clean_events)
    assert 10 not in {r.id for r in stream.maintained_table(spark, state, "clean_events").collect()}


def test_restart_and_replay_take_effect_once(spark):
    root = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:10]}"
    land(spark, f"{root}/landing", FIRST_RUN)
    stream.run_game_stream(spark, f"{root}/landing", maps_df(spark), f"{root}/state")
    state = StreamState(spark, f"{root}/state")
    last_id, versions = state.last_commit()
    before = rows(state.read("clean_events"))
    # Nothing new landed: a restart commits nothing.
    stream.run_game_stream(spark, f"{root}/landing", maps_df(spark), f"{root}/state")
    assert state.last_commit() == (last_id, versions)
    # A replayed micro-batch (as after a crash between commit and checkpoint) is skipped.
    pipeline = GameStreamPipeline(spark, f"{root}/state", load_map_catalog(maps_df(spark)))
    pipeline.apply(events_df(spark, SECOND_RUN[0]), last_id)
    assert state.last_commit() == (last_id, versions)
    assert rows(state.read("clean_events")) == before
