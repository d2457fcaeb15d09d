"""Matches and sessions are found without moving the same rows again and again.

All players and reports here are made up for the tests.
"""

import random
import uuid

import pytest

from duelstat.operators import matches, sessions
from duelstat.runtime import shared_dir
from duelstat.streaming import game_stream
from duelstat.streaming.game_stream import GameStreamPipeline, MicroBatch
from duelstat.streaming.state import StreamState
from tests.conftest import catalog, event, events_df


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def random_reports(spark):
    rnd = random.Random(21)
    moments = {(rnd.choice("bcd"), rnd.choice(["m1", "m2", None]), rnd.randrange(0, 400)) for _ in range(150)}
    starts = [(i, "a", b, m, ts) for i, (b, m, ts) in enumerate(sorted(moments, key=repr))]
    finishes = [(rnd.choice([None, 1000 + i]), "a", rnd.choice("bcd"), rnd.choice(["m1", "m2", None]), rnd.randrange(0, 400),
                 rnd.choice([0.0, 0.5, 1.0, None])) for i in range(150)]
    columns = "id long, player_a string, player_b string, map_id string, ts long"
    return spark.createDataFrame(starts, columns), spark.createDataFrame(finishes, f"{columns}, outcome double")


def test_matches_need_one_shuffle_of_merged_reports(spark):
    starts, finishes = random_reports(spark)
    found = matches.pair_ranked(matches.rank_reports(starts, finishes))
    assert shuffles(found) == 1
    chunked = matches.rank_reports(starts, finishes, chunk_seconds=13)
    want = matches.pair_matches(matches.sequence_starts(chunked), matches.admit_finishes(chunked, chunk_seconds=13))
    assert rows(found) == rows(want) and rows(found)


def test_sessions_shuffle_each_ping_once(spark):
    rnd = random.Random(22)
    pings = [(i, rnd.randrange(0, 40_000), rnd.choice("pqr"), rnd.choice(["iOS", "Android"])) for i in range(600)]
    df = spark.createDataFrame(pings, "id long, ts long, user_id string, device_os string")
    found = sessions.player_sessions(df, 120, chunk_seconds=100)
    assert shuffles(found) == 2  # the pings, then their stretches
    want = sessions.sessions_by_user(sessions.flag_session_starts(df, 120, chunk_seconds=100))
    assert rows(found) == rows(want.select(*found.columns))


def test_stored_events_are_not_shuffled_for_a_new_batch(spark, monkeypatch):
    moved, rewrite = [], StreamState.rewrite

    def watched(state, name, df, *rest):
        moved.append((name, shuffles(df)))
        rewrite(state, name, df, *rest)

    monkeypatch.setattr(StreamState, "rewrite", watched)
    root = f"{shared_dir(spark)}/movement-test-{uuid.uuid4().hex[:10]}"
    pipeline = GameStreamPipeline(spark, root, catalog(spark, [("m1", "Forest")]), buckets=2)
    ping = lambda eid, ts: event(eid, ts, "session_ping", "u1", {"state": "ended", "device_os": "iOS"})
    versions = {}
    for batch_id, batch in enumerate([[ping(1, 50), ping(2, 60)], [ping(1, 40), ping(2, 70), ping(3, 80)]]):
        step = MicroBatch(pipeline.state, batch_id, versions, pipeline._empty_tables)
        pipeline._clean(step, events_df(spark, batch))
        versions = step.versions
    assert moved == [("deduped", 0), ("clean_events", 0)] * 2
    assert sorted((r.id, r.ts) for r in step.current("clean_events").collect()) == [(1, 40), (2, 60), (3, 80)]


def test_stored_events_stay_in_place_above_the_broadcast_threshold(spark, monkeypatch):
    """The few keys that meet stored events are sent to every task even where Spark would shuffle both sides."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        test_stored_events_are_not_shuffled_for_a_new_batch(spark, monkeypatch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("folders", [32, 1])
def test_a_batch_adds_to_stored_events_without_writing_them_again(spark, monkeypatch, folders):
    """Unless there are too many folders: then they are merged, with the same events."""
    written, rewrite = [], StreamState.rewrite

    def watched(state, name, df, *rest):
        written.append((name, df.count()))
        rewrite(state, name, df, *rest)

    monkeypatch.setattr(StreamState, "rewrite", watched)
    monkeypatch.setattr(game_stream, "MAX_LOG_FOLDERS", folders, raising=False)
    pipeline = GameStreamPipeline(spark, f"{shared_dir(spark)}/append-test-{uuid.uuid4().hex[:10]}", catalog(spark, [("m1", "Forest")]))
    ping = lambda eid, ts, state="ended": event(eid, ts, "session_ping", "u1", {"state": state, "device_os": "iOS"})
    batches = [[ping(i, 50 + i) for i in range(20)], [ping(1, 40), ping(2, 90), ping(20, 80), ping(3, 30, "lost")], [ping(1, 20), ping(3, 10)]]
    versions = {}
    for batch_id, batch in enumerate(batches):
        step = MicroBatch(pipeline.state, batch_id, versions, pipeline._empty_tables)
        pipeline._clean(step, events_df(spark, batch))
        versions = step.versions
    if folders > 1:
        assert written == [("deduped", 20), ("clean_events", 20), ("deduped", 3), ("clean_events", 2), ("deduped", 2), ("clean_events", 2)]
    want = sorted(({i: 50 + i for i in range(20)} | {1: 20, 3: 10, 20: 80}).items())
    for name in ("deduped", "clean_events"):
        assert sorted((r.id, r.ts) for r in pipeline.state.read(name, versions).collect()) == want
