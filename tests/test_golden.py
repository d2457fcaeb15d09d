"""A small hand-checked game: every derived table against results worked out by hand."""

from datetime import date

import pytest

from duelstat.operators import reports
from duelstat.plans.model import GameModel
from tests.conftest import event, events_df

T = 1775001600  # 2026-04-01 00:00:00 UTC
REG, PING, START, FINISH = "registration", "session_ping", "match_start", "match_finish"


def golden_rows():
    def ping(os_):
        return {"state": "in_progress", "device_os": os_}

    return [
        event(1, T - 86400, REG, "u1", {"username": "ana", "country": "SRB", "device_os": "iOS"}),
        event(2, T - 86400, REG, "u2", {"username": "bob", "country": "USA", "device_os": "Android"}),
        event(3, T - 86400, REG, "u3", {"username": "cy", "country": "SRB", "device_os": "iOS"}),
        event(4, T + 0, PING, "u1", ping("iOS")),
        event(5, T + 120, PING, "u1", ping("iOS")),
        event(6, T + 240, PING, "u1", ping("iOS")),
        event(7, T + 361, PING, "u1", ping("Android")),
        event(8, T + 0, PING, "u2", ping("Android")),
        event(9, T + 100, PING, "u2", ping("iOS")),
        event(9, T + 105, PING, "u2", ping("iOS")),
        event(11, T + 10, START, "u1", {"opponent_id": "u2", "map_id": "m2"}),
        event(12, T + 10, START, "u2", {"opponent_id": "u1"}),
        event(13, T + 100, FINISH, "u1", {"opponent_id": "u2", "map_id": "m2", "outcome": 1}),
        event(14, T + 100, FINISH, "u2", {"opponent_id": "u1", "map_id": "m2"}),
        event(15, T + 130, START, "u1", {"opponent_id": "u2", "map_id": "m1"}),
        event(16, T + 230, FINISH, "u2", {"opponent_id": "u1", "map_id": "m1", "outcome": 0.5}),
        event(17, T + 86370, START, "u2", {"opponent_id": "u4", "map_id": "m2"}),
        event(18, T + 86430, FINISH, "u4", {"opponent_id": "u2", "map_id": "m2", "outcome": 1}),
        event(19, T + 172800, START, "u1", {"opponent_id": "u2", "map_id": "m2"}),
        event(20, T + 172850, FINISH, "u2", {"opponent_id": "u1", "map_id": "m2", "outcome": 1}),
    ]


@pytest.fixture(scope="module")
def golden(spark):
    maps = spark.createDataFrame([("m1", "Forest"), ("m2", "Lake")], "map_id string, map_name string")
    return GameModel(spark, events_df(spark, golden_rows()), maps)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_events(golden):
    assert golden.clean_events.count() == 19


def test_sessions(golden):
    got = rows(golden.sessions, "session_id", "user_id", "device_os", "session_start", "session_end", "duration")
    assert got == [(1, "u1", "iOS", T, T + 240, 240), (2, "u1", "Android", T + 361, T + 361, 0),
                   (3, "u2", "Android", T, T + 100, 100)]


def test_matches(golden):
    got = rows(golden.matches, "player_a", "player_b", "map_id", "start_ts", "finish_ts", "outcome")
    assert got == sorted([("u1", "u2", "m2", T + 10, T + 100, 1.0), ("u1", "u2", "m1", T + 130, T + 230, 0.5),
                          ("u2", "u4", "m2", T + 86370, T + 86430, 0.0),
                          ("u1", "u2", "m2", T + 172800, T + 172850, 0.0)])


def test_user_stats_all(golden):
    got = {r["username"]: r for r in golden.user_stats_all.collect()}
    assert set(got) == {"ana", "bob", "cy"}
    ana, bob, cy = got["ana"], got["bob"], got["cy"]
    assert (ana.fav_map, ana.fav_map_win_ratio, ana.total_playtime) == ("Lake", 0.5, 240)
    assert ana.total_win_ratio == pytest.approx(1 / 3) and ana.avg_matches_per_session == 1.5
    assert (bob.fav_map, bob.total_playtime, bob.total_win_ratio, bob.avg_matches_per_session) == (
        "Lake", 100, 0.25, 4.0)
    assert bob.fav_map_win_ratio == pytest.approx(1 / 3)
    assert (cy.fav_map, cy.fav_map_win_ratio, cy.total_playtime, cy.total_win_ratio,
            cy.avg_matches_per_session) == (None, None, None, 0.0, None)
    assert {r.registration_date for r in got.values()} == {date(2026, 3, 31)}


def test_user_stats_os(golden):
    got = rows(golden.user_stats_os, "username", "device_os", "fav_map", "fav_map_win_ratio",
               "total_playtime", "total_win_ratio", "avg_matches_per_session")
    expected = [("ana", "iOS", "Lake", 1.0, 240, 0.5, 2.0), ("ana", "Android", None, None, 0, None, 0.0),
                ("bob", "Android", "Lake", 0.0, 100, 0.0, 1.0), ("cy", None, None, None, None, None, None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_map_stats(golden):
    named = golden.map_stats.join(golden.catalog.maps, "map_id")
    got = rows(named, "map_name", "date", "avg_playtime", "best_player_username", "match_cnt")
    assert got == [("Forest", date(2026, 4, 1), 100.0, "ana", 1), ("Lake", date(2026, 4, 1), 90.0, "ana", 1),
                   ("Lake", date(2026, 4, 2), 60.0, "ana", 1), ("Lake", date(2026, 4, 3), 50.0, None, 1)]


def test_map_report_bounds_apply_after_accumulation(golden):
    got = reports.map_report(golden.map_stats, golden.catalog, "Lake", "2026-04-02", "2026-04-02").collect()
    assert [(r.date, r.best_player_username) for r in got] == [(date(2026, 4, 2), "ana")]


def test_user_report_by_os_both_oses(golden):
    got = reports.user_report_by_os(golden.user_stats_os, ["iOS", "Android"]).collect()
    assert [(r.username, r.total_playtime) for r in got] == [("ana", 240), ("bob", 100), ("ana", 0)]


def test_match_count_series(golden):
    recent = reports.recent_match_counts(golden.daily_map_activity, golden.catalog)
    got = {r.map_name: (r.dates, r.counts) for r in reports.match_count_series(recent).collect()}
    axis = [date(2026, 4, 1), date(2026, 4, 2), date(2026, 4, 3)]
    assert got == {"Forest": (axis, [1, 0, 0]), "Lake": (axis, [1, 1, 1])}


def test_resolve_map_is_case_sensitive(golden):
    assert reports.resolve_map(golden.catalog, "Lake").first().map_id == "m2"
    with pytest.raises(LookupError):
        reports.resolve_map(golden.catalog, "lake")


def test_map_report_rejects_bad_dates(golden):
    with pytest.raises(ValueError):
        reports.map_report(golden.map_stats, golden.catalog, "Lake", "2026-13-01")
