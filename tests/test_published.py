"""Reports read the published tables while these match the log, and odd JSON is told from whole objects."""

from __future__ import annotations

import pytest

from duelstat.operators.cleaning import extract_payload
from duelstat.plans import jobs
from tests.conftest import event, events_df

REPORTS = (jobs.user_report, jobs.user_report_by_os, jobs.recent_match_counts, jobs.total_playtime, jobs.matches_per_session)


def played(first_id: int, ts: int) -> list[tuple]:
    """One match of u1 against u2, during a session of each."""
    ids = iter(range(first_id, first_id + 10))
    rows = []
    for user, other, won in (("u1", "u2", 1), ("u2", "u1", 0)):
        match = {"opponent_id": other, "map_id": "m"}
        rows += [event(next(ids), ts, "session_ping", user, {"state": "started", "device_os": "iOS"}),
                 event(next(ids), ts + 10, "match_start", user, match),
                 event(next(ids), ts + 50, "match_finish", user, match | {"outcome": won}),
                 event(next(ids), ts + 60, "session_ping", user, {"state": "ended", "device_os": "iOS"})]
    return rows


def answers(spark, folder: str) -> list[list[str]]:
    return [sorted(map(str, job(spark, folder).collect())) for job in REPORTS]


def test_reports_use_published_tables_until_the_log_changes(spark, tmp_path):
    folder = str(tmp_path)
    users = [event(i, 5, "registration", f"u{i}", {"username": f"n{i}", "country": "DEU", "device_os": "iOS"}) for i in (1, 2)]
    events_df(spark, users + played(10, 86_400)).write.parquet(f"{folder}/game_events.parquet")
    spark.createDataFrame([("m", "M")], "map_id string, map_name string").write.parquet(f"{folder}/map_catalog.parquet")
    built = answers(spark, folder)
    counts = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder).collect()}
    assert counts == {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder).collect()}
    assert (counts["users"], counts["sessions"], counts["matches"], counts["player_matches"]) == (2, 2, 1, 2)
    assert answers(spark, folder) == built
    for view, rows in {"user_stats_all": 2, "user_stats_os": 2, "map_stats": 1}.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {view}").first().n == rows
    for job in REPORTS:
        assert not any("game_events" in file for file in job(spark, folder).inputFiles())

    events_df(spark, played(30, 90_000)).write.mode("append").parquet(f"{folder}/game_events.parquet")
    assert {r.total_playtime for r in jobs.total_playtime(spark, folder).collect()} == {120}


def test_fields_are_read_as_written_from_the_top_level(spark):
    texts = {'{"extra": {"username": 1.5}, "username": 1.50}': "1.50", '{"username": 1.50, "extra": [{"username": 1.5}]}': "1.50",
             '{"username": "a", "username": "b"}': "b", '{"username": "{}"}': "{}", '{"username": {"a": 1}}': None, '{"Username": "a"}': None,
             '{"username": 1.50}': "1.50", '{"username": 1e3}': "1e3", '{"username": "1.50"}': "1.50", '{"username": 7}': "7",
             '{"username": true}': "true", '{"username": [1]}': None, '{"username": "[1]"}': "[1]", '{"username": "a"} more': None}
    rows = [event(i, 1, "registration", "u", text) for i, text in enumerate(texts)]
    got = {r.event_data: r.username for r in extract_payload(events_df(spark, rows)).collect()}
    assert got == texts
