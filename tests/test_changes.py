"""Dateless matches, single parsing, and the figures that a delivery restates."""

from __future__ import annotations

from datetime import date

from duelstat.operators import cleaning, maps
from duelstat.plans import jobs
from duelstat.plans.model import GameModel
from tests.conftest import event, events_df
from tests.test_published import played


def test_a_match_without_a_date_counts_on_no_day(spark):
    rows = [("u1", "m", date(2026, 2, 1), 1.0), ("u1", "m", None, 0.0), ("u2", "m", None, 1.0)]
    player_matches = spark.createDataFrame(rows, "user_id string, map_id string, date date, outcome double")
    dated = player_matches.selectExpr("map_id", "date", "cast(10 as long) as duration")
    users = spark.createDataFrame([], "user_id string, username string, country string, ts long, id long")
    got = maps.map_stats(dated, player_matches, users)
    assert [tuple(r) for r in got.collect()] == [("m", date(2026, 2, 1), 10.0, None, 1)]
    best = maps.cumulative_best_player(player_matches, users, maps.daily_map_activity(dated)).first()
    assert (best.best_user_id, best.best_ratio) == ("u1", 1.0)


def test_filters_on_payload_fields_do_not_parse_again(spark):
    m = GameModel(spark, events_df(spark, played(1, 86_400)), spark.createDataFrame([("m", "M")], "map_id string, map_name string"))
    checked = [cleaning.valid_registrations(m.parsed), cleaning.valid_pings(m.parsed), m.valid_match_reports,
               cleaning.unrecoverable_reports(m.valid_match_reports, m.catalog, cleaning.MATCH_FINISH), cleaning.rejected_events(m.annotated)]
    for frame in checked:
        assert "from_json" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_restated_days_turn_the_old_statistics_into_the_new(spark, tmp_path):
    folder = str(tmp_path)
    names = [event(i, 5, "registration", f"u{i}", {"username": f"n{i}", "country": "DEU", "device_os": "iOS"}) for i in (1, 2)]
    events_df(spark, names + played(10, 86_400) + played(20, 3 * 86_400)).write.parquet(f"{folder}/game_events.parquet")
    spark.createDataFrame([("m", "M")], "map_id string, map_name string").write.parquet(f"{folder}/map_catalog.parquet")
    late = played(40, 90_000) + played(60, 5 * 86_400)
    lines = events_df(spark, late).selectExpr(
        "'landing/late.jsonl' as file_name", "id as line_no",
        """concat('{"id": ', id, ', "timestamp": ', ts, ', "event_type": "', event_type, '", "user_id": "', user_id, '", "event_data": ', event_data, '}') as line""")
    lines.write.parquet(f"{folder}/event_lines.parquet")
    old = {(r.map_id, r.date): r for r in jobs.map_stats(spark, folder).collect()}
    restated = jobs.restated_map_stats(spark, folder).collect()
    raw_maps = spark.read.parquet(f"{folder}/map_catalog.parquet")
    new = {(r.map_id, r.date): r for r in GameModel(spark, jobs.merge_event_delivery(spark, folder), raw_maps).map_stats.collect()}
    figures = lambda r: (r.match_cnt, r.avg_playtime, r.best_player_username)
    result = {key: figures(r) for key, r in old.items()}
    for r in restated:
        key = (r.map_id, r.date)
        assert r.change == ("changed" if key in old and key in new else "added" if key in new else "removed")
        result[key] = (r.new_match_cnt, r.new_avg_playtime, r.new_best_player_username)
    assert result == {key: figures(r) for key, r in new.items()}
    assert {r.date: r.change for r in restated} == {date(1970, 1, 2): "changed", date(1970, 1, 6): "added"}
