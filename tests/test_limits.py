"""Inputs at the edges of what the jobs accept: far dates, clean deliveries, shared names, busy players."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from duelstat.functions.dates import utc_date
from duelstat.operators import maps, ratings, reports, sketches
from duelstat.runtime import shared_dir
from duelstat.sources.delivery import EventLog
from duelstat.sources.store import TableStore
from tests.conftest import catalog

LINE = '{{"id": {0}, "timestamp": 5, "event_type": "session_ping", "user_id": "u", "event_data": null}}'.format


def scratch(spark, name):
    return f"{shared_dir(spark)}/{name}-{tempfile.mktemp(dir='').strip('/')}"


def test_best_player_on_every_day_a_date_can_hold(spark):
    days = [-800_000, -1, 0, 1, 20_000, 131_072, 200_000, 2_900_000]
    rows = [("m", player, day, outcome) for i, day in enumerate(days)
            for player, outcome in (("a", float(i % 2)), ("b", float(i % 3 == 0)))]
    played = (spark.createDataFrame(rows, "map_id string, user_id string, day int, outcome double")
              .withColumn("date", F.date_from_unix_date("day")))
    users = spark.createDataFrame([(1, "a", "A", "DEU", "iOS", 1), (2, "b", "B", "DEU", "iOS", 1)],
                                  "id long, user_id string, username string, country string, device_os string, ts long")
    best = (maps.cumulative_best_player(played, users, played.select("map_id", "date"))
            .select(F.unix_date("date").alias("day"), "best_user_id", "best_ratio").collect())
    got = {r.day: (r.best_user_id, round(r.best_ratio, 9)) for r in best}
    for day in days:
        share = {p: [o for _, q, d, o in rows if q == p and d <= day] for p in "ab"}
        ratio, player = min((-sum(o) / len(o), p) for p, o in share.items())
        assert got[day] == (player, round(-ratio, 9))
    assert len(got) == len(days)


@pytest.mark.parametrize("texts", [[LINE(1), LINE(2)], ["{broken", "[1]"], [" "]])
def test_deliveries_with_only_good_bad_or_blank_lines(spark, texts):
    base = spark.createDataFrame([], "id long, ts long, event_type string, user_id string, event_data string")
    log = EventLog(spark, base, scratch(spark, "delivery"))
    good = sum(text.startswith('{"id"') for text in texts)
    for name, times in (("f1", 1), ("f2", 2)):
        frame = spark.createDataFrame([(name, i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
        assert (log.apply(frame), log.apply(frame)) == (1, 0)
        assert log.events().count() == good * times


def test_tables_without_rows_can_be_stored(spark):
    store = TableStore(spark, scratch(spark, "store"))
    empty = spark.createDataFrame([], "kind string, n long")
    assert store.write(empty, "t", partition_by=("kind",)).count() == 0
    assert store.read("t").columns == ["kind", "n"]


def test_dates_and_report_bounds(spark):
    got = spark.createDataFrame([(86_400,), (1_770_000_000_000_000,), (None,)], "ts long").select(utc_date("ts").alias("d"))
    assert [r.d for r in got.collect()] == [datetime.date(1970, 1, 2), None, None]
    stats = spark.createDataFrame([], "map_id string, date date, avg_playtime double, best_player_username string, match_cnt long")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        reports.map_report(stats, catalog(spark, [("m", "M")]), "M", date_from="20260210")


def test_series_adds_up_maps_that_share_a_name(spark):
    day = datetime.date(2026, 2, 3)
    recent = spark.createDataFrame([("M", day, 2), ("M", day, 3)], "map_name string, date date, match_cnt long")
    assert [(r.map_name, r.counts) for r in reports.match_count_series(recent).collect()] == [("M", [5])]


def sequential(games):
    rating = {}
    for a, b, outcome in games:
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        move = 32 * (outcome - 1 / (1 + 10 ** ((rb - ra) / 400)))
        rating[a], rating[b] = ra + move, rb - move
    return rating


def test_ratings_stay_near_the_sequential_ones(spark):
    one_a_day = [("a", "b", 1.0), ("a", "b", 0.0), ("a", "c", 1.0), ("b", "c", 0.5)]
    busy = [("a", f"p{i % 70}", float(i * 7 % 10 < 6)) for i in range(280 * 4)]
    for games, per_day, margin in ((one_a_day, 1, 1e-6), (busy, 280, 60)):
        rows = [(a, b, o, 86_400 * (i // per_day)) for i, (a, b, o) in enumerate(games)]
        frame = spark.createDataFrame(rows, "player_a string, player_b string, outcome double, finish_ts long")
        got = {r.user_id: r.rating for r in ratings.elo_ratings(frame).collect()}
        assert got["a"] == pytest.approx(sequential(games)["a"], abs=margin)


def test_small_distinct_counts_are_exact(spark):
    met = spark.range(200_000).selectExpr("cast(id % 20000 as string) as user_id", "concat('o', id) as opponent_id")
    wrong = sketches.approx_distinct_opponents(met).where("abs(approx_opponents - 10) > 0.5")
    assert wrong.count() == 0
