"""Answered report requests, raw file loading and the churn forecast against direct versions."""

from __future__ import annotations

import json
import os
import random
import uuid
from collections import Counter

import pytest

from duelstat.operators import churn, reports
from duelstat.plans import loading, report_requests
from duelstat.plans.model import GameModel
from duelstat.plans.report_requests import ReportRequest
from duelstat.runtime import shared_dir
from duelstat.sources.store import TableStore
from tests.conftest import data_root


def test_answers_equal_the_single_reports(spark):
    m = GameModel.from_dir(spark, os.path.join(data_root(), "sf0.01"))
    stats = [df.cache() for df in (m.user_stats_all, m.user_stats_os, m.map_stats)]
    got = report_requests.answer_requests(report_requests.EXAMPLES, *stats, m.catalog).collect()
    singles = {1: reports.user_report(stats[0]), 2: reports.user_report(stats[0], ["SRB", "USA"]),
               3: reports.user_report_by_os(stats[1], ["Android"]), 4: reports.user_report_by_os(stats[1], ["iOS"], ["SRB"]),
               5: reports.map_report(stats[2], m.catalog), 6: reports.map_report(stats[2], m.catalog, "Harbor", "2026-02-10", "2026-02-20"),
               8: reports.recent_match_counts(stats[2], m.catalog)}
    keys = {5: ["date"], 6: ["date"], 8: ["date", "map_name"]}
    for number, report in singles.items():
        rows = report.collect()
        order = [tuple(r[k] for k in keys.get(number, ["total_playtime", "username"])) for r in rows]
        wanted = Counter((order.index(order[i]) + 1, *r) for i, r in enumerate(rows))
        assert Counter((r.place, *[r[c] for c in report.columns]) for r in got if r.request_no == number) == wanted
    assert [tuple(r) for r in got if r.request_no == 7] == [(7, 0, *[None] * 13)]
    with pytest.raises(ValueError):
        report_requests.answer_requests([ReportRequest("map", date_from="2026-02-31")], *stats, m.catalog)


def test_loading_replaces_both_tables(spark, tmp_path):
    events, maps = tmp_path / "events", tmp_path / "maps.jsonl"
    events.mkdir()
    good = {"id": 1, "timestamp": "5", "event_type": "session_ping", "user_id": "u", "event_data": {"a": [1]}}
    # Made-up lines, several of them malformed on purpose.
    bad = ["{'id': 1}", '{"id": 1} x', "[1]", '{"id": 2']
    (events / "a.jsonl").write_text("\n".join([json.dumps(good), " \t", "", *bad, json.dumps(good)]) + "\n")
    (events / "b.jsonl").write_text('{"id": 1, "id": 2, "event_data": {"k": 1, "k": 2}}\n')
    maps.write_text('{"id": "m", "name": "M"}\n{"id": null, "name": "N"}\n{"id": "m", "name": "M"}\nnot a map\n')
    store = TableStore(spark, f"{shared_dir(spark)}/test-load-{uuid.uuid4().hex}")
    for _ in range(2):
        report = {r.table_name: (r.rows, r.quarantined) for r in loading.load_raw_files(spark, str(events), str(maps), store).collect()}
        assert report == {"raw_events": (3, 4), "raw_maps": (3, 1)}
        rows = Counter(tuple(r) for r in store.read("raw_events").collect())
        assert rows == {(1, 5, "session_ping", "u", '{"a":[1]}'): 2, (2, None, None, None, '{"k":1,"k":2}'): 1}
        assert Counter(tuple(r) for r in store.read("raw_maps").collect()) == {("m", "M"): 2, (None, "N"): 1}
    assert store.read("raw_quarantine").count() == 5 and loading.loaded_rows(store).count() == 6


def test_forecast_uses_earlier_weeks_only_and_ranks_players(spark):
    draw = random.Random(5)
    rows, day = [], 86_400
    for player in range(400):
        often, last = draw.random(), draw.choice([35, 35, draw.randrange(1, 35)])
        rows += [(f"p{player}", d * day + draw.randrange(day)) for d in range(last) if draw.random() < often]
    rows += [("always", d * day) for d in range(35)]
    pings = spark.createDataFrame(rows + [("late", 10 ** 17)], "user_id string, ts long")
    forecast = {r.user_id: r for r in churn.churn_risk(pings).collect()}
    before = {u for u, ts in rows if ts // day < 28}
    assert set(forecast) == before
    assert {u for u, r in forecast.items() if r.churned} == before - {u for u, ts in rows if ts // day >= 28}
    without = spark.createDataFrame([r for r in rows if r[1] // day < 28 or r[0] == "always"], "user_id string, ts long")
    assert {r.user_id: r.churn_probability for r in churn.churn_risk(without).collect()} == {u: r.churn_probability for u, r in forecast.items()}
    quality = churn.forecast_quality(spark.createDataFrame([tuple(r) for r in forecast.values()], "user_id string, churn_probability double, churned boolean")).first()
    left, stayed = ([r.churn_probability for r in forecast.values() if r.churned == c] for c in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / len(left) / len(stayed)
    assert quality.ranked_right == pytest.approx(won) and won > 0.68
    assert abs(quality.mean_probability - quality.churned_share) < 0.15
