"""The account of a delivery: made-up lines with known fates, and totals over whole deliveries."""

from __future__ import annotations

import json
import os

import pytest
from duelstat.operators.delivery_report import REASONS, delivery_report
from tests.conftest import catalog, event, events_df

COLUMNS = ["lines", "blank", "malformed", *REASONS, "accepted"]
PING = {"state": "started", "device_os": "iOS"}


def line(eid, ts, kind, user, payload):
    return json.dumps({"event_data": payload, "user_id": user, "event_type": kind, "timestamp": ts, "id": eid})


def test_every_line_has_one_fate(spark):
    # Made-up log and delivery; some lines are broken on purpose.
    log = events_df(spark, [event(1, 10, "session_ping", "a", '{"state":  "started", "device_os": "iOS"}'),
                            event(2, 10, "match_start", "a", {"opponent_id": "b", "map_id": "m"}),
                            event(7, 50, "session_ping", "a", PING)])
    files = {
        "f1": ["", " \t", "[1]", "{", line(1, 10, "session_ping", "a", PING),       # the log has the same event
               line(3, 10, "match_start", "b", {"opponent_id": "a", "map_id": None}),  # repaired by the log's report
               line(4, 10, "match_start", "c", {"opponent_id": "d"}), line(5, 9, "login", "a", {}),
               line(6, 9, "session_ping", "a", {"state": "?"})],
        "f2": [line(7, 40, "session_ping", "a", PING), line(8, 1, "session_ping", "a", PING)],  # 7 is earlier than the log's copy
        "f3": [line(8, 1, "session_ping", "a", dict(reversed(PING.items())))], "f4": [""]}
    lines = spark.createDataFrame([(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)],
                                  "file_name string, line_no long, line string")
    rows = {r.file_name: [r[c] for c in COLUMNS] for r in delivery_report(log, lines, catalog(spark, [("m", "M")])).collect()}
    assert rows == {"f1": [9, 2, 2, 1, 1, 1, 1, 1], "f2": [2, 0, 0, 0, 0, 0, 0, 2], "f3": [1, 0, 0, 0, 1, 0, 0, 0],
                    "f4": [1, 1, 0, 0, 0, 0, 0, 0]}
    assert delivery_report(log, lines.where("false"), catalog(spark, [("m", "M")])).count() == 0
