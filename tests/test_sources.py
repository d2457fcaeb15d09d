"""Line ingest, strict loading, delivery merging, table store and JSON export."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duelstat.runtime import shared_dir
from duelstat.sources.delivery import EventLog
from duelstat.sources.store import TableStore

LINES_DDL = "file_name string, line_no long, line string"


def delivery(spark):
    # Made-up landed lines for the test, including truncated and non-object ones.
    rows = [
        ("f1", 1, '{"id": 5, "timestamp": "17", "event_type": "session_ping", "user_id": "u", "event_data": {"b": 1}}'),
        ("f1", 2, '{"user_id": 7, "timestamp": 18, "id": "6", "event_type": "X "}'),
        ("f1", 3, "   "),
        ("f1", 4, '{"id": 5.0, "timestamp": "1e3", "event_type": true, "event_data": null}'),
        ("f2", 1, '{"id": 9, "timestamp": 1'),
        ("f2", 2, '[{"id": 1}]'),
        ("f2", 3, ""),
        ("f2", 4, '{"id": 10, "timestamp": 20, "event_type": "registration", "user_id": "v", "event_data": {}}'),
    ]
    return spark.createDataFrame(rows, LINES_DDL)


def test_merge_applies_each_file_once(spark):
    base = spark.createDataFrame([(1, 1, "session_ping", "u", "null")],
                                 "id long, ts long, event_type string, user_id string, event_data string")
    root = f"{shared_dir(spark)}/test-merge-{os.getpid()}-{tempfile.mktemp(dir='').strip('/')}"
    log = EventLog(spark, base, root)
    assert log.apply(delivery(spark)) == 2
    first = sorted((tuple(r) for r in log.events().collect()), key=str)
    assert len(first) == 1 + 4
    assert log.apply(delivery(spark)) == 0
    assert sorted((tuple(r) for r in EventLog(spark, base, root).events().collect()), key=str) == first
    assert sorted((q.file_name, q.line_no) for q in log.quarantine().collect()) == [("f2", 1), ("f2", 2)]


def test_store_replaces_and_keeps_last_version(spark):
    store = TableStore(spark, f"{shared_dir(spark)}/test-store-{tempfile.mktemp(dir='').strip('/')}")
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5 and store.row_count("t") == 5


def test_export_round_trip(spark):
    from duelstat.sources.export import export_reports
    report = spark.createDataFrame([("b", None, 2), ("a", 1.5, 1), ("c", 0.0, 3)],
                                   "name string, x double, k long").orderBy("k")
    root = f"{shared_dir(spark)}/test-export-{tempfile.mktemp(dir='').strip('/')}"
    out = export_reports(spark, {"r": report}, root).orderBy("row_no").collect()
    assert [json.loads(r.record) for r in out] == [{"name": "a", "x": 1.5, "k": 1},
                                                  {"name": "b", "x": None, "k": 2},
                                                  {"name": "c", "x": 0.0, "k": 3}]
    assert [r.row_no for r in out] == [1, 2, 3]
