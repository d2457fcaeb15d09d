"""Load raw files into the event and map tables that every other job starts from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.sources import lines as line_source
from duelstat.sources import tables
from duelstat.sources.store import TableStore

log = logging.getLogger("duelstat")

RAW_EVENTS, RAW_MAPS, QUARANTINE, REPORT = "raw_events", "raw_maps", "raw_quarantine", "raw_load_report"


def load_raw_files(spark: SparkSession, events_path: str, maps_path: str, store: TableStore) -> DataFrame:
    """Replace the raw event and map tables by what the files hold; returns (table_name, rows, quarantined).

    ``events_path`` is a folder of JSON-lines files and ``maps_path`` a JSON-lines file with ``id`` and
    ``name``. Blank lines are skipped, and lines that are not exactly one JSON object go to the
    quarantine table with their file. Each table is replaced as a whole once it is written, so a
    failed load leaves the old one, and loading again gives the same tables. The report is stored, too.
    """
    events, bad_events = line_source.parse_event_lines(line_source.read_line_files(spark, events_path))
    maps, bad_maps = line_source.parse_map_lines(line_source.read_line_files(spark, maps_path))
    store.write(events.select(*tables.EVENT_COLUMNS), RAW_EVENTS)
    store.write(maps, RAW_MAPS)
    named = [bad.withColumn("table_name", F.lit(name)) for name, bad in ((RAW_EVENTS, bad_events), (RAW_MAPS, bad_maps))]
    bad = store.write(named[0].unionByName(named[1]), QUARANTINE)
    refused = {r.table_name: r["count"] for r in bad.groupBy("table_name").count().collect()}
    counts = [(name, store.row_count(name), refused.get(name, 0)) for name in (RAW_EVENTS, RAW_MAPS)]
    for name, rows, quarantined in counts:
        log.info("%s: %d rows read, %d lines quarantined", name, rows, quarantined)
    return store.write(spark.createDataFrame(counts, "table_name string, rows long, quarantined long"), REPORT)


def loaded_rows(store: TableStore) -> DataFrame:
    """All rows of both raw tables, with the table's name; columns of the other table are NULL."""
    events = store.read(RAW_EVENTS).select(F.lit(RAW_EVENTS).alias("table_name"), "*")
    maps = store.read(RAW_MAPS).select(F.lit(RAW_MAPS).alias("table_name"), "*")
    return events.unionByName(maps, allowMissingColumns=True)
