"""Readers for the stored input tables.

The event log is a Parquet table with the five-field envelope; the map catalog is a
Parquet dimension.  Reads use explicit schemas, so a drifting file fails loudly
instead of silently changing types, and Parquet column pruning and filter pushdown
apply to every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_data", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

MAP_CATALOG_SCHEMA = T.StructType([
    T.StructField("map_id", T.StringType()),
    T.StructField("map_name", T.StringType()),
])

EVENT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded event log: one row per received event, payload as JSON text."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path(data_dir, "game_events"))


def read_map_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw map dimension, as delivered (NULL ids and repeated ids included)."""
    return spark.read.schema(MAP_CATALOG_SCHEMA).parquet(table_path(data_dir, "map_catalog"))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes whenever a file of the event log or the map catalog does.

    Files are only listed, not read.
    """
    def listed(name: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
        return files.select("path", "length", "modificationTime")

    files = listed("game_events").unionByName(listed("map_catalog"))
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return ":".join(str(value) for value in state.first())


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landed delivery of raw JSON lines, one row per line with its file and line number."""
    return spark.read.schema(EVENT_LINES_SCHEMA).parquet(table_path(data_dir, "event_lines"))
