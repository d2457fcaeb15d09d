"""Merging raw line deliveries into the event log, each landed file exactly once.

The event log is the loaded base table plus every applied delivery file.  Applying a
delivery writes the parsed rows of all pending files into one new batch folder
and its malformed lines into a quarantine folder; only then is
one ledger record per file appended to ``_applied``.  A reader takes, for every file,
the batch of its first ledger record.  So a file is applied entirely or not at all
(a batch without ledger records is never read), and at most once (files already in the
ledger are skipped; a second record for a file is ignored).  Re-running or restarting
after a stop at any point yields the same log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelstat.sources.lines import parse_event_lines
from duelstat.sources.tables import EVENT_COLUMNS

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("applied_at", T.LongType()),
])


class EventLog:
    """The loaded event log ``base`` plus delivery files recorded under ``root``."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.spark = spark
        self.base = base.select(*EVENT_COLUMNS)
        self.root = root.rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def ledger(self) -> DataFrame:
        """One row per applied file: its first ledger record."""
        try:
            records = self.spark.read.schema(LEDGER_SCHEMA).json(self._path("_applied"))
            records.limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise
        first = Window.partitionBy("file_name").orderBy("applied_at", "batch")
        return records.withColumn("__rn", F.row_number().over(first)).where("__rn = 1").drop("__rn")

    def _batch_rows(self, kind: str) -> DataFrame | None:
        ledger = self.ledger().select("batch", "file_name")
        batches = [r["batch"] for r in ledger.select("batch").distinct().collect()]
        if not batches:
            return None
        paths = [self._path(f"{kind}/batch={b}") for b in batches]
        rows = (self.spark.read.option("basePath", self._path(kind)).parquet(*paths))
        return rows.join(ledger, ["batch", "file_name"], "left_semi")

    def delivered(self) -> DataFrame | None:
        return self._batch_rows("rows")

    def quarantine(self) -> DataFrame | None:
        return self._batch_rows("quarantine")

    def events(self) -> DataFrame:
        """The merged log: base rows plus one row per parsed line of every applied file."""
        delivered = self.delivered()
        if delivered is None:
            return self.base
        return self.base.unionByName(delivered.select(*EVENT_COLUMNS))

    def apply(self, lines: DataFrame) -> int:
        """Apply the files of ``lines`` that are not yet in the ledger; returns how many."""
        done = self.ledger().select("file_name")
        pending = lines.join(done, "file_name", "left_anti")
        if not pending.limit(1).count():
            return 0
        batch = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        parsed, quarantine = parse_event_lines(pending)
        stored_rows = self._stored(parsed, f"rows/batch={batch}")
        stored_bad = self._stored(quarantine, f"quarantine/batch={batch}")
        rows = stored_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        bad = stored_bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
        files = pending.select("file_name").distinct()
        record = (files.join(rows, "file_name", "left").join(bad, "file_name", "left")
                  .select("file_name", F.lit(batch).alias("batch"),
                          F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                          F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
                          F.lit(time.time_ns()).alias("applied_at")))
        record.write.mode("append").json(self._path("_applied"))
        return self.ledger().where(F.col("batch") == batch).count()

    def _stored(self, rows: DataFrame, part: str) -> DataFrame:
        """``rows`` written and read back with their own schema, which also holds for no rows."""
        rows.write.mode("errorifexists").parquet(self._path(part))
        return self.spark.read.schema(rows.schema).parquet(self._path(part))
