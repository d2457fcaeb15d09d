"""A table store in a shared folder: atomic replace, previous version readable on failure.

Each write goes to a fresh version folder; only after Spark has committed it is a
commit record appended to the table's ``_commits`` log (itself written by Spark, one
small JSON file per commit).  Readers take the newest committed version.  A run that
fails mid-write leaves an uncommitted folder that nobody reads, so the previous table
stays readable, and re-running a job replaces results instead of appending to them.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelstat.runtime import shared_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("table_schema", T.StringType()),
])


def namespace_for(*parts: str) -> str:
    """A stable short name for a set of inputs, so re-runs over them share tables."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, namespace: str) -> "TableStore":
        return cls(spark, f"{shared_dir(spark)}/duelstat/{namespace}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path(name)}/_commits")

    def _last_commit(self, name: str) -> Row | None:
        try:
            return self._commits(name).orderBy(F.col("seq").desc()).first()
        except Exception as err:  # no commit log yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current_version(self, name: str) -> str | None:
        row = self._last_commit(name)
        return None if row is None else row["version"]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        row = self._last_commit(name)
        if row is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = T.StructType.fromJson(json.loads(row["table_schema"]))
        stored = self.spark.read.schema(schema).parquet(f"{self.path(name)}/{row['version']}")
        return stored.select(*schema.names)  # partition columns are read last

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              columns: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps start from the stored files.
        """
        version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        stored = self.spark.read.schema(df.schema).parquet(target)  # a table without rows may hold no file
        rows = stored.count()
        record = self.spark.createDataFrame([(time.time_ns(), version, rows, df.schema.json())], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.path(name)}/_commits")
        cols = list(columns) if columns else list(df.columns)
        return stored.select(*cols)

    def row_count(self, name: str) -> int:
        row = self._commits(name).orderBy(F.col("seq").desc()).select("rows").first()
        return int(row["rows"])
