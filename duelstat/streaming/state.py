"""Tables maintained by a streaming job, committed together per micro-batch.

Each table is split into ``buckets`` by a hash of its key.  A micro-batch rewrites only
the buckets its keys fall into: it writes them to a fresh folder, then appends one
commit record that names, for every table, the folder holding each bucket, and the
batch id.  Readers (and the next batch) use only the newest commit, so a batch that dies
half way leaves folders nobody reads, and replaying it starts again from the state
before it.  A batch whose id is already committed is skipped: together with the
stream's checkpoint, each micro-batch takes effect exactly once.

A log table is not split by key.  Each micro-batch adds one folder with its own rows and lists
the keys whose earlier rows it replaces; readers leave those rows out, and nothing stored is
written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("versions", T.StringType()),
])
BUCKET_COLUMN = "__bucket"
DEFAULT_BUCKETS = 64
# Rows of a log table carry the micro-batch that added them; its replaced keys are a table of their own.
ADDED_BY = T.StructField("__added_by", T.LongType())
REPLACED = "{}_replaced"
# More keys than this are joined by shuffle instead of being broadcast.
BROADCAST_MAX_KEYS = 1_000_000

Versions = dict[str, dict[str, str]]


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def few(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, with a broadcast hint only when they are known to be few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_MAX_KEYS else keys


class StreamState:
    """Bucketed, versioned Parquet tables under ``root`` with one commit log for all."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._commit_dir = f"{self.root}/_commits"

    def last_commit(self) -> tuple[int | None, Versions]:
        """(batch id, {table: {bucket: folder}}) of the newest commit, or (None, {})."""
        try:
            row = (self.spark.read.schema(COMMIT_SCHEMA).json(self._commit_dir)
                   .orderBy("batch_id", ascending=False).first())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None, {}
            raise
        if row is None:
            return None, {}
        return int(row["batch_id"]), json.loads(row["versions"])

    def read(self, name: str, versions: Versions | None = None,
             buckets: Sequence[int] | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """The table (or only the given buckets of it); None when nothing is stored.

        With a ``schema``, no file is opened to find it.
        """
        if versions is None:
            versions = self.last_commit()[1]
        folders = versions.get(name, {})
        if buckets is not None:
            wanted = {str(b) for b in buckets}
            folders = {b: f for b, f in folders.items() if b in wanted}
        if not folders:
            return None
        replaced = versions.get(REPLACED.format(name), {})
        if schema is None:
            stored = self.spark.read.parquet(*sorted(folders.values()))
        else:
            fields = [*schema.fields, ADDED_BY] if replaced else schema.fields
            stored = self.spark.read.schema(T.StructType(fields)).parquet(*sorted(folders.values()))
        return (self._without_replaced(stored, replaced) if replaced else stored).drop(ADDED_BY.name)

    def _without_replaced(self, stored: DataFrame, replaced: dict[str, str]) -> DataFrame:
        """The rows of a log table that no later micro-batch has replaced."""
        gone = few(self.spark.read.parquet(*sorted(replaced.values())))
        keys = [c for c in gone.columns if c != ADDED_BY.name]
        later = F.coalesce(stored[ADDED_BY.name], F.lit(-1)) < gone[ADDED_BY.name]  # rows from before there were log tables have none
        return stored.join(gone, reduce(lambda a, b: a & b, [stored[k].eqNullSafe(gone[k]) for k in keys], later), "left_anti")

    def touched_buckets(self, keys: DataFrame, key_cols: Sequence[str]) -> list[int]:
        """Buckets holding ``keys``: at most ``buckets`` small integers."""
        rows = keys.select(bucket_of(key_cols, self.buckets).alias("b")).distinct().collect()
        return sorted(r["b"] for r in rows)

    def rewrite(self, name: str, df: DataFrame, key_cols: Sequence[str], touched: Sequence[int],
                batch_id: int, versions: Versions) -> None:
        """Write ``df`` as the new content of the ``touched`` buckets of ``name``.

        ``df`` must hold every row of those buckets and no row of any other bucket.
        Updates ``versions`` in place; buckets left empty are dropped from it.  Without
        ``key_cols`` the table is a log, and ``df`` is what this batch adds to it.
        """
        folder = f"{self.root}/{name}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if not key_cols:
            df.withColumn(ADDED_BY.name, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
            versions[name] = {**versions.get(name, {}), f"b{batch_id}": folder}
            return
        if not touched:
            return
        (df.withColumn(BUCKET_COLUMN, bucket_of(key_cols, self.buckets))
           .write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(folder))
        table = dict(versions.get(name, {}))
        for b in touched:
            path = f"{folder}/{BUCKET_COLUMN}={b}"
            if self._exists(path):
                table[str(b)] = path
            else:
                table.pop(str(b), None)
        versions[name] = table

    def replace(self, name: str, keys: DataFrame, batch_id: int, versions: Versions) -> None:
        """List ``keys`` of a log table: their rows from earlier micro-batches no longer count."""
        listed = REPLACED.format(name)
        folder = f"{self.root}/{listed}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        keys.withColumn(ADDED_BY.name, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
        versions[listed] = {**versions.get(listed, {}), f"b{batch_id}": folder}

    def stage(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write an intermediate result of a batch and read it back.

        Later steps then start from files: their plans stay small, and a lost executor
        repeats one step instead of the whole batch.
        """
        folder = f"{self.root}/_staging/{name}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def commit(self, batch_id: int, versions: Versions) -> None:
        record = self.spark.createDataFrame([(batch_id, json.dumps(versions, sort_keys=True))],
                                            COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._commit_dir)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
