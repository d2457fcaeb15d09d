"""Distributed ordered scans that stay balanced when one key is very large.

A window partitioned by a key alone sends every row of that key to one task.  A
player who sends a tenth of all events, or a pair who meets all day, would then
stall the job.  The helpers below cut each key's timeline into fixed time chunks:

1. a window over (key, chunk) computes running values inside the chunk;
2. a small table with one row per (key, chunk) carries chunk totals, and a window
   over it turns them into the total of all earlier chunks of the key;
3. a join on (key, chunk) adds that offset back.

The result equals the single window over the whole key, exactly, while no task
holds more than one chunk of one key.  The chunk table grows with active key-hours,
not with rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL; keeps one copy of each key column."""
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def running_sums(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[Column | str],
                 values: Mapping[str, Column], chunk_seconds: int | None = DEFAULT_CHUNK_SECONDS,
                 frame: str = "rows") -> DataFrame:
    """Add one column per entry of ``values``: its running sum over rows of the same key.

    Rows are ordered by ``order``, which must start with ``time_col`` so that time chunks
    are contiguous ranges of that order.  Sums include the current row.  NULL keys form
    their own group.  With ``frame="range"`` rows equal in every ``order`` column (peers)
    share the sum that includes all of them; peers always fall in one chunk.

    ``chunk_seconds=None`` scans each key in one piece: one shuffle instead of five, for keys
    that are known to hold few rows.
    """
    chunk = "__chunk"
    pieces = [] if chunk_seconds is None else [chunk]
    data = df.withColumn(chunk, F.floor(F.col(time_col) / chunk_seconds)) if pieces else df
    local = Window.partitionBy(*keys, *pieces).orderBy(*order)
    if frame == "range":
        window = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        window = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if not pieces:
        return df.select("*", *[F.sum(value.cast("long")).over(window).alias(name) for name, value in values.items()])
    data = data.select("*", *[value.cast("long").alias(f"__v_{name}") for name, value in values.items()])
    data = data.select("*", *[F.sum(f"__v_{name}").over(window).alias(f"__l_{name}") for name in values])
    totals = data.groupBy(*keys, chunk).agg(
        *[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, chunk,
        *[F.coalesce(F.sum(f"__t_{name}").over(earlier), F.lit(0)).alias(f"__o_{name}")
          for name in values])
    joined = join_on_keys(data, offsets, [*keys, chunk])
    drop = {chunk} | {f"__{p}_{n}" for n in values for p in ("v", "l", "o")}
    kept = [c for c in joined.columns if c not in drop and c not in values]
    return joined.select(*kept, *[(F.col(f"__o_{name}") + F.col(f"__l_{name}")).alias(name)
                                  for name in values])


def dense_positions(spark: SparkSession, df: DataFrame, order: Sequence[str], out_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in the global ``order``.

    The order must be unique.  Rows are range-partitioned and sorted, then checkpointed
    to the shared folder so that partition contents are fixed even if an executor is lost
    and a stage re-runs.  Each row's position is its index inside its partition plus the
    number of rows in all earlier partitions; that offset table has one row per
    partition, so it is safely broadcast.  No single task ever sees all rows.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = checkpoint_once(ranged)
    tagged = fixed.withColumn("__part", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id())
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local_index = F.col("__idx") - F.shiftleft(F.col("__part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(out_col, F.col("__off") + local_index + F.lit(1))
            .drop("__part", "__idx", "__off"))


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, computing it only once.

    Without the persist, Spark runs the plan a second time to write the checkpoint files.
    """
    df.persist()
    fixed = df.checkpoint(eager=True)
    df.unpersist()
    return fixed


def number_in_order(df: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: 1-based row numbers following the order of an already sorted ``df``.

    A globally sorted DataFrame is range-partitioned in order, so after a checkpoint fixes
    its partitions, the position of a row is its index in its partition plus the sizes
    of all earlier partitions (a table with one row per partition).
    """
    fixed = checkpoint_once(df)
    tagged = fixed.withColumn("__part", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id())
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local_index = F.col("__idx") - F.shiftleft(F.col("__part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(out_col, F.col("__off") + local_index + F.lit(1))
            .drop("__part", "__idx", "__off"))
