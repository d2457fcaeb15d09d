"""Rendezvous hashing: records choose their shard by the highest weighted hash score.

A record's key and a shard's number give one pseudo-random score, so a new shard can only
win records for itself; nothing moves between the older shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one numbering group should hold; it sets the number of groups, never the result.
ROWS_PER_GROUP = 2_000


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """Weight over an exponential draw: the largest score wins with odds equal to the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(float(weight)) / -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53)))


def choose_shard(key: Column, weights: Sequence[float]) -> Column:
    """The winning (score, shard); equal scores go to the higher number."""
    return F.array_max(F.array(*[
        F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)]))


def assign_shards(records: DataFrame, key: str = "doc_id", text: str = "text",
                  weights: Sequence[float] = (1.0,) * 24, grown_weight: float = 1.0) -> DataFrame:
    """(key, size, text_crc32, law, shard, slot, grown_shard) for every record.

    ``slot`` numbers a shard's records from 0 without gaps; ``grown_shard`` is the shard after
    one more, of ``grown_weight``, has joined. A NULL text has no bytes and the checksum of the
    empty text. Equal keys, NULL keys among them, share a shard but not a slot. Other columns
    are ignored. An empty table gives an empty result.
    """
    groups = max(1, math.ceil(records.count() / len(weights) / ROWS_PER_GROUP))
    source = records.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    best = choose_shard(F.col("key"), weights)
    newcomer = shard_score(F.col("key"), len(weights), grown_weight)
    placed = (source
              .withColumn("best", best)
              .select("key", "text", F.col("best.shard").alias("shard"),
                      F.when(newcomer > F.col("best.score"), F.lit(len(weights)))
                      .otherwise(F.col("best.shard")).alias("grown_shard"),
                      F.pmod(F.xxhash64("key"), F.lit(groups)).alias("part")))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    measured = placed.select(
        "key", "shard", "grown_shard", "part",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    within = Window.partitionBy("shard", "part").orderBy("key", "text_crc32", "size")
    return (measured.join(offsets, ["shard", "part"])
            .select(F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("before") + F.row_number().over(within) - 1).cast("long").alias("slot"),
                    "grown_shard"))
