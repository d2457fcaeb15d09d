"""Elo-style skill ratings over reconstructed matches, in rating periods.

Players start at ``INITIAL_RATING``.  Matches are processed period by period (a UTC
day by default) in time order: every match of a period is scored against the ratings
at the start of the period, and each player's rating moves by the sum of
``K * (score - expected)`` over their matches in it, damped as later updates would be.  Within a period no player's
rating depends on another match of the same period, so a period is one distributed
join and aggregation; only the loop over periods (bounded by the time span, not by the
data size) is sequential.  With one match per player per period this equals the
match-by-match update.  A period reads the ratings three times, so the ratings are
written to the shared folder after every period and read back, keeping each period's
plan one period deep.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.runtime import stage_table

INITIAL_RATING = 1500.0
K_FACTOR = 32.0
PERIOD_SECONDS = 86400
# Updated match by match, a rating closes this share of its gap to the level that its results
# show with every match, so later matches of a period move it less than the first.
PULL_PER_MATCH = K_FACTOR * math.log(10) / 1600


def _scored(period_matches: DataFrame, ratings: DataFrame) -> DataFrame:
    ra = ratings.select(F.col("user_id").alias("player_a"), F.col("rating").alias("__ra"))
    rb = ratings.select(F.col("user_id").alias("player_b"), F.col("rating").alias("__rb"))
    m = (period_matches.join(ra, "player_a", "left").join(rb, "player_b", "left")
         .fillna(INITIAL_RATING, ["__ra", "__rb"]))
    expected_a = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("__rb") - F.col("__ra")) / 400.0))
    score_a = F.when(F.col("outcome").isin(0.0, 0.5, 1.0), F.col("outcome"))
    delta = F.lit(K_FACTOR) * (score_a - expected_a)
    sides = m.where(score_a.isNotNull()).select(F.inline(F.array(
        F.struct(F.col("player_a").alias("user_id"), delta.alias("delta")),
        F.struct(F.col("player_b").alias("user_id"), (-delta).alias("delta")))))
    moves = sides.groupBy("user_id").agg(F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("n"))
    pull = F.lit(PULL_PER_MATCH)
    return moves.withColumn("delta", F.col("delta") * (1 - F.pow(1 - pull, F.col("n"))) / (pull * F.col("n")))


def elo_ratings(matches: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Final rating, rated matches and last rated period per player."""
    spark = matches.sparkSession
    timed = stage_table(matches.withColumn("__period", F.floor(F.col("finish_ts") / period_seconds)),
                        "elo-matches", partition_by=("__period",))
    periods = [r["__period"] for r in timed.select("__period").distinct().orderBy("__period").collect()]
    ratings = spark.createDataFrame([], "user_id string, rating double, matches long, last_period long")
    for period in periods:
        moves = _scored(timed.where(F.col("__period") == period), ratings)
        merged = (ratings.join(moves, "user_id", "full")
                  .select("user_id",
                          (F.coalesce("rating", F.lit(INITIAL_RATING)) + F.coalesce("delta", F.lit(0.0)))
                          .alias("rating"),
                          (F.coalesce("matches", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("matches"),
                          F.when(F.col("n").isNotNull(), F.lit(period)).otherwise(F.col("last_period"))
                          .cast("long").alias("last_period")))
        ratings = stage_table(merged, "elo-ratings")
    return ratings.select("user_id", "rating", F.col("matches").cast("long"),
                          (F.col("last_period") * period_seconds).alias("last_period_start"))
