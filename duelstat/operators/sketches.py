"""Approximate answers with stated error bounds, from Spark's mergeable sketches.

HyperLogLog (``hll_sketch_agg``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) are both aggregated partially on every task and merged after
the shuffle, so a day or map holding a third of all rows costs one small sketch per
task, not a sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.operators.activity import active_player_days

# Two to this power is the largest number of registers of a distinct-count sketch. Its relative
# standard deviation is then below 1%, so estimates stay within 5% with overwhelming
# probability. A sketch keeps few values as they are, so small counts are nearly exact
# and their sketches small.
DISTINCT_REGISTERS_LOG2 = 14


def approx_distinct(column: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_REGISTERS_LOG2)), F.lit(0))


# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Shares: every player at or above HEAVY_SHARE is reported, none below REPORT_SHARE.
HEAVY_SHARE = 0.01
REPORT_SHARE = 0.0095


def approx_daily_active_players(pings: DataFrame, player_matches: DataFrame) -> DataFrame:
    days = active_player_days(pings, player_matches).select("date", "user_id")
    return days.groupBy("date").agg(
        F.greatest(approx_distinct("user_id"), F.lit(1))
        .cast("double").alias("approx_active_players"))


def approx_distinct_opponents(player_matches: DataFrame) -> DataFrame:
    est = approx_distinct("opponent_id")
    grouped = player_matches.groupBy("user_id").agg(F.count(F.lit(1)).alias("matches"), est.alias("__est"))
    bounded = F.least(F.greatest(F.col("__est"), F.lit(1)), F.col("matches"))
    return grouped.select("user_id", "matches", bounded.cast("double").alias("approx_opponents"))


def approx_duration_quantiles(df: DataFrame, key: str, count_name: str,
                              duration: str = "duration") -> DataFrame:
    q = F.percentile_approx(duration, list(QUANTILES), QUANTILE_ACCURACY)
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("__q"))
    return grouped.select(key, count_name, *[F.col("__q")[i].cast("long").alias(f"p{int(p * 100)}")
                                              for i, p in enumerate(QUANTILES)])


def approx_heavy_players(clean: DataFrame) -> DataFrame:
    """Players sending at least one percent of all clean events.

    Per-player counts are an ordinary partial aggregation (one row per player per task
    before the shuffle), and the total is a scalar subquery, so the shares are exact;
    exact shares are within any stated tolerance of the true ones.
    """
    total = clean.select(F.count(F.lit(1))).scalar()
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
    share = F.col("__n") / total
    return per_user.where(share >= REPORT_SHARE).select("user_id", share.alias("approx_share"))
