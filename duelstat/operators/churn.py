"""Forecast which players stop playing, from how often they came in the weeks before.

Active days are counted back from a cutoff. Players who look alike at a cutoff (active days in the
last two weeks, and roughly how many before that) form a cell, and the share of a cell that stayed
away for the following week is the forecast for players who look like that now. Shares come from
the weeks before the forecast week. Small cells lean on all players with as many recent days, so
the forecast stays calibrated. Everything is a count, so reruns agree exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.functions.dates import unix_day, utc_date
from duelstat.runtime import stage_table

WEEK = 7
TRAINING_WEEKS = 3
#: Players that a cell is worth beside those it has.
LEAN = 20.0
CELL = ("recent_days", "earlier_days")


def _bucket(days: Column, *bounds: int) -> Column:
    """The smallest of the rising ``bounds`` that is at least ``days``, else one more than the largest."""
    found = F.lit(bounds[-1] + 1)
    for bound in reversed(bounds):
        found = F.when(days <= bound, bound).otherwise(found)
    return found


def looks(active_days: DataFrame, cutoffs: list[int]) -> DataFrame:
    """(user_id, cutoff, recent_days, earlier_days, churned) for players active before each cutoff."""
    ago = F.col("cutoff") - F.col("day")
    days = lambda condition: F.count(F.when(condition, 1))
    seen = (active_days.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("long") for c in cutoffs])))
            .where(ago > -WEEK).groupBy("user_id", "cutoff")
            .agg(days(ago.between(1, 2 * WEEK)).alias("recent_days"), days(ago > 2 * WEEK).alias("earlier"),
                 (days(ago <= 0) == 0).alias("churned")))
    return seen.where("recent_days + earlier > 0").select(
        "user_id", "cutoff", "recent_days", _bucket(F.col("earlier"), 0, 2, 5).alias("earlier_days"), "churned")


def churn_risk(pings: DataFrame) -> DataFrame:
    """(user_id, churn_probability, churned): whether a player stays away in the latest week of ``pings``.

    One row per player seen before that week. Only earlier pings shape the probability; ``churned``
    says what happened. Without an earlier week to learn from, every probability is one half.
    """
    active = stage_table(pings.where(utc_date("ts").isNotNull()).select("user_id", unix_day("ts").alias("day")).distinct(), "active-days")
    latest = active.agg(F.max("day")).first()[0] or 0
    now = latest - WEEK + 1
    seen = stage_table(looks(active, [now - WEEK * back for back in range(TRAINING_WEEKS + 1)]), "churn-looks")
    known = seen.where(F.col("cutoff") < now)
    counts = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("churned"), 1)).alias("left")]
    n, left = known.agg(*counts).first()
    usual = (left + 1) / (n + 2)
    # At most sixty cells, whatever the number of players.
    similar = known.groupBy("recent_days").agg(*counts).select("recent_days", ((F.col("left") + LEAN * usual) / (F.col("n") + LEAN)).alias("similar"))
    cells = known.groupBy(*CELL).agg(*counts)
    joined = seen.where(F.col("cutoff") == now).join(F.broadcast(similar), "recent_days", "left").join(F.broadcast(cells), list(CELL), "left")
    share = ((F.coalesce("left", F.lit(0)) + LEAN * F.coalesce("similar", F.lit(usual))) / (F.coalesce("n", F.lit(0)) + LEAN))
    return joined.select("user_id", share.alias("churn_probability"), "churned")


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row: players, share that churned, mean probability, and how often a churned player ranks above another.

    Equal probabilities count half. Players are first counted per probability, of which there are few.
    """
    counts = forecast.groupBy("churn_probability").agg(F.count(F.when(F.col("churned"), 1)).alias("left"),
                                                       F.count(F.when(~F.col("churned"), 1)).alias("stayed"))
    lower = F.expr("coalesce(sum(stayed) over (order by churn_probability rows between unbounded preceding and 1 preceding), 0)")
    ranked = counts.select("*", lower.alias("lower"))
    totals = ranked.agg(F.sum("left").alias("left"), F.sum("stayed").alias("stayed"),
                        F.sum(F.col("left") * (F.col("lower") + F.col("stayed") / 2)).alias("won"),
                        F.sum(F.col("churn_probability") * (F.col("left") + F.col("stayed"))).alias("total"))
    players = F.col("left") + F.col("stayed")
    return totals.select(players.alias("players"), F.try_divide("left", players).alias("churned_share"),
                         F.try_divide("total", players).alias("mean_probability"),
                         F.try_divide("won", F.col("left") * F.col("stayed")).alias("ranked_right"))
