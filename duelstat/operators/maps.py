"""Daily map statistics and the cumulative best player.

For each map and active day the best player is the one with the highest win ratio on
that map over all history up to that day; they need not have played that day, and
ratios can fall, so a running maximum would be wrong.

Each player's cumulative ratio holds from one of their playing days until the next.
Those intervals are split into aligned power-of-two day blocks (at most two per level),
the best candidate of every (map, level, block) is an ordinary aggregate, and a day's
best is the best over the blocks that contain it, one per level.  Work grows with
intervals times log(days), never with players times days, and no window is ever
partitioned by the map alone (one map may carry a third of all matches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelstat.operators.profiles import is_win, registrations
from duelstat.sources.catalog import MapCatalog

# Day numbers count from the first day a date can hold, so every date lies in
# [0, 2**32); the single block of the top level covers them all.
FIRST_DAY = -(1 << 31)
BLOCK_LEVELS = 33
OPEN_END_DAY = 1 << 32


def _day_number(date: Column) -> Column:
    return F.unix_date(date).cast("long") - F.lit(FIRST_DAY)


def daily_map_activity(matches_dated: DataFrame) -> DataFrame:
    """Mean duration and number of matches per map and day; a match without a date counts on none."""
    return (matches_dated.where(F.col("date").isNotNull()).groupBy("map_id", "date")
            .agg(F.avg(F.col("duration").cast("double")).alias("avg_playtime"),
                 F.count(F.lit(1)).alias("match_cnt")))


def player_map_days(player_matches: DataFrame) -> DataFrame:
    """(map_id, user_id, date, matches, wins) per player, map and playing day."""
    return (player_matches.where(F.col("date").isNotNull()).groupBy("map_id", "user_id", "date")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum(is_win()).alias("wins")))


def _cumulative_intervals(days: DataFrame) -> DataFrame:
    """Per (map, player, playing day): the cumulative ratio and the day it stops holding."""
    w = Window.partitionBy("map_id", "user_id").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "map_id", "user_id",
        (F.sum("wins").over(upto) / F.sum("matches").over(upto)).alias("ratio"),
        _day_number(F.col("date")).alias("__lo"),
        F.coalesce(_day_number(F.lead("date").over(w)),
                   F.lit(OPEN_END_DAY).cast("long")).alias("__hi"))


def leader_entries(days: DataFrame) -> DataFrame:
    """(map_id, user_id, ratio, level, block): where each cumulative ratio of ``player_map_days`` holds.

    Each interval [__lo, __hi) is split into aligned blocks (level, block) whose parent is not inside.
    At level L the blocks inside the interval are [ceil(lo / 2^L), floor(hi / 2^L)); only
    the first and the last of them can lack an inside parent.
    """
    intervals = _cumulative_intervals(days)
    highest = F.least(F.lit(BLOCK_LEVELS - 1), F.floor(F.log2(F.col("__hi") - F.col("__lo"))).cast("int") + 1)
    per_level = intervals.select("map_id", "user_id", "ratio", "__lo", "__hi", F.explode(F.sequence(F.lit(0), highest)).alias("level"))
    cands = per_level.select(
        "map_id", "user_id", "ratio", "level",
        F.expr("shiftright(__lo + shiftleft(1L, level) - 1, level)").alias("__lo_l"),
        F.expr("shiftright(__hi, level)").alias("__hi_l"),
        F.expr("shiftright(__lo + shiftleft(1L, level + 1) - 1, level + 1)").alias("__lo_p"),
        F.expr("shiftright(__hi, level + 1)").alias("__hi_p"))
    block = F.explode(F.array_distinct(F.array(F.col("__lo_l"), F.col("__hi_l") - 1))).alias("block")
    exploded = cands.select("map_id", "user_id", "ratio", "level", "__lo_l", "__hi_l", "__lo_p",
                            "__hi_p", block)
    inside = (F.col("block") >= F.col("__lo_l")) & (F.col("block") < F.col("__hi_l"))
    parent = F.expr("shiftright(block, 1)")
    parent_inside = (parent >= F.col("__lo_p")) & (parent < F.col("__hi_p"))
    return exploded.where(inside & ~parent_inside).select("map_id", "user_id", "ratio", "level", "block")


def block_leaders(entries: DataFrame) -> DataFrame:
    """(map_id, level, block, leader): the best entry; the smallest (-ratio, user_id), so ties go to the smallest id."""
    rank_key = F.struct((F.lit(0.0) - F.col("ratio")).alias("neg"), F.col("user_id").alias("user_id"))
    return entries.groupBy("map_id", "level", "block").agg(F.min(rank_key).alias("leader"))


def day_blocks(map_days: DataFrame) -> DataFrame:
    """(map_id, date, level, block): the one block of each level that contains the day."""
    days = map_days.select("map_id", "date").distinct()
    probes = days.select("map_id", "date", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))).alias("level"))
    day = _day_number(F.col("date"))
    return probes.withColumn("__day", day).select("map_id", "date", "level", F.expr("shiftright(__day, level)").alias("block"))


def day_leaders(map_days: DataFrame, leaders: DataFrame, users: DataFrame) -> DataFrame:
    """The best player per (map_id, date) of ``map_days`` over the blocks that contain the day, with their name."""
    hits = day_blocks(map_days).join(leaders, ["map_id", "level", "block"], "inner")
    best = hits.groupBy("map_id", "date").agg(F.min("leader").alias("__best"))
    names = registrations(users).select(F.col("user_id").alias("__uid"),
                                        F.col("username").alias("best_player_username"))
    named = best.join(names, best["__best.user_id"] == names["__uid"], "left")
    return named.select("map_id", "date", F.col("__best.user_id").alias("best_user_id"),
                        (F.lit(0.0) - F.col("__best.neg")).alias("best_ratio"),
                        "best_player_username")


def cumulative_best_player(player_matches: DataFrame, users: DataFrame,
                           map_days: DataFrame) -> DataFrame:
    """Best cumulative win ratio per (map_id, date) of ``map_days``; ties to the smallest id."""
    return day_leaders(map_days, block_leaders(leader_entries(player_map_days(player_matches))), users)


def map_stats(matches_dated: DataFrame, player_matches: DataFrame, users: DataFrame) -> DataFrame:
    """Per map and active day: mean match duration, match count and cumulative best player."""
    activity = daily_map_activity(matches_dated)
    best = cumulative_best_player(player_matches, users, activity)
    return activity.join(best, ["map_id", "date"], "left").select(
        "map_id", "date", "avg_playtime", "best_player_username", "match_cnt")


def map_summary(matches_dated: DataFrame, catalog: MapCatalog) -> DataFrame:
    """All-time summary per catalog map, maps never played included."""
    per_map = matches_dated.groupBy("map_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.col("duration").cast("double")).alias("avg_duration"),
        (F.sum((F.col("outcome") == 0.5).cast("long")) / F.count(F.lit(1))).alias("draw_share"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    players = (matches_dated.select("map_id", F.explode(F.array("player_a", "player_b")).alias("user_id"))
               .distinct().groupBy("map_id").agg(F.count(F.lit(1)).alias("players")))
    joined = catalog.maps.join(per_map, "map_id", "left").join(players, "map_id", "left")
    return joined.select("map_id", "map_name", F.coalesce("matches", F.lit(0)).alias("matches"),
                         F.coalesce("players", F.lit(0)).alias("players"), "avg_duration",
                         "draw_share", "first_date", "last_date")


def restated_map_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """The map-days that differ between two versions of the statistics, with both versions' values.

    Both have the columns of ``map_stats`` and ``total_playtime``, the day's summed durations: means
    are compared through it, so rounding never makes or hides a change.
    """
    values = ["match_cnt", "avg_playtime", "best_player_username", "total_playtime"]
    side = lambda stats, name: stats.select("map_id", "date", *[F.col(v).alias(f"{name}_{v}") for v in values])
    both = side(old, "old").join(side(new, "new"), ["map_id", "date"], "full")
    same = lambda value: F.col(f"old_{value}").eqNullSafe(F.col(f"new_{value}"))
    change = (F.when(F.col("old_match_cnt").isNull(), "added").when(F.col("new_match_cnt").isNull(), "removed")
              .when(~(same("match_cnt") & same("total_playtime") & same("best_player_username")), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        "map_id", "date", "change", *[f"{version}_{v}" for v in values[:3] for version in ("old", "new")])


def with_total_playtime(stats: DataFrame, matches_dated: DataFrame) -> DataFrame:
    """``stats`` with the summed durations of each map-day's matches."""
    totals = matches_dated.groupBy("map_id", "date").agg(F.sum("duration").alias("total_playtime"))
    return stats.join(totals, ["map_id", "date"], "left")
