"""Parameterised reports over the published statistics.

These are the questions the service answers: player reports (overall or by session
OS, optionally by country), the daily statistics of one map, and the recent trend of
match counts per map.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat.sources.catalog import MapCatalog

REPORT_COLUMNS = ("username", "country", "fav_map", "fav_map_win_ratio", "total_playtime",
                  "total_win_ratio", "avg_matches_per_session", "registration_date")
DEFAULT_OSES = ("iOS", "Android")
DEFAULT_MAP = "Canyon"
TREND_DAYS = 7


def _report_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_playtime").desc_nulls_last(), F.col("username").asc())


def user_report(stats_all: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Overall profiles, optionally for some countries; an empty list means all."""
    rows = stats_all.where(F.col("country").isin(*countries)) if countries else stats_all
    return _report_order(rows.select(*REPORT_COLUMNS))


def user_report_by_os(stats_os: DataFrame, oss: Sequence[str] = DEFAULT_OSES,
                      countries: Sequence[str] | None = None) -> DataFrame:
    """Per-OS profiles for a non-empty OS list; a player on two OSes gives two rows."""
    if not oss:
        raise ValueError("the OS list must not be empty; use user_report for all profiles")
    rows = stats_os.where(F.col("device_os").isin(*oss))
    if countries:
        rows = rows.where(F.col("country").isin(*countries))
    return _report_order(rows.select(*REPORT_COLUMNS))


def resolve_map(catalog: MapCatalog, name: str = DEFAULT_MAP) -> DataFrame:
    """The map id carrying exactly ``name``; the smallest id if several do.

    Raises ``LookupError`` for an unknown name; an empty result would hide a typo.
    """
    hit = (catalog.maps.where(F.col("map_name") == F.lit(name))
           .agg(F.min("map_id").alias("map_id")).first())
    if hit is None or hit["map_id"] is None:
        raise LookupError(f"unknown map name: {name!r}")
    return catalog.maps.sparkSession.createDataFrame([(name, hit["map_id"])], "map_name string, map_id string")


def _parse_day(value: str | date | None, label: str) -> date | None:
    if value is None or isinstance(value, date):
        return value
    try:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            raise ValueError("not in the form YYYY-MM-DD")
        return date.fromisoformat(value)
    except ValueError as err:
        raise ValueError(f"{label} must be a date in YYYY-MM-DD form, got {value!r}") from err


def date_bounds(date_from: str | date | None, date_to: str | date | None) -> tuple[date | None, date | None]:
    """Both bounds as dates; ``ValueError`` for one that is no date in YYYY-MM-DD form."""
    return _parse_day(date_from, "date_from"), _parse_day(date_to, "date_to")


def map_report(stats: DataFrame, catalog: MapCatalog, name: str = DEFAULT_MAP,
               date_from: str | date | None = None, date_to: str | date | None = None) -> DataFrame:
    """Daily statistics of one map, newest first, within inclusive date bounds.

    The bounds filter the finished statistics, so the best player still reflects all
    history before ``date_from``.
    """
    lo, hi = date_bounds(date_from, date_to)
    map_id = resolve_map(catalog, name).first()["map_id"]
    rows = stats.where(F.col("map_id") == F.lit(map_id))
    if lo is not None:
        rows = rows.where(F.col("date") >= F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("date") <= F.lit(hi))
    return rows.select("date", "avg_playtime", "best_player_username", "match_cnt").orderBy(
        F.col("date").desc())


def recent_match_counts(activity: DataFrame, catalog: MapCatalog, days: int = TREND_DAYS) -> DataFrame:
    """Match counts per catalog map and day for the ``days`` ending at the latest day.

    The window is anchored on the data, not on today.  The latest day is an uncorrelated
    scalar subquery, so the plan has no cross join.
    """
    latest = activity.select(F.max("date")).scalar()
    window = activity.where(F.col("date") >= F.date_sub(latest, days - 1)).where(F.col("date") <= latest)
    named = window.join(catalog.hinted(), "map_id", "inner")
    return named.select("map_name", "date", "match_cnt").orderBy("date", "map_name")


def match_count_series(recent: DataFrame) -> DataFrame:
    """One aligned, zero-filled series per map over the dates present in ``recent``.

    ``recent`` holds at most ``days`` dates per catalog map, so after grouping by map the
    axis (all dates present) is gathered by a window over those few map rows; each map's
    counts are then read along the axis from its date-to-count map.
    """
    named = recent.groupBy("map_name", "date").agg(F.sum("match_cnt").alias("match_cnt"))  # maps may share a name
    per_map = named.groupBy("map_name").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "match_cnt"))).alias("__by_date"),
        F.collect_list("date").alias("__dates"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    axis = F.array_sort(F.array_distinct(F.flatten(F.collect_list("__dates").over(everything))))
    with_axis = per_map.select("map_name", "__by_date", axis.alias("dates"))
    counts = F.transform("dates", lambda d: F.coalesce(F.col("__by_date")[d], F.lit(0).cast("long")))
    return with_axis.select("map_name", "dates", counts.alias("counts")).orderBy("map_name")
