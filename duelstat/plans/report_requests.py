"""Answer many report requests in one run over the published tables.

Each table is read once, whatever the number of requests: a row carries the numbers of the
requests it answers. Places come from one distributed sort of all answers, so a report over all
players is no single task's work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.functions.scans import dense_positions
from duelstat.operators import reports
from duelstat.sources.catalog import MapCatalog

PLAYERS, PLAYERS_BY_OS, MAP, TREND = "players", "players_by_os", "map", "trend"
ANSWERS = ("request_no long, place long, username string, country string, fav_map string, fav_map_win_ratio double, total_playtime long, "
           "total_win_ratio double, avg_matches_per_session double, registration_date date, map_name string, date date, "
           "avg_playtime double, best_player_username string, match_cnt long")
LAST = (1 << 63) - 1


@dataclass(frozen=True)
class ReportRequest:
    """One question: a report and what narrows it. Empty countries mean all; dates are inclusive."""

    report: str
    countries: Sequence[str] = ()
    oses: Sequence[str] = reports.DEFAULT_OSES
    map_name: str = reports.DEFAULT_MAP
    date_from: str | None = None
    date_to: str | None = None


#: A small tour of all reports; the last map name is misspelled on purpose.
EXAMPLES = (
    ReportRequest(PLAYERS), ReportRequest(PLAYERS, countries=("SRB", "USA")), ReportRequest(PLAYERS_BY_OS, oses=("Android",)),
    ReportRequest(PLAYERS_BY_OS, oses=("iOS",), countries=("SRB",)), ReportRequest(MAP, map_name="Canyon"),
    ReportRequest(MAP, map_name="Harbor", date_from="2026-02-10", date_to="2026-02-20"), ReportRequest(MAP, map_name="harbor"),
    ReportRequest(TREND))


def _for_requests(rows: DataFrame, asked: dict[int, Column]) -> DataFrame:
    """``rows`` once for each request number whose condition they meet."""
    numbers = F.array_compact(F.array(*[F.when(condition, F.lit(number).cast("long")) for number, condition in asked.items()]))
    return rows.withColumn("request_no", F.explode(numbers))


def _listed(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(*values) if values else F.lit(True)


def answer_requests(requests: Sequence[ReportRequest], stats_all: DataFrame, stats_os: DataFrame, map_stats: DataFrame,
                    catalog: MapCatalog) -> DataFrame:
    """One row per row of each report: request_no from 1, place (ties share one), and the report's columns.

    A request for an unknown map gives one row with place 0 and nothing else. Bad dates and unknown
    reports raise ``ValueError`` before anything runs.
    """
    spark = stats_all.sparkSession
    numbered = {kind: {i: r for i, r in enumerate(requests, 1) if r.report == kind} for kind in (PLAYERS, PLAYERS_BY_OS, MAP, TREND)}
    if sum(map(len, numbered.values())) < len(requests) or any(not r.oses for r in numbered[PLAYERS_BY_OS].values()):
        raise ValueError("a request names an unknown report or no OS")
    bounds = {i: reports.date_bounds(r.date_from, r.date_to) for i, r in numbered[MAP].items()}
    names = {r.map_name for r in numbered[MAP].values()}
    found = catalog.maps.where(F.col("map_name").isin(*names)).groupBy("map_name").agg(F.min("map_id").alias("map_id"))
    map_ids = {r.map_name: r.map_id for r in found.collect()} if names else {}

    def of_map(number: int, request: ReportRequest) -> Column:
        low, high = bounds[number]
        condition = F.col("map_id") == map_ids[request.map_name]
        condition = condition if low is None else condition & (F.col("date") >= F.lit(low))
        return condition if high is None else condition & (F.col("date") <= F.lit(high))

    by_playtime = [F.coalesce(-F.col("total_playtime"), F.lit(LAST)).alias("first"), F.coalesce("username", F.lit("")).alias("second")]
    answers = []
    for stats, kind in ((stats_all, PLAYERS), (stats_os, PLAYERS_BY_OS)):
        asked = {i: _listed("country", r.countries) & (_listed("device_os", r.oses) if kind == PLAYERS_BY_OS else F.lit(True))
                 for i, r in numbered[kind].items()}
        if asked:
            answers.append(_for_requests(stats, asked).select("request_no", *by_playtime, *reports.REPORT_COLUMNS))
    asked = {i: of_map(i, r) for i, r in numbered[MAP].items() if r.map_name in map_ids}
    if asked:
        answers.append(_for_requests(map_stats, asked).select(
            "request_no", (-F.unix_date("date")).cast("long").alias("first"), F.lit("").alias("second"),
            "date", "avg_playtime", "best_player_username", "match_cnt"))
    if numbered[TREND]:
        recent = reports.recent_match_counts(map_stats, catalog)
        answers.append(_for_requests(recent, {i: F.lit(True) for i in numbered[TREND]}).select(
            "request_no", F.unix_date("date").cast("long").alias("first"), F.col("map_name").alias("second"), "map_name", "date", "match_cnt"))

    result = spark.createDataFrame([(i, 0, *[None] * 13) for i, r in numbered[MAP].items() if r.map_name not in map_ids], ANSWERS)
    columns = result.columns
    if answers:
        rows = answers[0]
        for more in answers[1:]:
            rows = rows.unionByName(more, allowMissingColumns=True)
        order = ["request_no", "first", "second"]
        placed = dense_positions(spark, rows, order, "position")
        ties = placed.groupBy(*order).agg(F.min("position").alias("tie"))
        starts = placed.groupBy("request_no").agg(F.min("position").alias("start"))
        placed = placed.join(ties, order).join(F.broadcast(starts), "request_no")
        result = placed.withColumn("place", F.col("tie") - F.col("start") + 1).unionByName(result, allowMissingColumns=True)
    return result.select(*columns)
