"""One job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables (``game_events``, ``event_lines``, ``map_catalog``
as Parquet).  Jobs that publish a table write it to the table store in the folder named
by ``spark.checkpoint.dir`` (one namespace per input folder, so re-runs replace their
own results) and return it read back from storage.  The others return a lazy DataFrame.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.operators import (activity, churn, cleaning, concurrency, delivery_report as delivery, disputes, graph, maps, matches, outcome_model, profiles,
                                ratings, reports, sessions, sketches)
from duelstat.plans import report_requests
from duelstat.plans.model import GameModel
from duelstat.runtime import stage_table
from duelstat.sources import lines as line_source
from duelstat.sources import tables
from duelstat.sources.delivery import EventLog
from duelstat.sources.store import TableStore, namespace_for

log = logging.getLogger("duelstat")

#: Stored table with the state of the input that the published tables were built from.
REFRESHED = "refreshed_from"


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.in_shared_dir(spark, namespace_for(data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)))


def model(spark: SparkSession, data_dir: str, persist: bool = False) -> GameModel:
    """The tables of ``data_dir``: to be built and stored, or to answer a question.

    Answers come from the tables that ``full_refresh`` published, if the log and the catalog
    have not changed since. Otherwise they are built from the log, without its payload texts.
    """
    store = store_for(spark, data_dir)
    if persist:
        return GameModel.from_dir(spark, data_dir, store=store)
    current = store.exists(REFRESHED) and store.read(REFRESHED).first()["state"] == tables.input_state(spark, data_dir)
    return GameModel.from_dir(spark, data_dir, published=store if current else None, keep_payload=False)


# -- cleaning ---------------------------------------------------------------------------
def filter_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).envelope


def dedup_earliest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).deduped


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).extracted


def valid_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_registrations(model(spark, data_dir).parsed)


def valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_pings(model(spark, data_dir).parsed)


def valid_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).valid_match_reports


def unrecoverable_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return cleaning.unrecoverable_reports(m.valid_match_reports, m.catalog, cleaning.MATCH_FINISH)


def unrecoverable_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return cleaning.unrecoverable_reports(m.valid_match_reports, m.catalog, cleaning.MATCH_START)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean event table, partitioned by event type, and return it."""
    return model(spark, data_dir, persist=True).clean_events.select(*cleaning.CLEAN_COLUMNS)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of raw rows that do not reach the clean table, with reasons."""
    m = model(spark, data_dir)
    rejected = cleaning.rejected_events(m.annotated)
    return store_for(spark, data_dir).write(rejected, "rejected_events")


def unregistered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.unregistered_players(m.users, m.session_table, m.player_matches)


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_registrations(model(spark, data_dir).users)


# -- sources ----------------------------------------------------------------------------
def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the line delivery; write parsed rows and the quarantine of malformed lines."""
    parsed, quarantine = line_source.parse_event_lines(tables.read_event_lines(spark, data_dir))
    store = store_for(spark, data_dir)
    store.write(quarantine, "event_lines_quarantine")
    return store.write(parsed, "event_lines_parsed")


def ingest_event_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery only if every non-blank line is a JSON object, else fail."""
    parsed, quarantine = line_source.parse_event_lines(tables.read_event_lines(spark, data_dir))
    line_source.require_wellformed(quarantine)
    return store_for(spark, data_dir).write(parsed, "event_lines_strict")


def load_map_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned map table, and beside it, as ``maps_read``, how many rows were read."""
    catalog = GameModel.from_dir(spark, data_dir).catalog
    log.info("map catalog: %d rows read, %d maps", catalog.rows_read, catalog.distinct_maps)
    store = store_for(spark, data_dir)
    store.write(spark.createDataFrame([(catalog.rows_read, catalog.distinct_maps)], "rows_read long, maps long"), "maps_read")
    return store.write(catalog.maps, "maps")


def event_log(spark: SparkSession, data_dir: str) -> EventLog:
    base = tables.read_game_events(spark, data_dir)
    return EventLog(spark, base, f"{store_for(spark, data_dir).root}/event_log")


def merge_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each landed file of the delivery once and return the merged event log."""
    log_ = event_log(spark, data_dir)
    applied = log_.apply(tables.read_event_lines(spark, data_dir))
    log.info("applied %d delivery files", applied)
    return log_.events()


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each line of the delivery, per landed file; nothing is stored."""
    m = GameModel.from_dir(spark, data_dir)
    return delivery.delivery_report(m.events, tables.read_event_lines(spark, data_dir), m.catalog)


# -- model tables -----------------------------------------------------------------------
def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, persist=True).users


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, persist=True).sessions


def flag_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).flagged_pings


def sessions_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).sessions_by_user


def repair_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).repaired_starts.select("id", "user_id", "opponent_id", "ts", "map_id")


def collapse_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).collapsed_starts


def sequence_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).sequenced_starts


def repair_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).repaired_finishes.select(
        "id", "user_id", "opponent_id", "ts", "map_id", "outcome")


def collapse_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).collapsed_finishes


def admit_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).admitted_finishes


def rebuild_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, persist=True).matches


def unpaired_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return matches.unpaired_reports(m.sequenced_starts, m.collapsed_finishes, m.ranked_reports, m.matches)


def matches_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).matches_dated


def build_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, persist=True).player_matches


def build_player_match_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, persist=True).player_match_sessions


# -- statistics -------------------------------------------------------------------------
def map_win_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.map_win_ratios(m.player_matches, m.users)


def favorite_map(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.favorite_maps(profiles.map_win_ratios(m.player_matches, m.users), m.catalog)


def total_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.total_playtime(model(spark, data_dir).session_table).select("user_id", "total_playtime")


def total_win_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.total_win_ratio(m.users, m.player_matches)


def matches_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.matches_per_session(m.users, m.session_table, m.player_matches)


def map_win_ratios_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.map_win_ratios(model(spark, data_dir).match_os, None, ("user_id", "device_os"))


def favorite_map_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    keys = ("user_id", "device_os")
    return profiles.favorite_maps(profiles.map_win_ratios(m.match_os, None, keys), m.catalog, keys)


def total_playtime_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.total_playtime(model(spark, data_dir).session_table, ("user_id", "device_os"))


def total_win_ratio_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.total_win_ratio_by_os(model(spark, data_dir).match_os)


def matches_per_session_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.matches_per_session_by_os(m.session_table, m.match_os)


def user_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics and publish them to SQL as the temporary view ``user_stats_all``."""
    stats = model(spark, data_dir).user_stats_all
    stats.createOrReplaceTempView("user_stats_all")
    return stats


def player_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profiles.profile_history(m.users, m.session_table, m.player_matches, m.catalog)


def user_stats_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics and publish them to SQL as the temporary view ``user_stats_os``."""
    stats = model(spark, data_dir).user_stats_os
    stats.createOrReplaceTempView("user_stats_os")
    return stats


def map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics and publish them to SQL as the temporary view ``map_stats``."""
    stats = model(spark, data_dir).map_stats
    stats.createOrReplaceTempView("map_stats")
    return stats


def daily_map_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).daily_map_activity


def cumulative_best_player(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return maps.cumulative_best_player(m.player_matches, m.users, m.daily_map_activity)


def map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return maps.map_summary(m.matches_dated, m.catalog)


def top_players_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.top_players_by_playtime(m.users, profiles.total_playtime(m.session_table))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.head_to_head_records(model(spark, data_dir).matches)


def player_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.player_daily_activity(m.session_table, m.player_matches)


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.daily_active_players(m.pings, m.player_matches)


def session_length_by_os_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_length_by_os_day(model(spark, data_dir).session_table)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.country_summary(m.users, profiles.total_playtime(m.session_table),
                                    profiles.total_win_ratio(m.users, m.player_matches))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.retention_cohorts(m.users, m.pings, m.player_matches)


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return activity.onboarding_funnel(m.users, m.session_table, m.player_matches)


def match_report_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return matches.report_lineage(m.clean_events, m.repaired_starts, m.repaired_finishes, m.matches)


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_players(model(spark, data_dir).session_table)


def disputed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return disputes.disputed_results(model(spark, data_dir).clean_events)


# -- reports ----------------------------------------------------------------------------
def user_report(spark: SparkSession, data_dir: str, countries: list[str] | None = None) -> DataFrame:
    return reports.user_report(model(spark, data_dir).user_stats_all, countries)


def user_report_by_os(spark: SparkSession, data_dir: str, oss: list[str] | None = None,
                      countries: list[str] | None = None) -> DataFrame:
    return reports.user_report_by_os(model(spark, data_dir).user_stats_os,
                                     oss or list(reports.DEFAULT_OSES), countries)


def resolve_map(spark: SparkSession, data_dir: str, name: str = reports.DEFAULT_MAP) -> DataFrame:
    return reports.resolve_map(GameModel.from_dir(spark, data_dir).catalog, name)


def map_report(spark: SparkSession, data_dir: str, name: str = reports.DEFAULT_MAP,
               date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    m = model(spark, data_dir)
    reports.resolve_map(m.catalog, name)  # an unknown name fails before any table is built
    return reports.map_report(m.map_stats, m.catalog, name, date_from, date_to)


def recent_match_counts(spark: SparkSession, data_dir: str, days: int = reports.TREND_DAYS) -> DataFrame:
    m = model(spark, data_dir)
    return reports.recent_match_counts(m.daily_map_activity, m.catalog, days)


def match_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_count_series(recent_match_counts(spark, data_dir))


def answer_report_requests(spark: SparkSession, data_dir: str,
                           requests: Sequence[report_requests.ReportRequest] = report_requests.EXAMPLES) -> DataFrame:
    """Answer all requests from the published tables, which are published first if they are missing or out of date."""
    m = model(spark, data_dir)
    if m.published is None:
        full_refresh(spark, data_dir)
        m = model(spark, data_dir)
    return report_requests.answer_requests(requests, m.user_stats_all, m.user_stats_os, m.map_stats, m.catalog)


# -- pipelines --------------------------------------------------------------------------
def _refresh(m: GameModel) -> DataFrame:
    built = m.build_all()
    m.publish_views()
    counts = [(name, m.store.row_count(name)) for name in built]
    return m.spark.createDataFrame(counts, "table_name string, row_count long")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nine derived tables; each replaces its previous version atomically.

    Reports use them once all are written, until the input changes.
    """
    state = tables.input_state(spark, data_dir)
    m = model(spark, data_dir, persist=True)
    counts = _refresh(m)
    m.store.write(spark.createDataFrame([(state,)], "state string"), REFRESHED)
    return counts


def refresh_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the event log (once per file), then rebuild every table."""
    log_ = event_log(spark, data_dir)
    log_.apply(tables.read_event_lines(spark, data_dir))
    store = TableStore(spark, f"{store_for(spark, data_dir).root}/after_delivery")
    m = GameModel(spark, log_.events(), tables.read_map_catalog(spark, data_dir), store=store)
    return _refresh(m)


def restated_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map-days that the delivery adds, changes or withdraws; the delivery is merged first."""
    merged = merge_event_delivery(spark, data_dir)
    before = model(spark, data_dir)
    after = GameModel(spark, merged, before.raw_maps, keep_payload=False)
    return maps.restated_map_stats(*[maps.with_total_playtime(m.map_stats, m.matches_dated) for m in (before, after)])


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three default reports as JSON lines, nulls kept, in report order."""
    from duelstat.sources.export import export_reports
    m = model(spark, data_dir)
    named = {
        "user_report": reports.user_report(m.user_stats_all),
        "map_report": reports.map_report(m.map_stats, m.catalog),
        "recent_match_counts": reports.recent_match_counts(m.daily_map_activity, m.catalog),
    }
    return export_reports(spark, named, f"{store_for(spark, data_dir).root}/exports")


# -- sketches, graph, ratings, model ------------------------------------------------------
def approx_daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return sketches.approx_daily_active_players(m.pings, m.player_matches)


def approx_match_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(model(spark, data_dir).matches_dated, "map_id", "matches")


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(model(spark, data_dir).session_table, "device_os", "sessions")


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_players(model(spark, data_dir).clean_events)


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_opponents(model(spark, data_dir).player_matches)


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.opponent_components(model(spark, data_dir).matches)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast for the latest week; how good it was is stored as ``churn_quality``."""
    forecast = stage_table(churn.churn_risk(model(spark, data_dir).pings), "churn")
    quality = store_for(spark, data_dir).write(churn.forecast_quality(forecast), "churn_quality").first()
    log.info("churn forecast: %s", quality)
    return forecast


def player_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.elo_ratings(model(spark, data_dir, persist=True).matches)


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir, persist=True)
    return outcome_model.match_outcome_model(m.matches, m.player_matches)
