"""Every stage of the model against its plain SQL statement, run by DuckDB on the same files."""

import math
import os

import duckdb
import pytest

from duelstat.operators import activity, cleaning, concurrency, disputes, maps, matches, profiles, reports
from duelstat.plans import reference_sql
from duelstat.plans.model import GameModel
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def stages(m: GameModel) -> dict:
    keys = ("user_id", "device_os")
    return {
        "filter_envelope": m.envelope,
        "dedup_earliest_by_id": m.deduped,
        "extract_payload": m.extracted,
        "valid_registrations": cleaning.valid_registrations(m.extracted),
        "valid_pings": cleaning.valid_pings(m.extracted),
        "valid_match_reports": m.valid_match_reports,
        "unrecoverable_finishes": cleaning.unrecoverable_reports(m.valid_match_reports, m.catalog,
                                                                 cleaning.MATCH_FINISH),
        "unrecoverable_starts": cleaning.unrecoverable_reports(m.valid_match_reports, m.catalog,
                                                               cleaning.MATCH_START),
        "clean_events": m.clean_events,
        "build_users": m.users,
        "flag_session_starts": m.flagged_pings,
        "sessions_by_user": m.sessions_by_user,
        "build_sessions": m.sessions,
        "repair_starts": m.repaired_starts,
        "collapse_starts": m.collapsed_starts,
        "sequence_starts": m.sequenced_starts,
        "repair_finishes": m.repaired_finishes,
        "collapse_finishes": m.collapsed_finishes,
        "admit_finishes": m.admitted_finishes,
        "rebuild_matches": m.matches,
        "matches_dated": m.matches_dated,
        "build_player_matches": m.player_matches,
        "build_player_match_sessions": m.player_match_sessions,
        "map_win_ratios": profiles.map_win_ratios(m.player_matches, m.users),
        "favorite_map": profiles.favorite_maps(profiles.map_win_ratios(m.player_matches, m.users), m.catalog),
        "total_playtime": profiles.total_playtime(m.sessions_by_user),
        "total_win_ratio": profiles.total_win_ratio(m.users, m.player_matches),
        "matches_per_session": profiles.matches_per_session(m.users, m.sessions_by_user, m.player_matches),
        "map_win_ratios_by_os": profiles.map_win_ratios(m.player_match_sessions, None, keys),
        "favorite_map_by_os": profiles.favorite_maps(
            profiles.map_win_ratios(m.player_match_sessions, None, keys), m.catalog, keys),
        "total_playtime_by_os": profiles.total_playtime(m.sessions_by_user, keys),
        "total_win_ratio_by_os": profiles.total_win_ratio_by_os(m.player_match_sessions),
        "matches_per_session_by_os": profiles.matches_per_session_by_os(m.sessions_by_user,
                                                                        m.player_match_sessions),
        "user_stats_all": m.user_stats_all,
        "user_stats_os": m.user_stats_os,
        "player_profile_history": profiles.profile_history(m.users, m.sessions_by_user, m.player_matches, m.catalog),
        "daily_map_activity": m.daily_map_activity,
        "map_stats": m.map_stats,
        "user_report": reports.user_report(m.user_stats_all),
        "user_report_by_os": reports.user_report_by_os(m.user_stats_os),
        "map_report": reports.map_report(m.map_stats, m.catalog),
        "recent_match_counts": reports.recent_match_counts(m.daily_map_activity, m.catalog),
        "load_map_catalog": m.catalog.maps,
        "peak_concurrent_players": concurrency.peak_concurrent_players(m.sessions_by_user),
        "disputed_results": disputes.disputed_results(m.clean_events),
        "retention_cohorts": activity.retention_cohorts(m.users, m.pings, m.player_matches),
        "onboarding_funnel": activity.onboarding_funnel(m.users, m.sessions_by_user, m.player_matches),
        "match_report_lineage": matches.report_lineage(m.clean_events, m.repaired_starts, m.repaired_finishes, m.matches),
        "unregistered_players": activity.unregistered_players(m.users, m.sessions_by_user, m.player_matches),
        "duplicate_registrations": activity.duplicate_registrations(m.users),
        "top_players_by_playtime": activity.top_players_by_playtime(m.users, profiles.total_playtime(m.sessions_by_user)),
        "head_to_head_records": activity.head_to_head_records(m.matches),
        "player_daily_activity": activity.player_daily_activity(m.sessions_by_user, m.player_matches),
        "daily_active_players": activity.daily_active_players(m.pings, m.player_matches),
        "session_length_by_os_day": activity.session_length_by_os_day(m.sessions_by_user),
        "map_summary": maps.map_summary(m.matches_dated, m.catalog),
        "country_summary": activity.country_summary(m.users, profiles.total_playtime(m.sessions_by_user),
                                                    profiles.total_win_ratio(m.users, m.player_matches)),
    }


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r])


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, spark):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    con = duckdb.connect()
    for table in reference_sql.INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return stages(GameModel.from_dir(spark, folder)), con


@pytest.mark.parametrize("name", [
    "filter_envelope", "dedup_earliest_by_id", "extract_payload", "valid_registrations", "valid_pings",
    "valid_match_reports", "unrecoverable_finishes", "unrecoverable_starts", "clean_events",
    "build_users", "flag_session_starts", "sessions_by_user", "build_sessions", "repair_starts",
    "collapse_starts", "sequence_starts", "repair_finishes", "collapse_finishes", "admit_finishes",
    "rebuild_matches", "matches_dated", "build_player_matches", "build_player_match_sessions",
    "map_win_ratios", "favorite_map", "total_playtime", "total_win_ratio", "matches_per_session",
    "map_win_ratios_by_os", "favorite_map_by_os", "total_playtime_by_os", "total_win_ratio_by_os",
    "matches_per_session_by_os", "user_stats_all", "user_stats_os", "daily_map_activity", "map_stats",
    "user_report", "user_report_by_os", "map_report", "recent_match_counts", "load_map_catalog",
    "peak_concurrent_players", "disputed_results", "retention_cohorts", "onboarding_funnel", "match_report_lineage",
    "unregistered_players", "duplicate_registrations", "top_players_by_playtime", "head_to_head_records",
    "player_daily_activity", "daily_active_players", "session_length_by_os_day", "map_summary", "country_summary",
    "player_profile_history"])
def test_stage_matches_sql(dataset, name):
    frames, con = dataset
    expected = con.execute(reference_sql.statement(name)).fetchall()
    columns = [d[0] for d in con.description]
    got = [tuple(r) for r in frames[name].select(*columns).collect()]
    assert _sorted(got) == _sorted(expected)
    if name in ("user_report", "user_report_by_os", "map_report", "recent_match_counts"):
        ordered = frames[name].select(*columns).collect()
        key_cols = {"user_report": ("total_playtime", "username"),
                    "user_report_by_os": ("total_playtime", "username"),
                    "map_report": ("date",), "recent_match_counts": ("date", "map_name")}[name]
        got_keys = [tuple(r[c] for c in key_cols) for r in ordered]
        exp_keys = [tuple(r[columns.index(c)] for c in key_cols) for r in expected]
        assert got_keys == exp_keys
