"""Player profiles: favourite map, playtime, win ratio, matches per session.

A win ratio is wins divided by all matches; a draw is a match but not a win.  Nothing
is rounded.  The overall profile counts every match a player took part in; the per-OS
profile counts only matches that finished inside one of the player's sessions of that
OS.  Both are built from the same parameterised pieces.

Every statistic is pre-aggregated per player (and OS, and map) before any join, so a
very active player is reduced to a handful of rows before the shuffle that matches
statistics with registrations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelstat.functions.dates import utc_date
from duelstat.sources.catalog import MapCatalog


def is_win(outcome: str = "outcome") -> Column:
    return (F.col(outcome) == 1.0).cast("long")


def registrations(users: DataFrame) -> DataFrame:
    """One row per registered user: registration rows and the earliest registration."""
    first = F.min(F.struct("ts", "id", "username", "country"))
    return (users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("registrations"), first.alias("__first"))
            .select("user_id", "registrations",
                    F.col("__first.username").alias("username"),
                    F.col("__first.country").alias("country"),
                    F.col("__first.ts").alias("registration_ts")))


def win_ratios(player_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """matches, wins and win_ratio per ``keys`` over player-side match rows."""
    return (player_rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("matches"), F.sum(is_win()).alias("wins"))
            .withColumn("win_ratio", F.col("wins") / F.col("matches")))


def map_win_ratios(player_rows: DataFrame, users: DataFrame | None,
                   keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Win ratio per player (and OS) and map; restricted to registered players if given."""
    ratios = win_ratios(player_rows, [*keys, "map_id"])
    if users is not None:
        ratios = ratios.join(users.select("user_id"), "user_id", "left_semi")
    return ratios.select(*keys, "map_id", "matches", "win_ratio")


def favorite_maps(ratios: DataFrame, catalog: MapCatalog,
                  keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Best win ratio per player (and OS); ties go to the smallest map_id, not the name."""
    w = Window.partitionBy(*keys).orderBy(F.col("win_ratio").desc(), F.col("map_id").asc())
    best = ratios.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    named = best.join(catalog.hinted(), "map_id", "left")
    return named.select(*keys, F.col("map_id").alias("fav_map_id"), F.col("map_name").alias("fav_map"),
                        F.col("win_ratio").alias("fav_map_win_ratio"))


def total_playtime(sessions: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Session seconds (and session count) per player (and OS)."""
    return sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"),
                                       F.sum("duration").alias("total_playtime"))


def total_win_ratio(users: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Overall win ratio per registered player; 0.0 without matches."""
    per_user = win_ratios(player_rows, ["user_id"])
    regs = users.select("user_id").distinct()
    joined = regs.join(per_user, "user_id", "left")
    return joined.select(
        "user_id", F.coalesce("matches", F.lit(0)).alias("matches"),
        F.coalesce("wins", F.lit(0)).alias("wins"),
        F.coalesce("win_ratio", F.lit(0.0)).alias("total_win_ratio"))


def matches_per_session(users: DataFrame, sessions: DataFrame, player_rows: DataFrame) -> DataFrame:
    """All matches times registration rows over sessions; NULL without sessions.

    The registration multiplier reproduces the original overall profile, where every
    registration row of a player joined its matches again.
    """
    regs = registrations(users).select("user_id", "registrations")
    played = player_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("matches"))
    sess = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    joined = regs.join(played, "user_id", "left").join(sess, "user_id", "left")
    matches = F.coalesce("matches", F.lit(0))
    sessions_n = F.coalesce("sessions", F.lit(0))
    avg = F.when(sessions_n > 0, matches * F.col("registrations") / sessions_n)
    return joined.select("user_id", matches.alias("matches"), "registrations",
                         sessions_n.alias("sessions"), avg.cast("double").alias("avg_matches_per_session"))


def user_stats_all(users: DataFrame, sessions: DataFrame, player_rows: DataFrame,
                   catalog: MapCatalog) -> DataFrame:
    """One overall profile per distinct (user_id, username, country) registration."""
    groups = (users.groupBy("user_id", "username", "country")
              .agg(F.min(F.struct("ts", "id")).alias("__first"))
              .select("user_id", "username", "country",
                      utc_date("__first.ts").alias("registration_date")))
    fav = favorite_maps(map_win_ratios(player_rows, None), catalog)
    playtime = total_playtime(sessions).select("user_id", "total_playtime")
    ratio = win_ratios(player_rows, ["user_id"]).select("user_id", F.col("win_ratio").alias("__ratio"))
    per_session = matches_per_session(users, sessions, player_rows).select(
        "user_id", "avg_matches_per_session")
    joined = (groups.join(fav, "user_id", "left").join(playtime, "user_id", "left")
              .join(ratio, "user_id", "left").join(per_session, "user_id", "left"))
    return joined.select(
        "user_id", "username", "country", "fav_map", "fav_map_win_ratio", "total_playtime",
        F.coalesce("__ratio", F.lit(0.0)).alias("total_win_ratio"), "registration_date",
        "avg_matches_per_session")


def profile_history(users: DataFrame, sessions: DataFrame, player_rows: DataFrame,
                    catalog: MapCatalog) -> DataFrame:
    """Every registered player's profile as of each day it changed, valid until the day before the next row.

    A day counts when a session of the player ended or a match finished on it; times without a
    calendar date never count. Rows are summed per player, day and map first, so a window holds
    at most one row per day of one player, or of one player on one map.
    """
    known = users.select("user_id").distinct()
    dated = F.col("date").between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))
    played = (sessions.select("user_id", utc_date("session_end").alias("date"), "duration").where(dated)
              .join(known, "user_id", "left_semi").groupBy("user_id", "date").agg(F.sum("duration").alias("seconds")))
    fought = (player_rows.where(dated).join(known, "user_id", "left_semi").groupBy("user_id", "date", "map_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(is_win()).alias("won")))

    days = (played.unionByName(fought.select("user_id", "date", F.lit(None).cast("long").alias("seconds")))
            .groupBy("user_id", "date").agg(F.sum("seconds").alias("seconds")))
    by_day = Window.partitionBy("user_id").orderBy("date")
    totals = days.select("user_id", "date", F.sum("seconds").over(by_day).alias("total_playtime"),
                         F.date_sub(F.lead("date").over(by_day), 1).alias("valid_to"))

    # Each map a player ever met gets a row on each of their days, so that its standing carries on.
    idle = (days.select("user_id", "date").join(fought.select("user_id", "map_id").distinct(), "user_id")
            .select("user_id", "date", "map_id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("won")))
    so_far = Window.partitionBy("user_id", "map_id").orderBy("date")
    standing = (fought.unionByName(idle).groupBy("user_id", "map_id", "date").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
                .select("user_id", "map_id", "date", F.sum("n").over(so_far).alias("n"), F.sum("won").over(so_far).alias("won"))
                .where("n > 0"))
    best = F.min(F.struct((-F.col("won") / F.col("n")).alias("loss"), F.col("map_id")))
    record = (standing.groupBy("user_id", "date")
              .agg(F.sum("n").alias("n"), F.sum("won").alias("won"), best.alias("best"))
              .select("user_id", "date", "n", "won", F.col("best.map_id").alias("map_id"), F.abs("best.loss").alias("ratio")))
    joined = totals.join(record, ["user_id", "date"], "left").join(catalog.hinted(), "map_id", "left")
    return joined.select(
        "user_id", "date", "valid_to", "total_playtime", F.coalesce("n", F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.col("won") / F.col("n"), F.lit(0.0)).alias("total_win_ratio"),
        F.col("map_name").alias("fav_map"), F.col("ratio").alias("fav_map_win_ratio"))


def total_win_ratio_by_os(match_sessions: DataFrame) -> DataFrame:
    return win_ratios(match_sessions, ["user_id", "device_os"]).select(
        "user_id", "device_os", "matches", "wins", F.col("win_ratio").alias("total_win_ratio"))


def matches_per_session_by_os(sessions: DataFrame, match_sessions: DataFrame) -> DataFrame:
    sess = sessions.groupBy("user_id", "device_os").agg(F.count(F.lit(1)).alias("sessions"))
    played = match_sessions.groupBy("user_id", "device_os").agg(F.count(F.lit(1)).alias("matches"))
    joined = sess.join(played, ["user_id", "device_os"], "left")
    matches = F.coalesce("matches", F.lit(0))
    return joined.select("user_id", "device_os", matches.alias("matches"), "sessions",
                         (matches / F.col("sessions")).cast("double").alias("avg_matches_per_session"))


def user_stats_os(users: DataFrame, sessions: DataFrame, match_sessions: DataFrame,
                  catalog: MapCatalog) -> DataFrame:
    """One profile per registered player and session OS; NULL OS without sessions."""
    keys = ["user_id", "device_os"]
    regs = registrations(users).select("user_id", "username", "country",
                                       utc_date("registration_ts").alias("registration_date"))
    playtime = total_playtime(sessions, keys)
    fav = favorite_maps(map_win_ratios(match_sessions, None, keys), catalog, keys)
    ratio = win_ratios(match_sessions, keys).select(*keys, F.col("matches").alias("__matches"),
                                                    F.col("win_ratio").alias("total_win_ratio"))
    base = regs.join(playtime, "user_id", "left")
    joined = base.join(fav, keys, "left").join(ratio, keys, "left")
    avg = F.coalesce("__matches", F.lit(0)) / F.col("sessions")
    return joined.select(
        "user_id", "device_os", "username", "country", "fav_map", "fav_map_win_ratio",
        "total_playtime", "total_win_ratio", "registration_date",
        avg.cast("double").alias("avg_matches_per_session"))
