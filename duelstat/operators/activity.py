"""Activity summaries: players, days, pairs, countries and data-quality lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat.functions.dates import utc_date
from duelstat.operators.profiles import is_win, registrations


def unregistered_players(users: DataFrame, sessions: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Players who ping or play but never registered validly, with their volume."""
    s = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.lit(0).cast("long").alias("matches"),
        F.min("session_start").alias("first_ts"), F.max("session_end").alias("last_ts"))
    m = player_matches.groupBy("user_id").agg(
        F.lit(0).cast("long").alias("sessions"), F.count(F.lit(1)).alias("matches"),
        F.least(F.min("start_ts"), F.min("finish_ts")).alias("first_ts"),
        F.greatest(F.max("start_ts"), F.max("finish_ts")).alias("last_ts"))
    combined = s.unionByName(m).groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("matches").alias("matches"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return combined.join(users.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("sessions").cast("long"), F.col("matches").cast("long"), "first_ts", "last_ts")


def duplicate_registrations(users: DataFrame) -> DataFrame:
    """Players with two or more registration rows."""
    return (users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct("username", "country").alias("profiles"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("registrations") >= 2))


def top_players_by_playtime(users: DataFrame, playtime: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` registered players with the most session seconds, ranked.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its own best rows),
    so only ``limit`` rows per task reach the final merge.
    """
    regs = registrations(users).select("user_id", "username", "country")
    candidates = regs.join(playtime.select("user_id", "total_playtime"), "user_id", "inner")
    top = candidates.orderBy(F.col("total_playtime").desc(), F.col("user_id").asc()).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("total_playtime").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "username", "country", "total_playtime")


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Win, loss and draw record of every pair that met, over all maps."""
    return matches.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum((F.col("outcome") == 1.0).cast("long")).alias("a_wins"),
        F.sum((F.col("outcome") == 0.0).cast("long")).alias("b_wins"),
        F.sum((F.col("outcome") == 0.5).cast("long")).alias("draws"),
        F.count_distinct("map_id").alias("maps"))


def player_daily_activity(sessions: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Per player and UTC day: sessions started, their seconds, matches finished, wins.

    The two sides are aggregated separately and then combined by a union and a second
    aggregation, which is cheaper than a full outer join and cannot skew on a busy player.
    """
    s = sessions.groupBy("user_id", utc_date("session_start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("playtime"),
        F.lit(0).cast("long").alias("matches"), F.lit(0).cast("long").alias("wins"))
    m = player_matches.groupBy("user_id", "date").agg(
        F.lit(0).cast("long").alias("sessions"), F.lit(0).cast("long").alias("playtime"),
        F.count(F.lit(1)).alias("matches"), F.sum(is_win()).alias("wins"))
    return s.unionByName(m).groupBy("user_id", "date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("sessions", "playtime", "matches", "wins")])


def active_player_days(pings: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Distinct (date, user_id, source) triples of activity."""
    p = pings.select(utc_date("ts").alias("date"), "user_id", F.lit(1).alias("__ping"),
                     F.lit(0).alias("__play"))
    m = player_matches.select("date", "user_id", F.lit(0).alias("__ping"), F.lit(1).alias("__play"))
    return p.unionByName(m).groupBy("date", "user_id").agg(
        F.max("__ping").alias("__ping"), F.max("__play").alias("__play"))


def daily_active_players(pings: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Exact distinct active players per UTC day, overall and per source."""
    return active_player_days(pings, player_matches).groupBy("date").agg(
        F.count(F.lit(1)).alias("active_players"),
        F.sum("__ping").cast("long").alias("pinging_players"),
        F.sum("__play").cast("long").alias("playing_players"))


def session_length_by_os_day(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("device_os", utc_date("session_start").alias("date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum((F.col("duration") == 0).cast("long")).alias("single_ping"),
                 F.sum("duration").alias("total_seconds"), F.max("duration").alias("max_seconds"))
            .select("device_os", "date", "sessions", "single_ping", "total_seconds",
                    (F.col("total_seconds") / F.col("sessions")).alias("avg_seconds"), "max_seconds"))


def country_summary(users: DataFrame, playtime: DataFrame, win_ratio: DataFrame) -> DataFrame:
    """Per registration country (earliest registration): players, playtime, pooled ratio."""
    regs = registrations(users).select("user_id", "country")
    joined = (regs.join(playtime.select("user_id", "total_playtime"), "user_id", "left")
              .join(win_ratio.select("user_id", "matches", "wins"), "user_id", "left"))
    summary = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum((F.coalesce("matches", F.lit(0)) > 0).cast("long")).alias("playing_players"),
        F.coalesce(F.sum("total_playtime"), F.lit(0)).cast("long").alias("total_playtime"),
        F.sum(F.coalesce("wins", F.lit(0))).alias("__wins"),
        F.sum(F.coalesce("matches", F.lit(0))).alias("__matches"))
    ratio = F.when(F.col("__matches") > 0, F.col("__wins") / F.col("__matches"))
    return summary.select("country", "players", "playing_players", "total_playtime",
                          ratio.alias("win_ratio"))


def retention_cohorts(users: DataFrame, pings: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Per registration date and days since: how many of that day's new players were active again.

    A player belongs to the date of their earliest registration. Activity is one row per player and
    active day before it meets the registrations, and cohorts count players who never came back.
    """
    joined = users.groupBy("user_id").agg(utc_date(F.min("ts")).alias("registration_date")).where("registration_date is not null")
    sizes = joined.groupBy("registration_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = active_player_days(pings, player_matches).join(joined, "user_id")
    returned = (active.withColumn("days_since", F.datediff("date", "registration_date").cast("long")).where("days_since >= 0")
                .groupBy("registration_date", "days_since").agg(F.count(F.lit(1)).alias("active_players")))
    return returned.join(sizes, "registration_date").select(
        "registration_date", "days_since", "cohort_size", "active_players",
        (F.col("active_players") / F.col("cohort_size")).alias("retention"))


def onboarding_funnel(users: DataFrame, sessions: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Per country and step: players who reached it, their share, and their median seconds since registration.

    The steps are ``registered``, the first ``session`` since then, and the first ``match`` and ``win`` that
    finished after that session began. A player counts once, under their earliest registration. Each
    country has all four steps. Sessions and matches are reduced to one row per player before the
    countries are counted, and the median keeps one counter per distinct number of seconds.
    """
    joined = registrations(users).select("user_id", "country", F.col("registration_ts").alias("at"))
    opened = (joined.join(sessions.select("user_id", "session_start"), "user_id").where("session_start >= at")
              .groupBy("user_id").agg(F.min("session_start").alias("session")))
    later = player_matches.join(opened, "user_id").where("finish_ts >= session")
    played = later.groupBy("user_id").agg(F.min("finish_ts").alias("match"), F.min(F.when(is_win() == 1, F.col("finish_ts"))).alias("win"))
    reached = joined.join(opened, "user_id", "left").join(played, "user_id", "left")
    steps = {"registered": "at", "session": "session", "match": "match", "win": "win"}
    took = F.inline(F.array(*[F.struct(F.lit(step).alias("step"), (F.col(ts) - F.col("at")).alias("took")) for step, ts in steps.items()]))
    return reached.select("country", took).groupBy("country", "step").agg(
        F.count("took").alias("players"), (F.count("took") / F.count(F.lit(1))).alias("share"), F.percentile("took", 0.5).alias("median_seconds"))
