"""Match reconstruction from both players' partial reports.

There is no match id.  Each player may report a start and a finish; a report's mirror
is the opponent's report of the same type at the same second.  The steps:

* repair: a report without a known map takes its mirror's map; a finish without a
  valid outcome takes 1 minus its mirror's.  Mirrors are not validated, and several
  mirrors give several candidates;
* collapse: order the pair (player_a < player_b), restate the outcome from player_a's
  side and merge equal reports, keeping the smallest id;
* admit: per (player_a, player_b, map_id), a finish of rank r by (ts, id) is admitted
  when at least r starts happened at or before it.  Rejected finishes keep their rank,
  so an orphan finish blocks later ones until a surplus start makes up for it;
* pair: the n-th start meets the n-th admitted finish, first in, first out.

Merged reports are few per key: one start and a handful of finishes a second at most, however
often they were sent.  So the ordered steps scan a key in one piece, and a match is found
with one shuffle by key; ``chunk_seconds`` spreads a key over time chunks instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelstat.functions.dates import utc_date
from duelstat.functions.scans import running_sums
from duelstat.operators.cleaning import (MATCH_FINISH, MATCH_START, outcome_is_valid, with_known_map,
                                         with_pair)
from duelstat.sources.catalog import MapCatalog

MATCH_KEY = ("player_a", "player_b", "map_id")


def reports_of(clean: DataFrame, event_type: str) -> DataFrame:
    return clean.where(F.col("event_type") == event_type).select(
        "id", "ts", "user_id", "opponent_id", "map_id", "outcome")


def _with_mirror_values(reports: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add ``__mirror``: one struct of ``fields`` per mirror report, exploded (NULL if none).

    Mirrors share (player_a, player_b, ts), so a window over that key lists each side's
    values; a report reads the other side's list.  The lists hold the reports of one
    pair in one second.
    """
    paired = with_pair(reports)
    w = Window.partitionBy("player_a", "player_b", "ts")
    values = F.struct(*[F.col(f).alias(f) for f in fields])
    from_a = F.collect_list(F.when(F.col("__reporter_is_a"), values)).over(w)
    from_b = F.collect_list(F.when(~F.col("__reporter_is_a"), values)).over(w)
    mirrors = F.when(F.col("__reporter_is_a"), from_b).otherwise(from_a)
    listed = paired.withColumn("__mirrors", mirrors)
    return listed.withColumn("__mirror", F.explode_outer("__mirrors")).drop("__mirrors")


def repair_starts(starts: DataFrame, catalog: MapCatalog) -> DataFrame:
    """One row per start and each of its mirrors (one if none), with a repaired map_id."""
    known = with_known_map(starts, catalog, "__known")
    m = _with_mirror_values(known, ("map_id",))
    map_id = F.when(F.col("__known"), F.col("map_id")).otherwise(F.col("__mirror.map_id"))
    return m.select("id", "user_id", "opponent_id", "ts", map_id.alias("map_id"),
                    "player_a", "player_b")


def repair_finishes(finishes: DataFrame, catalog: MapCatalog) -> DataFrame:
    """One row per finish and each of its mirrors, with repaired map_id and outcome."""
    known = with_known_map(finishes, catalog, "__known")
    m = _with_mirror_values(known, ("map_id", "outcome"))
    map_id = F.when(F.col("__known"), F.col("map_id")).otherwise(F.col("__mirror.map_id"))
    outcome = F.when(outcome_is_valid(), F.col("outcome")).otherwise(F.lit(1.0) - F.col("__mirror.outcome"))
    return m.select("id", "user_id", "opponent_id", "ts", map_id.alias("map_id"),
                    outcome.alias("outcome"), "player_a", "player_b")


def _pair_columns(df: DataFrame) -> DataFrame:
    if "player_a" in df.columns:
        return df
    return (df.withColumn("player_a", F.least("user_id", "opponent_id"))
              .withColumn("player_b", F.greatest("user_id", "opponent_id")))


def collapse_starts(repaired: DataFrame) -> DataFrame:
    """One row per distinct (player_a, player_b, map_id, ts), keeping the smallest id."""
    return (_pair_columns(repaired).groupBy("player_a", "player_b", "map_id", "ts")
            .agg(F.min("id").alias("id"))
            .select("id", "player_a", "player_b", "map_id", "ts"))


def outcome_for_a(user: Column | str = "user_id", outcome: Column | str = "outcome") -> Column:
    u = F.col(user) if isinstance(user, str) else user
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.when(u == F.col("player_a"), o).otherwise(F.lit(1.0) - o)


def collapse_finishes(repaired: DataFrame) -> DataFrame:
    """One row per distinct (player_a, player_b, map_id, ts, outcome from A's side)."""
    restated = _pair_columns(repaired).withColumn("__o", outcome_for_a())
    return (restated.groupBy("player_a", "player_b", "map_id", "ts", F.col("__o").alias("outcome"))
            .agg(F.min("id").alias("id"))
            .select("id", "player_a", "player_b", "map_id", "ts", "outcome"))


def rank_reports(starts: DataFrame, finishes: DataFrame,
                 chunk_seconds: int | None = None) -> DataFrame:
    """Merged starts and finishes of each key with their running counts.

    Rows are ordered by (ts, starts before finishes, id).  ``__starts`` counts starts up
    to the row (for a start, its seq); ``__finishes`` counts finishes up to the row, as
    the rank of a finish, finishes equal in (ts, id) counting together.
    """
    key = list(MATCH_KEY)
    s = starts.select(*key, "ts", "id", F.lit(None).cast("double").alias("outcome"),
                      F.lit(0).alias("__kind"))
    f = finishes.select(*key, "ts", "id", "outcome", F.lit(1).alias("__kind"))
    # Starts are unique per (key, ts), so only finishes equal in (ts, id) are peers.
    order = [F.col("ts"), F.col("__kind"), F.col("id").asc_nulls_first()]
    return running_sums(s.unionByName(f), key, "ts", order,
                        {"__starts": (F.col("__kind") == 0).cast("long"),
                         "__finishes": (F.col("__kind") == 1).cast("long")},
                        chunk_seconds, frame="range")


def sequence_starts(ranked: DataFrame) -> DataFrame:
    """Merged starts with ``seq``, their 1-based position in the key by (ts, id)."""
    return ranked.where(F.col("__kind") == 0).select(
        "id", "player_a", "player_b", "map_id", "ts", F.col("__starts").alias("seq"))


def _sequence_order() -> list[Column]:
    return [F.col("ts"), F.col("id").asc_nulls_first(), F.col("outcome").asc_nulls_first()]


def admit_finishes(ranked: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Admitted finishes (rank at most the starts so far) with their seq among admitted."""
    admitted = ranked.where((F.col("__kind") == 1) & (F.col("__finishes") <= F.col("__starts")))
    numbered = running_sums(admitted.select("id", *MATCH_KEY, "ts", "outcome"), list(MATCH_KEY), "ts",
                            _sequence_order(), {"seq": F.lit(1)}, chunk_seconds)
    return numbered.select("id", "player_a", "player_b", "map_id", "ts", "outcome", "seq")


def pair_matches(started: DataFrame, admitted: DataFrame) -> DataFrame:
    """The n-th start with the n-th admitted finish of each key; NULL maps never pair."""
    s = started.select(*MATCH_KEY, "seq", F.col("ts").alias("start_ts"))
    f = admitted.select(*MATCH_KEY, "seq", F.col("ts").alias("finish_ts"), "outcome")
    return s.join(f, [*MATCH_KEY, "seq"], "inner").select(
        "player_a", "player_b", "map_id", "start_ts", "finish_ts", "outcome")


def pair_ranked(ranked: DataFrame) -> DataFrame:
    """The matches that ``pair_matches`` finds, straight from ranked reports.

    Start and finish of a match meet by grouping, where the ranks were made: the reports are
    neither read twice nor moved again.
    """
    used = ranked.where(F.col("map_id").isNotNull() & ((F.col("__kind") == 0) | (F.col("__finishes") <= F.col("__starts"))))
    place = Window.partitionBy(*MATCH_KEY, "__kind").orderBy(*_sequence_order())
    started, finished = F.col("__kind") == 0, F.col("__kind") == 1
    met = used.withColumn("seq", F.row_number().over(place)).groupBy(*MATCH_KEY, "seq").agg(
        F.max(F.when(started, F.col("ts"))).alias("start_ts"), F.max(F.when(finished, F.col("ts"))).alias("finish_ts"),
        F.max(F.when(finished, F.col("outcome"))).alias("outcome"))
    return met.where("start_ts is not null and finish_ts is not null").select(*MATCH_KEY, "start_ts", "finish_ts", "outcome")


def unpaired_reports(started: DataFrame, finishes: DataFrame, ranked: DataFrame,
                     matches: DataFrame) -> DataFrame:
    """Merged starts and finishes that never become part of a match."""
    used = matches.select(*MATCH_KEY, F.col("start_ts").alias("ts"))
    lone_starts = started.join(used, [*MATCH_KEY, "ts"], "left_anti").select(
        F.lit("start").alias("kind"), "id", *MATCH_KEY, "ts", F.lit(None).cast("double").alias("outcome"))
    rejected = ranked.where((F.col("__kind") == 1)
                            & ((F.col("__finishes") > F.col("__starts")) | F.col("map_id").isNull()))
    lone_finishes = rejected.select(F.lit("finish").alias("kind"), "id", *MATCH_KEY, "ts", "outcome")
    return lone_starts.unionByName(lone_finishes)


def date_matches(matches: DataFrame) -> DataFrame:
    """Add the UTC date of the finish and the duration in seconds."""
    return matches.select("player_a", "player_b", "map_id", "start_ts",
                          utc_date("finish_ts").alias("date"),
                          (F.col("finish_ts") - F.col("start_ts")).alias("duration"), "outcome")


def flip_outcome(o: Column) -> Column:
    """Player B's outcome: 1 becomes 0, 0 becomes 1, anything else (draw or leak) 0.5."""
    return F.when(o == 1.0, F.lit(0.0)).when(o == 0.0, F.lit(1.0)).otherwise(F.lit(0.5))


def player_matches(matches: DataFrame) -> DataFrame:
    """Each match twice, once from each player's side, with the UTC finish date.

    Both rows come from one scan (``inline`` of a two-element array), not a union.
    """
    side_a = F.struct(F.col("player_a").alias("user_id"), F.col("player_b").alias("opponent_id"),
                      F.col("outcome").alias("outcome"))
    side_b = F.struct(F.col("player_b").alias("user_id"), F.col("player_a").alias("opponent_id"),
                      flip_outcome(F.col("outcome")).alias("outcome"))
    sides = matches.select("map_id", "start_ts", "finish_ts",
                           F.inline(F.array(side_a, side_b)))
    return sides.select("user_id", "opponent_id", "map_id", "start_ts", "finish_ts", "outcome",
                        utc_date("finish_ts").alias("date"))


def report_lineage(clean: DataFrame, repaired_starts: DataFrame, repaired_finishes: DataFrame, matches: DataFrame) -> DataFrame:
    """Every start and finish report with each match it supports, or once with NULLs if it supports none.

    A report supports a match when one of its repaired rows has the match's players, map, time and,
    for a finish, outcome.
    """
    key = list(MATCH_KEY)
    starts = repaired_starts.select("id", *key, F.col("ts").alias("start_ts")).join(matches, [*key, "start_ts"])
    finishes = repaired_finishes.select("id", *key, F.col("ts").alias("finish_ts"), outcome_for_a().alias("said"))
    finishes = finishes.join(matches, [*key, "finish_ts"]).where(F.col("said").eqNullSafe(F.col("outcome")))
    columns = ["id", "event_type", *key, "start_ts", "finish_ts"]
    supports = (starts.withColumn("event_type", F.lit(MATCH_START)).select(*columns)
                .unionByName(finishes.withColumn("event_type", F.lit(MATCH_FINISH)).select(*columns)).distinct())
    reports = clean.where(F.col("event_type").isin(MATCH_START, MATCH_FINISH)).select("id", "event_type", "user_id", "ts")
    matched = supports.select(F.col("id").alias("__id"), F.col("event_type").alias("__type"), *columns[2:])
    same = reports["id"].eqNullSafe(matched["__id"]) & (reports["event_type"] == matched["__type"])
    return reports.join(matched, same, "left").drop("__id", "__type")
