"""Cleaning: from the raw event log to the clean event table.

The stages run in this order, and the order matters:

1. envelope: keep the four known event types with a timestamp and a user;
2. dedup: per event id keep the earliest copy, NULL ids forming one group; the
   payload plays no part yet, so an early broken copy beats a later valid one;
3. payload validity per event type;
4. mirror rescue: a match report with a bad map (or a finish with a bad outcome)
   survives only if the opponent's report of the same event is fully valid.

``annotate_events`` runs the same stages over every raw row and records the first
stage that rejected it, which gives the quarantine table and the clean table from one
plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from duelstat.functions.payload import number_field, parse_payload, text_field
from duelstat.runtime import stage_table
from duelstat.sources.catalog import MapCatalog
from duelstat.sources.tables import EVENT_COLUMNS

# The event types the pipeline understands, spelled exactly as clients send them.
REGISTRATION, SESSION_PING, MATCH_START, MATCH_FINISH = (
    "registration", "session_ping", "match_start", "match_finish")
KNOWN_EVENT_TYPES = (REGISTRATION, SESSION_PING, MATCH_START, MATCH_FINISH)
# Device operating systems accepted on registrations and pings (case-sensitive).
DEVICE_OSES = ("iOS", "Android")
# Ping states accepted on session pings.
PING_STATES = ("started", "in_progress", "ended")
# Valid match outcomes from the reporter's side: loss, draw, win.
OUTCOMES = (0.0, 0.5, 1.0)

DEDUP_ORDER = ("ts", "event_type", "user_id", "event_data")
PAYLOAD_COLUMNS = ("username", "country", "device_os", "state", "opponent_id", "map_id", "outcome")
CLEAN_COLUMNS = (*EVENT_COLUMNS, *PAYLOAD_COLUMNS)

# Rejection reasons, in pipeline order.
REASON_ENVELOPE, REASON_DUPLICATE, REASON_PAYLOAD, REASON_UNREPAIRABLE = (
    "envelope", "duplicate_id", "payload", "unrepairable")


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def envelope_is_valid() -> Column:
    return _true(F.col("event_type").isin(*KNOWN_EVENT_TYPES)
                 & F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def filter_envelope(raw: DataFrame) -> DataFrame:
    """Known event type (exact spelling), non-NULL ts and user; the payload is not checked."""
    return raw.where(envelope_is_valid())


def dedup_earliest(events: DataFrame, tiebreak: tuple[str, ...] = (), order: tuple[str, ...] = DEDUP_ORDER) -> DataFrame:
    """Keep the smallest row by (ts, event_type, user_id, event_data) per id.

    NULL ids form one group.  ``row_number() == 1`` lets Spark plan a group limit on
    both sides of the shuffle, so a hot id (or the NULL-id group) is cut to one row per
    map task before it is shuffled.
    """
    w = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in (*order, *tiebreak)])
    return events.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def extract_payload(events: DataFrame) -> DataFrame:
    """Parse the JSON payload once and read every known field into a typed column."""
    keep = [c for c in events.columns]
    texts = [name for name in PAYLOAD_COLUMNS if name != "outcome"]
    parsed = events.withColumn("__payload", parse_payload("event_data", texts, ["outcome"]))
    v = F.col("__payload")
    fields = [text_field(v, name, F.col("event_data")).alias(name) for name in texts]
    return parsed.select(*keep, *fields, number_field(v, "outcome").alias("outcome"))


def registration_is_valid() -> Column:
    username_blank = F.expr("trim(BOTH ' ' FROM username)") == F.lit("")
    return _true((F.col("event_type") == REGISTRATION) & F.col("country").isNotNull()
                 & F.col("device_os").isin(*DEVICE_OSES) & F.col("username").isNotNull()
                 & ~username_blank)


def ping_is_valid() -> Column:
    return _true((F.col("event_type") == SESSION_PING) & F.col("state").isin(*PING_STATES)
                 & F.col("device_os").isin(*DEVICE_OSES))


def match_report_is_valid() -> Column:
    return _true(F.col("event_type").isin(MATCH_START, MATCH_FINISH)
                 & F.col("opponent_id").isNotNull() & (F.col("opponent_id") != F.col("user_id")))


def payload_is_valid() -> Column:
    return registration_is_valid() | ping_is_valid() | match_report_is_valid()


def valid_registrations(extracted: DataFrame) -> DataFrame:
    return extracted.where(registration_is_valid()).select(
        "id", "ts", "user_id", "username", "country", "device_os")


def valid_pings(extracted: DataFrame) -> DataFrame:
    return extracted.where(ping_is_valid()).select("id", "ts", "user_id", "state", "device_os")


def valid_match_reports(extracted: DataFrame) -> DataFrame:
    return extracted.where(match_report_is_valid()).select(
        "id", "ts", "event_type", "user_id", "opponent_id", "map_id", "outcome")


def with_known_map(df: DataFrame, catalog: MapCatalog, flag: str = "map_known") -> DataFrame:
    """Flag rows whose map_id is a catalog id (NULL ids in the catalog never count)."""
    known = catalog.maps.select(F.col("map_id").alias("__known_id"), F.lit(True).alias(flag))
    known = F.broadcast(known) if catalog.broadcastable else known
    joined = df.join(known, F.col("map_id") == F.col("__known_id"), "left").drop("__known_id")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def outcome_is_valid(col: str = "outcome") -> Column:
    return _true(F.col(col).isin(*OUTCOMES))


def with_pair(df: DataFrame) -> DataFrame:
    """Add the unordered pair (player_a < player_b in binary order) and the reporter's side."""
    return (df.withColumn("player_a", F.least("user_id", "opponent_id"))
              .withColumn("player_b", F.greatest("user_id", "opponent_id"))
              .withColumn("__reporter_is_a", F.col("user_id") == F.col("player_a")))


def mirror_rescue(reports: DataFrame, catalog: MapCatalog) -> DataFrame:
    """Flag valid match reports as repairable or not.

    A report is fully valid when its map is known (and, for a finish, its outcome is 0,
    0.5 or 1).  A report that is not is rescued when a mirror (same type and ts, players
    swapped) is fully valid.  Mirrors of one report share (type, pair, ts), so one window
    over that key finds them: no self-join.  Adds ``__good``, ``__rescued`` and ``__keep``.
    """
    flagged = with_known_map(reports, catalog, "__map_known")
    good = F.when(F.col("event_type") == MATCH_FINISH,
                  F.col("__map_known") & outcome_is_valid()).otherwise(F.col("__map_known"))
    paired = with_pair(flagged).withColumn("__good", good).drop("user_id", "opponent_id")  # the pair names both players
    w = Window.partitionBy("event_type", "player_a", "player_b", "ts")
    side_a = F.max(F.when(F.col("__good") & F.col("__reporter_is_a"), 1).otherwise(0)).over(w)
    side_b = F.max(F.when(F.col("__good") & ~F.col("__reporter_is_a"), 1).otherwise(0)).over(w)
    rescued = F.when(F.col("__reporter_is_a"), side_b).otherwise(side_a) == 1
    named = {"user_id": F.when(F.col("__reporter_is_a"), F.col("player_a")).otherwise(F.col("player_b")),
             "opponent_id": F.when(F.col("__reporter_is_a"), F.col("player_b")).otherwise(F.col("player_a"))}
    return (paired.withColumn("__rescued", rescued).withColumns(named)
            .withColumn("__keep", F.col("__good") | F.col("__rescued") | F.col("id").isNull())
            .drop("__map_known", "player_a", "player_b", "__reporter_is_a"))


def unrecoverable_reports(valid_reports: DataFrame, catalog: MapCatalog, event_type: str) -> DataFrame:
    """Reports of ``event_type`` that are not fully valid and that no mirror rescues."""
    of_type = valid_reports.where(F.col("event_type") == event_type)
    marked = mirror_rescue(of_type, catalog)
    return (marked.where(~F.col("__good") & ~F.col("__rescued"))
            .select("id", "ts", "user_id", "opponent_id"))


def clean_from_extracted(extracted: DataFrame, catalog: MapCatalog) -> DataFrame:
    """Stages 3 and 4 over deduplicated, parsed events."""
    valid = extracted.where(payload_is_valid())
    is_report = F.col("event_type").isin(MATCH_START, MATCH_FINISH)
    others = valid.where(~is_report)
    reports = mirror_rescue(valid.where(is_report), catalog).where("__keep")
    columns = [c for c in CLEAN_COLUMNS if c in extracted.columns]
    return others.select(*columns).unionByName(reports.select(*columns))


def clean_events(raw: DataFrame, catalog: MapCatalog) -> DataFrame:
    """The clean event table: envelope filter, dedup, payload validity, mirror rescue."""
    deduped = dedup_earliest(filter_envelope(raw.select(*EVENT_COLUMNS)))
    return clean_from_extracted(extract_payload(deduped), catalog)


def with_row_tag(raw: DataFrame) -> DataFrame:
    """Tag each raw row with its file and position, so identical copies can be told apart.

    File sources expose both through the hidden ``_metadata`` column; other inputs fall
    back to ``monotonically_increasing_id``, which is stable for a fixed input.
    """
    try:
        return raw.select(*EVENT_COLUMNS, F.col("_metadata.file_path").alias("__file"),
                          F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:
        return raw.select(*EVENT_COLUMNS, F.lit("").alias("__file"),
                          F.monotonically_increasing_id().alias("__row"))


def annotate_events(raw: DataFrame, catalog: MapCatalog) -> DataFrame:
    """Every raw row with its envelope and payload fields and the ``reason`` of ``annotate_tagged``."""
    return annotate_tagged(with_row_tag(raw), catalog).select(*CLEAN_COLUMNS, "reason")


def annotate_tagged(tagged: DataFrame, catalog: MapCatalog, tag: tuple[str, ...] = ("__file", "__row"),
                    order: tuple[str, ...] = DEDUP_ORDER) -> DataFrame:
    """Every row with ``reason``: NULL for rows that reach the clean table, else the
    first cleaning stage that removed it.  Payload columns are filled for rows that were
    parsed (dedup winners).  The columns in ``tag`` name each row and stay; among copies that
    are equal in ``order``, the smallest tag wins.

    Duplicates are found by an anti-join on the unique row tag, never by gathering an
    id's copies, so a heavily repeated id cannot overload a task.
    """
    envelope_ok = tagged.where(envelope_is_valid())
    envelope_bad = tagged.where(~envelope_is_valid()).withColumn("reason", F.lit(REASON_ENVELOPE))
    winners = dedup_earliest(envelope_ok, tag, order)
    parsed = stage_table(extract_payload(winners), "annotated_events")  # three branches read it
    losers = (envelope_ok.join(parsed.select(*tag), list(tag), "left_anti")
              .withColumn("reason", F.lit(REASON_DUPLICATE)))
    payload_bad = parsed.where(~payload_is_valid()).withColumn("reason", F.lit(REASON_PAYLOAD))
    valid = parsed.where(payload_is_valid())
    is_report = F.col("event_type").isin(MATCH_START, MATCH_FINISH)
    others = valid.where(~is_report).withColumn("reason", F.lit(None).cast("string"))
    reports = mirror_rescue(valid.where(is_report), catalog).withColumn(
        "reason", F.when(F.col("__keep"), F.lit(None).cast("string")).otherwise(F.lit(REASON_UNREPAIRABLE)))
    cols = [*CLEAN_COLUMNS, "reason", *tag]
    unparsed = [*EVENT_COLUMNS, "reason", *tag]
    fill = [F.lit(None).cast("double" if c == "outcome" else "string").alias(c) for c in PAYLOAD_COLUMNS]
    return (others.select(*cols)
            .unionByName(reports.select(*cols))
            .unionByName(payload_bad.select(*cols))
            .unionByName(losers.select(*unparsed, *fill).select(*cols))
            .unionByName(envelope_bad.select(*unparsed, *fill).select(*cols)))


def rejected_events(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
