"""Account for every line of a delivery: accepted into the clean table, or why not, per landed file.

The delivery is judged as part of the merged log, because a copy or a mirror report in the log
or in another file can decide about a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.functions.payload import is_whole_object
from duelstat.functions.scans import join_on_keys
from duelstat.operators import cleaning
from duelstat.sources.catalog import MapCatalog
from duelstat.sources.lines import is_blank, parse_event_lines
from duelstat.sources.tables import EVENT_COLUMNS

REASONS = (cleaning.REASON_ENVELOPE, cleaning.REASON_DUPLICATE, cleaning.REASON_PAYLOAD, cleaning.REASON_UNREPAIRABLE)
TAG = ("__late", "__file", "__row")  # rows of the log come before delivered ones
EVENT = ("id", "ts", "event_type", "user_id")


def with_shared_spelling(events: DataFrame) -> DataFrame:
    """Add ``__text``: the smallest spelling of the payload among copies of the event.

    The log and a delivery may write one payload with other spaces, escapes or key order. Only
    events that occur in several spellings are joined back.
    """
    meaning = F.coalesce(F.to_json(F.try_parse_json("event_data")), "event_data")
    told = events.withColumn("__meaning", F.xxhash64(meaning))
    spelled = (told.groupBy(*EVENT, "__meaning").agg(F.min("event_data").alias("__least"), F.max("event_data").alias("__most"))
               .where("__least <> __most").drop("__most"))
    return (join_on_keys(told, spelled, [*EVENT, "__meaning"], "left")
            .withColumn("__text", F.coalesce("__least", "event_data")).drop("__meaning", "__least"))


def delivery_report(log: DataFrame, lines: DataFrame, catalog: MapCatalog) -> DataFrame:
    """Per file_name: its lines, and how many were blank, malformed, rejected for each reason, or accepted.

    Of equal copies of an event the log's own counts, then the first by file and line. Every line
    counts in one column, so these add up to ``lines``.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    blank, whole = is_blank(F.col("line")), F.coalesce(is_whole_object(F.col("line")), F.lit(False))
    seen = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), count(blank).alias("blank"),
                                          count(~blank & ~whole).alias("malformed"))
    delivered = parse_event_lines(lines)[0].select(
        *EVENT_COLUMNS, F.lit(1).alias("__late"), F.col("file_name").alias("__file"), F.col("line_no").alias("__row"))
    merged = cleaning.with_row_tag(log).withColumn("__late", F.lit(0)).unionByName(delivered)
    judged = cleaning.annotate_tagged(with_shared_spelling(merged), catalog, TAG, (*EVENT[1:], "__text"))
    fates = (judged.where("__late = 1").groupBy(F.col("__file").alias("file_name"))
             .agg(*[count(F.col("reason") == reason).alias(reason) for reason in REASONS],
                  count(F.col("reason").isNull()).alias("accepted")))
    return seen.join(fates, "file_name", "left").na.fill(0, [*REASONS, "accepted"])
