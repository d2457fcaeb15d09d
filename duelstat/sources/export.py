"""JSON-lines export of reports: one object per row, nulls kept, report order kept."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.functions.scans import number_in_order

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def report_records(name: str, report: DataFrame) -> DataFrame:
    """(report, row_no, record) rows of a sorted report; record holds exactly its columns."""
    numbered = number_in_order(report, "row_no")
    record = F.to_json(F.struct(*[F.col(c) for c in report.columns]), JSON_OPTIONS)
    return numbered.select(F.lit(name).alias("report"), "row_no", record.alias("record"))


def export_reports(spark: SparkSession, reports: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each report to ``root/<run>/<report>/`` as JSON lines in report order.

    Files are written from the numbered rows sorted by row number, so reading the part
    files in name order, line by line, reproduces the report.  Returns all records.
    """
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = None
    for name, report in reports.items():
        records = report_records(name, report)
        ordered = records.orderBy("row_no")
        ordered.select(F.col("record").alias("value")).write.text(f"{root}/{run}/{name}")
        stored = spark.read.text(f"{root}/{run}/{name}")
        if stored.count() != records.count():
            raise RuntimeError(f"export of {name} is incomplete")
        out = records if out is None else out.unionByName(records)
    return out
