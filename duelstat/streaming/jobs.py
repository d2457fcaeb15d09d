"""Streaming jobs: start, run to the end of what has landed, read the maintained tables.

Both jobs read landed files with an explicit schema and keep their progress in a
checkpoint under the given state folder, so calling them again after new files land
(or after a crash) continues where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelstat.sources import lines as line_source
from duelstat.sources import tables
from duelstat.sources.catalog import load_map_catalog
from duelstat.streaming.game_stream import GameStreamPipeline
from duelstat.streaming.state import DEFAULT_BUCKETS, StreamState


def run_game_stream(spark: SparkSession, events_dir: str, raw_catalog: DataFrame, state_root: str,
                    files_per_trigger: int = 1, buckets: int = DEFAULT_BUCKETS) -> StreamState:
    """Process every event file landed in ``events_dir`` not yet processed, then stop.

    ``state_root`` must be a folder every executor and the driver can reach (under
    ``spark.checkpoint.dir`` on a cluster); it holds the stream checkpoint and the
    maintained tables.  ``buckets`` splits each maintained table by key hash; a
    micro-batch rewrites only the buckets it touches, so size it like shuffle partitions
    (more for larger tables), and keep it fixed for the life of ``state_root``.
    """
    pipeline = GameStreamPipeline(spark, state_root, load_map_catalog(raw_catalog), buckets=buckets)
    events = (spark.readStream.schema(tables.EVENT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(events_dir))
    query = (events.writeStream.foreachBatch(pipeline.apply)
             .option("checkpointLocation", f"{state_root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return pipeline.state


def maintained_table(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The newest committed version of one table kept by ``run_game_stream``."""
    df = StreamState(spark, state_root).read(name)
    if df is None:
        raise FileNotFoundError(f"no committed version of {name!r} under {state_root}")
    return df


def run_line_ingest(spark: SparkSession, lines_dir: str, state_root: str,
                    files_per_trigger: int = 1) -> tuple[str, str]:
    """Parse newly landed line files into envelope rows and a quarantine, then stop.

    Two file sinks, each with its own checkpoint: Spark's sink log makes every output
    file visible exactly once, so a restart neither loses nor repeats rows.  Returns the
    folders of the parsed rows and of the quarantine.
    """
    root = state_root.rstrip("/")
    landed = (spark.readStream.schema(tables.EVENT_LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(lines_dir))
    parsed, quarantine = line_source.parse_event_lines(landed)
    outputs = {"parsed": parsed, "quarantine": quarantine}
    queries = [
        df.writeStream.format("parquet")
        .option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/_checkpoint_{name}")
        .trigger(availableNow=True).start()
        for name, df in outputs.items()
    ]
    for query in queries:
        query.awaitTermination()
    return f"{root}/parsed", f"{root}/quarantine"
