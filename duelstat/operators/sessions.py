"""Play sessions built from valid pings.

Per player, pings are ordered by (ts, id).  A ping opens a session when it is the
player's first or comes more than ``gap`` seconds after the previous ping; exactly
``gap`` seconds continues the session.  Neither the ping state nor a change of device
splits a session.

The ordered scan is chunked by hour (see ``duelstat.functions.scans``), so a player who
pings all day does not pin one task: only the per-chunk summary is ordered per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duelstat.functions.scans import DEFAULT_CHUNK_SECONDS, dense_positions, join_on_keys
from duelstat.operators.cleaning import SESSION_PING

SESSION_GAP_SECONDS = 120


def session_pings(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("event_type") == SESSION_PING).select("id", "ts", "user_id", "device_os")


def flag_session_starts(pings: DataFrame, gap: int = SESSION_GAP_SECONDS,
                        chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per ping with ``new_session`` (1 opens a session) and ``session_no``.

    Inside an hour chunk of a player, ``lag`` gives the previous ping.  The first ping of
    a chunk is compared with the last ping of the player's previous non-empty chunk,
    which a window over the small per-chunk table provides, along with the number of
    sessions opened in all earlier chunks.
    """
    chunk = F.floor(F.col("ts") / chunk_seconds)
    local = Window.partitionBy("user_id", "__chunk").orderBy("ts", "id")
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = pings.select("id", "ts", "user_id", "device_os", chunk.alias("__chunk"))
    data = data.select("*", F.lag("ts").over(local).alias("__lag"))
    data = data.select("*", F.when(F.col("__lag").isNotNull() & (F.col("ts") - F.col("__lag") > gap), 1)
                       .otherwise(0).alias("__local_flag"))
    data = data.select("*", F.sum("__local_flag").over(running).alias("__local_cum"))
    chunks = data.groupBy("user_id", "__chunk").agg(
        F.min("ts").alias("__first"), F.max("ts").alias("__last"),
        F.sum("__local_flag").alias("__opened"))
    by_chunk = Window.partitionBy("user_id").orderBy("__chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("__last").over(by_chunk)
    chunks = chunks.select(
        "*", F.when(prev_last.isNull() | (F.col("__first") - prev_last > gap), 1).otherwise(0)
        .alias("__first_flag"))
    chunks = chunks.select(
        "*", F.coalesce(F.sum(F.col("__first_flag") + F.col("__opened")).over(earlier), F.lit(0))
        .alias("__offset"))
    joined = join_on_keys(data, chunks.select("user_id", "__chunk", "__first_flag", "__offset"),
                          ["user_id", "__chunk"])
    new_session = F.when(F.col("__lag").isNull(), F.col("__first_flag")).otherwise(F.col("__local_flag"))
    return joined.select(
        "id", "user_id", "ts", "device_os",
        new_session.cast("int").alias("new_session"),
        (F.col("__offset") + F.col("__first_flag") + F.col("__local_cum")).cast("long").alias("session_no"))


def sessions_by_user(flagged: DataFrame) -> DataFrame:
    """One row per (user_id, session_no): first and last ping, duration, smallest OS."""
    return (flagged.groupBy("user_id", "session_no")
            .agg(F.min("device_os").alias("device_os"), F.min("ts").alias("session_start"),
                 F.max("ts").alias("session_end"))
            .withColumn("duration", F.col("session_end") - F.col("session_start"))
            .select("user_id", "session_no", "device_os", "session_start", "session_end", "duration"))


def player_sessions(pings: DataFrame, gap: int = SESSION_GAP_SECONDS,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The sessions that ``sessions_by_user`` makes of flagged pings, without flagging each ping.

    Pings are first joined into stretches inside an hour chunk of a player; only the stretches
    are then put in order per player and joined across chunks.
    """
    local = Window.partitionBy("user_id", "__chunk").orderBy("ts")
    data = pings.select("user_id", "ts", "device_os", F.floor(F.col("ts") / chunk_seconds).alias("__chunk"))
    data = data.select("*", F.coalesce(F.col("ts") - F.lag("ts").over(local) > gap, F.lit(False)).cast("int").alias("__opens"))
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (data.select("*", F.sum("__opens").over(running).alias("__stretch")).groupBy("user_id", "__chunk", "__stretch")
                 .agg(F.min("device_os").alias("device_os"), F.min("ts").alias("ts"), F.max("ts").alias("__last")))
    by_user = Window.partitionBy("user_id").orderBy("ts")
    opens = F.coalesce(F.col("ts") - F.lag("__last").over(by_user) > gap, F.lit(True)).cast("int")
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stretches.withColumn("__opens", opens).withColumn("session_no", F.sum("__opens").over(so_far))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("device_os").alias("device_os"), F.min("ts").alias("session_start"), F.max("__last").alias("session_end"))
            .withColumn("duration", F.col("session_end") - F.col("session_start")))


def number_sessions(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Add ``session_id``: the dense 1-based position of (user_id, session_start) overall."""
    numbered = dense_positions(spark, sessions, ["user_id", "session_start"], "session_id")
    return numbered.select("session_id", "user_id", "device_os", "session_start", "session_end", "duration")


def attribute_sessions(player_matches: DataFrame, sessions: DataFrame,
                       bucket_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Attach to each player's match the session of that player containing its finish.

    Both ends are inclusive and only the finish time counts.  A range join on the user
    alone would compare every match of a busy player with every one of their sessions;
    instead each session is listed under every hour bucket it touches and the match is
    looked up in the bucket of its finish, so the join is an equi-join on
    (user_id, bucket) with a short residual range check.
    """
    bucket = "__bucket"
    spans = sessions.select(
        F.col("user_id").alias("__s_user"), "session_id", F.col("device_os").alias("__s_os"),
        "session_start", "session_end",
        F.explode(F.sequence(F.floor(F.col("session_start") / bucket_seconds),
                             F.floor(F.col("session_end") / bucket_seconds))).alias("__s_bucket"))
    probes = player_matches.withColumn(bucket, F.floor(F.col("finish_ts") / bucket_seconds))
    cond = ((probes["user_id"] == spans["__s_user"]) & (probes[bucket] == spans["__s_bucket"])
            & (probes["finish_ts"] >= spans["session_start"])
            & (probes["finish_ts"] <= spans["session_end"]))
    return probes.join(spans, cond, "inner").select(
        "user_id", "opponent_id", "map_id", "start_ts", "finish_ts", "outcome", "session_id",
        F.col("__s_os").alias("device_os"))
