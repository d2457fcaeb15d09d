"""How many players are online at once.

A session counts one up at its first second and one down after its last. Added up in time order
over the whole game, these steps give the number of players online from each step to the next.
The steps are summed per second first, and the running sum is cut into hours (see
``duelstat.functions.scans``), so no task holds a whole day and a busy second is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.functions.dates import SECONDS_PER_DAY, utc_date
from duelstat.functions.scans import DEFAULT_CHUNK_SECONDS, running_sums


def _day_start(ts: str) -> Column:
    return F.floor(F.col(ts) / SECONDS_PER_DAY) * SECONDS_PER_DAY


def peak_concurrent_players(sessions: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """(date, peak_players, peak_ts, avg_players) for every UTC date on which anyone was online.

    A player is online in every second from the first to the last of a session. ``peak_ts`` is the
    first second of the date with ``peak_players`` online, which can be midnight for sessions that
    began the day before. Sessions at times that no date can hold count on none.
    """
    days = F.sequence(_day_start("session_start"), _day_start("session_end"), F.lit(SECONDS_PER_DAY))
    per_day = sessions.select("session_start", "session_end", F.explode(days).alias("day"))
    online = (F.least("session_end", F.col("day") + SECONDS_PER_DAY - 1) - F.greatest("session_start", "day") + 1)
    average = (per_day.groupBy(utc_date("day").alias("date")).agg(F.sum(online).alias("seconds"))
               .select("date", (F.col("seconds") / SECONDS_PER_DAY).alias("avg_players")))

    # A step of zero at midnight makes those who are still online count from the date's first second.
    step = lambda ts, change: F.struct(ts.cast("long").alias("ts"), F.lit(change).alias("change"))
    midnights = F.transform(F.slice(days, F.lit(2), F.size(days)), lambda day: step(day, 0))
    steps = sessions.select(F.inline(F.concat(
        F.array(step(F.col("session_start"), 1), step(F.col("session_end") + 1, -1)), midnights)))
    steps = steps.groupBy("ts").agg(F.sum("change").alias("change"))
    levels = running_sums(steps, [], "ts", ["ts"], {"online": F.col("change")}, chunk_seconds)
    peak = (levels.where("online > 0").groupBy(utc_date("ts").alias("date"))
            .agg(F.max(F.struct("online", -F.col("ts"))).alias("top"))
            .select("date", F.col("top.online").alias("peak_players"), (-F.col("top")["col2"]).alias("peak_ts")))
    return peak.join(average, "date").select("date", "peak_players", "peak_ts", "avg_players")
