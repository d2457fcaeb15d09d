"""Keep the derived game tables current while raw events stream in.

One Structured Streaming query reads landed event files; ``foreachBatch`` hands each
micro-batch to ``GameStreamPipeline.apply``, which updates these tables:

    deduped ─▶ clean_events ─▶ users, sessions ─▶ playtime
                            └▶ matches ─▶ player_matches, daily_map_counts
    users + sessions + player_matches ─▶ user_stats
    player_matches ─▶ player_map_days + daily_map_counts + users ─▶ map_stats

Late data is the normal case here: a copy of an id can arrive days after another, a
mirror report can rescue one dropped earlier, a ping can bridge two sessions, and a
start can shift the first-in, first-out pairing of a whole player pair.  Nothing
expires, so instead of windowed state each batch finds the keys it touches and
re-runs the batch operators for those keys only, against the full stored tables:

* deduped: ids in the batch; the kept copy is the smallest of the stored one and the
  new ones.  Its stored form keeps the parsed payload, so later steps need no re-parse.
* clean_events: ids in the batch, plus every row of the mirror groups (type, player
  pair, second) their copies left or joined, because a report's fate depends on its mirror.
* sessions and playtime: players whose clean pings changed.
* matches: player pairs whose clean starts or finishes changed (map repair and the
  pairing never look outside a pair).
* daily_map_counts: (map, day) of every match that appeared, vanished or changed.
* user_stats: players with a changed registration, session or match.
* map_stats: the (map, day) cells whose figures, leader or leader's name changed. Leaders are found
  anew from ``player_map_days``, one short row per player, map and playing day: storing the standing
  of every player for every block of days would move far more data than it saves.

Few stored events have the id or the mirror group of a new one. The keys of those few are sent to every
task (up to ``BROADCAST_MAX_KEYS``), so the stored events stay where they are however large the log is.

The two tables as large as the log, deduped and clean_events, only grow: a batch adds its own rows and
lists the few ids whose stored rows they replace.

Every other table is split into buckets by a hash of its key.  Only the buckets holding touched
keys are read and rewritten, as "stored rows outside the touched keys, plus the
recomputed rows for them" - an upsert and delete by key - and all new folders
are committed at once (see ``StreamState``), so a restart resumes exactly once.  Because the recomputation
uses the same operators as the batch jobs, the tables after the last batch equal the
batch results over the whole log.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.functions.scans import DEFAULT_CHUNK_SECONDS
from duelstat.operators import cleaning, maps, matches, profiles, sessions
from duelstat.sources import tables
from duelstat.sources.catalog import MapCatalog
from duelstat.streaming.state import DEFAULT_BUCKETS, REPLACED, StreamState, Versions, few

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "duration", "device_os")
MATCH_COLUMNS = ("player_a", "player_b", "map_id", "start_ts", "finish_ts", "outcome")
GROUP_KEY = ("event_type", "player_a", "player_b", "ts")
PAIR_KEY = ("player_a", "player_b")
USER_COLUMNS = ("id", "user_id", "username", "country", "device_os", "ts")
TABLE_KEYS = {
    "deduped": ("id",),
    "clean_events": ("id",),
    "users": ("user_id",),
    "sessions": ("user_id",),
    "playtime": ("user_id",),
    "matches": PAIR_KEY,
    "player_matches": ("user_id", "opponent_id"),
    "daily_map_counts": ("map_id", "date"),
    "user_stats": ("user_id",),
    "player_map_days": ("map_id", "user_id"),
    "map_stats": ("map_id", "date"),
}
#: Tables whose buckets follow a part of the key, by which they are read.
BUCKETED_BY = {"player_matches": ("user_id",)}
#: Tables as large as the event log: a micro-batch adds to them and never rewrites what is stored.
LOG_TABLES = ("deduped", "clean_events")
# A log table of this many folders is merged into one, so that reading it stays cheap.
MAX_LOG_FOLDERS = 32


def _on(keys: tuple[str, ...] | list[str], left: DataFrame, right: DataFrame):
    """Null-safe equality on ``keys``: NULL ids and maps form groups of their own."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def semi(df: DataFrame, keys: DataFrame, cols) -> DataFrame:
    k = keys.select(*cols)
    return df.join(k, _on(cols, df, k), "left_semi")


def anti(df: DataFrame, keys: DataFrame, cols) -> DataFrame:
    k = keys.select(*cols)
    return df.join(k, _on(cols, df, k), "left_anti")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows present on one side only (as multisets): what a batch removed or added."""
    return before.exceptAll(after).unionByName(after.exceptAll(before))


def with_pair(df: DataFrame) -> DataFrame:
    return (df.withColumn("player_a", F.least("user_id", "opponent_id"))
              .withColumn("player_b", F.greatest("user_id", "opponent_id")))


def match_reports(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_type").isin(cleaning.MATCH_START, cleaning.MATCH_FINISH)
                    & F.col("opponent_id").isNotNull())


def with_group(df: DataFrame) -> DataFrame:
    """The match reports of ``df`` with a hash of their mirror group (type, player pair, second).

    Groups that share a hash are handled together, which changes no result.
    """
    return with_pair(match_reports(df)).withColumn("group", F.xxhash64(*GROUP_KEY)).drop(*PAIR_KEY)


def rebuild_matches(clean: DataFrame, catalog: MapCatalog) -> DataFrame:
    """Reconstructed matches of the starts and finishes in ``clean``."""
    starts = matches.collapse_starts(matches.repair_starts(
        matches.reports_of(clean, cleaning.MATCH_START), catalog))
    finishes = matches.collapse_finishes(matches.repair_finishes(
        matches.reports_of(clean, cleaning.MATCH_FINISH), catalog))
    return matches.pair_ranked(matches.rank_reports(starts, finishes))


def player_sessions(clean: DataFrame, gap: int = sessions.SESSION_GAP_SECONDS,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return sessions.player_sessions(sessions.session_pings(clean), gap, chunk_seconds).select(*SESSION_COLUMNS)


def daily_counts(found: DataFrame) -> DataFrame:
    return maps.daily_map_activity(matches.date_matches(found)).select(
        "map_id", "date", "avg_playtime", "match_cnt")


def daily_counts_in(found: DataFrame, cells: DataFrame) -> DataFrame:
    """Daily counts recomputed for the (map, day) cells in ``cells`` only."""
    dated = semi(matches.date_matches(found), cells, ["map_id", "date"])
    return maps.daily_map_activity(dated).select("map_id", "date", "avg_playtime", "match_cnt")


def led_days(counts: DataFrame, days: DataFrame, users: DataFrame) -> DataFrame:
    """Daily counts with the leader of each map and day, over all ``player_map_days`` up to it."""
    leaders = maps.block_leaders(maps.leader_entries(days))
    return counts.join(maps.day_leaders(counts, leaders, users), ["map_id", "date"], "left")


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time; their jobs are mostly small and would leave executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


class MicroBatch:
    """The stored tables as one micro-batch reads and changes them; nothing counts before the commit."""

    def __init__(self, state: StreamState, batch_id: int, versions: Versions, empty: dict[str, DataFrame]):
        self.state, self.batch_id, self.empty = state, batch_id, empty
        self.versions = {name: dict(folders) for name, folders in versions.items()}

    def current(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        df = self.state.read(name, self.versions, buckets, self.empty[name].schema)
        return self.empty[name] if df is None else df

    def _touched(self, name: str, keys: DataFrame) -> list[int]:
        return self.state.touched_buckets(keys, BUCKETED_BY.get(name, TABLE_KEYS[name]))

    def stored_rows(self, name: str, keys: DataFrame, cols: tuple[str, ...] | None = None) -> DataFrame:
        """Stored rows of ``keys``, reading only the buckets that hold them."""
        touched = None if name in LOG_TABLES else self._touched(name, keys)
        return semi(self.current(name, touched), keys, list(cols or TABLE_KEYS[name]))

    def upsert(self, name: str, keys: DataFrame, recomputed: DataFrame) -> DataFrame:
        """Replace the rows of ``keys`` by ``recomputed``, rewriting only their buckets."""
        touched = self._touched(name, keys)
        kept = anti(self.current(name, touched), keys, list(TABLE_KEYS[name]))
        self.state.rewrite(name, kept.unionByName(recomputed), list(BUCKETED_BY.get(name, TABLE_KEYS[name])), touched,
                           self.batch_id, self.versions)
        return self.current(name)

    def append(self, name: str, added: DataFrame, replaced: DataFrame) -> None:
        """Add rows to a log table; the stored rows of the few ``replaced`` keys no longer count."""
        keys = replaced.select(*TABLE_KEYS[name])
        if len(self.versions.get(name, {})) < MAX_LOG_FOLDERS:
            self.state.replace(name, keys, self.batch_id, self.versions)
        else:
            added = anti(self.current(name), keys, TABLE_KEYS[name]).unionByName(added)
            for merged in (name, REPLACED.format(name)):
                self.versions.pop(merged, None)
        self.state.rewrite(name, added, [], [], self.batch_id, self.versions)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.state.stage(name, df, self.batch_id)


class GameStreamPipeline:
    """The ``foreachBatch`` function of the game event stream."""

    def __init__(self, spark: SparkSession, state_root: str, catalog: MapCatalog,
                 gap: int = sessions.SESSION_GAP_SECONDS, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.state = StreamState(spark, state_root, buckets)
        self.catalog = catalog
        self.gap = gap
        self.chunk_seconds = chunk_seconds

    @cached_property
    def _empty_tables(self) -> dict[str, DataFrame]:
        """Every table as computed from no events: the starting state, with its schema."""
        none = self.spark.createDataFrame([], tables.EVENT_SCHEMA)
        clean = cleaning.clean_events(none, self.catalog).select(*cleaning.CLEAN_COLUMNS)
        found = rebuild_matches(clean, self.catalog)
        played = matches.player_matches(found)
        sat = player_sessions(clean, self.gap, self.chunk_seconds)
        registered = clean.select(*USER_COLUMNS)
        days = maps.player_map_days(played)
        shapes = {
            "deduped": cleaning.extract_payload(cleaning.dedup_earliest(none)),
            "clean_events": clean,
            "users": registered,
            "sessions": sat,
            "playtime": profiles.total_playtime(sat).select("user_id", "total_playtime"),
            "matches": found,
            "player_matches": played,
            "daily_map_counts": daily_counts(found),
            "user_stats": profiles.user_stats_all(registered, sat, played, self.catalog),
            "player_map_days": days,
            "map_stats": led_days(daily_counts(found), days, registered),
        }
        return {name: self.spark.createDataFrame([], df.schema) for name, df in shapes.items()}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_id, versions = self.state.last_commit()
        if last_id is not None and batch_id <= last_id:
            return
        step = MicroBatch(self.state, batch_id, versions, self._empty_tables)
        clean_delta = self._clean(step, batch)
        clean = step.current("clean_events")

        users_with = lambda kind: step.stage(kind, clean_delta.where(F.col("event_type") == kind).select("user_id").distinct())
        registered, players = side_by_side(self.spark, lambda: users_with(cleaning.REGISTRATION),
                                           lambda: users_with(cleaning.SESSION_PING))

        _, _, (moved, sides) = side_by_side(
            self.spark,
            lambda: step.upsert("users", registered, semi(clean, registered, ["user_id"])
                                .where(F.col("event_type") == cleaning.REGISTRATION).select(*USER_COLUMNS)),
            lambda: self._sessions(step, clean, players), lambda: self._matches(step, clean, clean_delta))
        side_by_side(self.spark, lambda: self._profiles(step, registered, players, sides),
                     lambda: self._map_days(step, matches.player_matches(moved)))
        self.state.commit(batch_id, step.versions)

    def _sessions(self, step: MicroBatch, clean: DataFrame, players: DataFrame) -> None:
        """Sessions and playtime of ``players``, whose pings changed."""
        resessioned = step.stage("sessions_after", player_sessions(semi(clean, players, ["user_id"]),
                                                                   self.gap, self.chunk_seconds))
        step.upsert("sessions", players, resessioned)
        step.upsert("playtime", players, profiles.total_playtime(resessioned).select("user_id", "total_playtime"))

    def _matches(self, step: MicroBatch, clean: DataFrame, clean_delta: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Matches of the pairs whose reports changed, and what each side has of them.

        Returns the matches removed or added and their (user_id, opponent_id) sides.
        """
        pairs = step.stage("pairs", with_pair(match_reports(clean_delta)).select(*PAIR_KEY).distinct())
        pair_reports = semi(with_pair(match_reports(clean)), pairs, list(PAIR_KEY)).select(*clean.columns)
        rematched = step.stage("matches_after", rebuild_matches(pair_reports, self.catalog))
        moved = step.stage("matches_delta", changed_rows(step.stored_rows("matches", pairs), rematched))
        _, sides = side_by_side(self.spark, lambda: self._daily_counts(step, step.upsert("matches", pairs, rematched), moved),
                                lambda: self._sides(step, rematched, moved))
        return moved, sides

    def _daily_counts(self, step: MicroBatch, found: DataFrame, moved: DataFrame) -> None:
        """Daily counts of the maps and days that ``moved`` matches left or joined."""
        cells = step.stage("daily_cells", matches.date_matches(moved).where("date is not null").select("map_id", "date").distinct())
        step.upsert("daily_map_counts", cells, daily_counts_in(found, cells))

    def _sides(self, step: MicroBatch, rematched: DataFrame, moved: DataFrame) -> DataFrame:
        """Player matches of the pairs with ``moved`` matches; returns their (user_id, opponent_id) sides."""
        pairs = moved.select(*PAIR_KEY).distinct()
        sides = step.stage("sides", pairs.select(F.inline(F.array(*[
            F.struct(F.col(a).alias("user_id"), F.col(b).alias("opponent_id")) for a, b in (PAIR_KEY, PAIR_KEY[::-1])]))))
        step.upsert("player_matches", sides, matches.player_matches(semi(rematched, pairs, PAIR_KEY)))
        return sides

    def _clean(self, step: MicroBatch, batch: DataFrame) -> DataFrame:
        """Bring the deduplicated and clean events up to date; returns the clean rows removed or added.

        Most events of a batch have ids and mirror groups that no stored event has. Ids and group hashes
        alone tell which ones do; only those few stored events are fetched, and nothing else stored is shuffled.
        """
        # Deduplicate: the smallest copy per id among the stored one and the new ones.
        arrivals = step.stage("arrivals", cleaning.extract_payload(cleaning.dedup_earliest(
            cleaning.filter_envelope(batch.select(*tables.EVENT_COLUMNS)))))
        stored = step.current("deduped")
        known = few(step.stage("known_ids", semi(arrivals.select("id"), stored, ["id"])))
        held = step.stage("deduped_before", semi(stored, known, ["id"]))
        earlier = few(step.stage("deduped_after", cleaning.dedup_earliest(
            held.unionByName(semi(arrivals, known, ["id"]))).exceptAll(held)))
        arrived = earlier.unionByName(anti(arrivals, known, ["id"]))
        _, clean_delta = side_by_side(self.spark, lambda: step.append("deduped", arrived, earlier),
                                      lambda: self._reclean(step, stored, held, earlier, arrived))
        return clean_delta

    def _reclean(self, step: MicroBatch, stored: DataFrame, held: DataFrame, earlier: DataFrame, arrived: DataFrame) -> DataFrame:
        """Clean the ``arrived`` events and the full mirror groups they left or joined.

        ``earlier`` are those that replace a copy among the ``held`` ones of the ``stored`` events.
        """
        others = with_group(anti(stored, earlier, ["id"]))
        left = semi(held, earlier, ["id"])
        met = few(step.stage("met_groups", semi(with_group(left.unionByName(arrived)).select("group"), others, ["group"])))
        mirrors = step.stage("mirrors", semi(others, met, ["group"]).drop("group"))
        recleaned = step.stage("clean_after", cleaning.clean_from_extracted(arrived.unionByName(mirrors), self.catalog)
                               .select(*cleaning.CLEAN_COLUMNS))
        seen = few(step.stage("clean_ids", earlier.select("id").unionByName(mirrors.select("id"))))
        changed = few(step.stage("clean_delta", changed_rows(step.stored_rows("clean_events", seen), semi(recleaned, seen, ["id"]))))
        fresh = anti(recleaned, seen, ["id"])
        step.append("clean_events", fresh.unionByName(semi(recleaned, changed, ["id"])), changed)
        return changed.unionByName(fresh)

    def _profiles(self, step: MicroBatch, *moved: DataFrame) -> None:
        """Profiles of the players in ``moved``, from their own rows of the maintained tables."""
        players = step.stage("profile_players", reduce(DataFrame.union, [m.select("user_id") for m in moved]).distinct())
        own = [step.stored_rows(name, players, ("user_id",)) for name in ("users", "sessions", "player_matches")]
        step.upsert("user_stats", players, profiles.user_stats_all(*own, self.catalog))

    def _map_days(self, step: MicroBatch, moved: DataFrame) -> None:
        """Daily map statistics after the ``moved`` player matches, with the leader of every day."""
        cell = list(TABLE_KEYS["map_stats"])
        who = step.stage("map_players", moved.where("date is not null").select("map_id", "user_id").distinct())
        played = step.stored_rows("player_matches", who, ("map_id", "user_id"))
        days = step.upsert("player_map_days", who, maps.player_map_days(played))
        after = step.stage("map_stats_after", led_days(step.current("daily_map_counts"), days, step.current("users")))
        changed = step.stage("map_cells", changed_rows(step.current("map_stats"), after).select(*cell).distinct())
        step.upsert("map_stats", changed, semi(after, changed, cell))
