"""The game model: every derived table, built lazily from the raw log and the catalog.

``GameModel`` wires the operators in their dependency order:

    raw events ─▶ clean_events ─▶ users
                               ├▶ pings ─▶ sessions
                               └▶ starts, finishes ─▶ matches ─▶ player_matches
    player_matches + sessions ─▶ player_match_sessions
    users + sessions + player_matches (+ catalog) ─▶ user_stats_all, user_stats_os, map_stats

Each property is a DataFrame, built on first use.  With a ``TableStore`` the shared
tables (the nine of a full refresh) are written when first built and read back, so
later steps start from stored files: the lineage stays short and a lost executor costs
one stage, not the whole model.  Without a store, the tables that several later steps
read (clean events, sessions, matches, match sessions) are written to the shared
folder as Parquet and read back instead, unless ``materialize=False`` asks for one
lazy plan end to end.  With ``published``, shared tables are read from that store and not
built at all.  ``keep_payload=False`` leaves the payload text out of the clean events.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.functions.scans import DEFAULT_CHUNK_SECONDS
from duelstat.operators import cleaning, maps, matches, profiles, sessions
from duelstat.runtime import stage_table
from duelstat.sources import tables
from duelstat.sources.catalog import MapCatalog, load_map_catalog
from duelstat.sources.store import TableStore

SHARED_TABLES = ("clean_events", "users", "sessions", "matches", "player_matches",
                 "player_match_sessions", "user_stats_all", "user_stats_os", "map_stats")


def shared_table(build: Callable[["GameModel"], DataFrame]) -> cached_property:
    """A table of the model that is read from the published ones, where there are any."""
    def table(model: "GameModel") -> DataFrame:
        return build(model) if model.published is None else model.published.read(build.__name__)

    return cached_property(table)


class GameModel:
    """Derived tables of one event log and map catalog."""

    def __init__(self, spark: SparkSession, events: DataFrame, raw_maps: DataFrame, *,
                 store: TableStore | None = None, published: TableStore | None = None, keep_payload: bool = True, gap: int = sessions.SESSION_GAP_SECONDS,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS, materialize: bool = True):
        self.spark = spark
        self.events = events
        self.raw_maps = raw_maps
        self.store = store
        self.published = published
        self.keep_payload = keep_payload
        self.gap = gap
        self.chunk_seconds = chunk_seconds
        self.materialize = materialize

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> "GameModel":
        return cls(spark, tables.read_game_events(spark, data_dir),
                   tables.read_map_catalog(spark, data_dir), **kwargs)

    def _shared(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (),
                reused: bool = False) -> DataFrame:
        """A shared table: stored when there is a store, else staged as Parquet if ``reused``."""
        if self.store is not None:
            return self.store.write(df, name, partition_by=partition_by, columns=df.columns)
        if reused and self.materialize:
            return stage_table(df, name, partition_by)
        return df

    # -- dimension --------------------------------------------------------------------
    @cached_property
    def catalog(self) -> MapCatalog:
        return load_map_catalog(self.raw_maps)

    # -- cleaning ---------------------------------------------------------------------
    @cached_property
    def envelope(self) -> DataFrame:
        return cleaning.filter_envelope(self.events.select(*tables.EVENT_COLUMNS))

    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.dedup_earliest(self.envelope)

    @cached_property
    def extracted(self) -> DataFrame:
        return cleaning.extract_payload(self.deduped)

    @cached_property
    def parsed(self) -> DataFrame:
        """The extracted events, stored, so that filters on payload fields never repeat the parsing."""
        parsed = self.extracted if self.keep_payload else self.extracted.drop("event_data")
        return stage_table(parsed, "parsed_events") if self.materialize else parsed

    @cached_property
    def valid_match_reports(self) -> DataFrame:
        return cleaning.valid_match_reports(self.parsed)

    @cached_property
    def annotated(self) -> DataFrame:
        return cleaning.annotate_events(self.events, self.catalog)

    @shared_table
    def clean_events(self) -> DataFrame:
        clean = cleaning.clean_from_extracted(self.parsed, self.catalog)
        return self._shared("clean_events", clean, partition_by=("event_type",), reused=True)

    # -- users and sessions -----------------------------------------------------------
    @shared_table
    def users(self) -> DataFrame:
        users = self.clean_events.where(F.col("event_type") == cleaning.REGISTRATION).select(
            "id", "user_id", "username", "country", "device_os", "ts")
        return self._shared("users", users)

    @cached_property
    def registrations(self) -> DataFrame:
        return profiles.registrations(self.users)

    @cached_property
    def pings(self) -> DataFrame:
        return sessions.session_pings(self.clean_events)

    @cached_property
    def flagged_pings(self) -> DataFrame:
        return sessions.flag_session_starts(self.pings, self.gap, self.chunk_seconds)

    @cached_property
    def sessions_by_user(self) -> DataFrame:
        by_user = sessions.player_sessions(self.pings, self.gap, self.chunk_seconds)
        return stage_table(by_user, "sessions_by_user") if self.materialize and self.store is None else by_user

    @shared_table
    def sessions(self) -> DataFrame:
        numbered = sessions.number_sessions(self.spark, self.sessions_by_user)
        return self._shared("sessions", numbered)

    # -- matches ----------------------------------------------------------------------
    @cached_property
    def repaired_starts(self) -> DataFrame:
        return matches.repair_starts(matches.reports_of(self.clean_events, cleaning.MATCH_START),
                                     self.catalog)

    @cached_property
    def repaired_finishes(self) -> DataFrame:
        return matches.repair_finishes(matches.reports_of(self.clean_events, cleaning.MATCH_FINISH),
                                       self.catalog)

    @cached_property
    def collapsed_starts(self) -> DataFrame:
        return matches.collapse_starts(self.repaired_starts)

    @cached_property
    def collapsed_finishes(self) -> DataFrame:
        return matches.collapse_finishes(self.repaired_finishes)

    @cached_property
    def ranked_reports(self) -> DataFrame:
        return matches.rank_reports(self.collapsed_starts, self.collapsed_finishes)

    @cached_property
    def sequenced_starts(self) -> DataFrame:
        return matches.sequence_starts(self.ranked_reports)

    @cached_property
    def admitted_finishes(self) -> DataFrame:
        return matches.admit_finishes(self.ranked_reports)

    @shared_table
    def matches(self) -> DataFrame:
        return self._shared("matches", matches.pair_ranked(self.ranked_reports), reused=True)

    @cached_property
    def matches_dated(self) -> DataFrame:
        return matches.date_matches(self.matches)

    @shared_table
    def player_matches(self) -> DataFrame:
        return self._shared("player_matches", matches.player_matches(self.matches))

    @shared_table
    def player_match_sessions(self) -> DataFrame:
        attributed = sessions.attribute_sessions(self.player_matches, self.sessions, self.chunk_seconds)
        return self._shared("player_match_sessions", attributed)

    @property
    def sessions_are_numbered(self) -> bool:
        return self.store is not None or self.published is not None or "sessions" in self.__dict__

    @cached_property
    def match_os(self) -> DataFrame:
        """Player matches with the OS of the session they finished in.

        Statistics need only the OS, so without a store this skips the global session
        numbering and attributes against per-player sessions directly.
        """
        if self.sessions_are_numbered:
            return self.player_match_sessions
        by_user = self.sessions_by_user.withColumnRenamed("session_no", "session_id")
        attributed = sessions.attribute_sessions(self.player_matches, by_user, self.chunk_seconds)
        return stage_table(attributed, "match_os") if self.materialize else attributed

    @cached_property
    def session_table(self) -> DataFrame:
        """Sessions for statistics: numbered if already built, else per-player sessions."""
        if self.sessions_are_numbered:
            return self.sessions
        return self.sessions_by_user

    # -- statistics -------------------------------------------------------------------
    @shared_table
    def user_stats_all(self) -> DataFrame:
        stats = profiles.user_stats_all(self.users, self.session_table, self.player_matches,
                                        self.catalog)
        return self._shared("user_stats_all", stats)

    @shared_table
    def user_stats_os(self) -> DataFrame:
        stats = profiles.user_stats_os(self.users, self.session_table, self.match_os, self.catalog)
        return self._shared("user_stats_os", stats)

    @cached_property
    def daily_map_activity(self) -> DataFrame:
        return maps.daily_map_activity(self.matches_dated)

    @shared_table
    def map_stats(self) -> DataFrame:
        stats = maps.map_stats(self.matches_dated, self.player_matches, self.users)
        return self._shared("map_stats", stats)

    def build_all(self) -> dict[str, DataFrame]:
        """Every shared table, in dependency order."""
        return {name: getattr(self, name) for name in SHARED_TABLES}

    def publish_views(self) -> None:
        """Expose the three statistics to SQL as temporary views."""
        self.user_stats_all.createOrReplaceTempView("user_stats_all")
        self.user_stats_os.createOrReplaceTempView("user_stats_os")
        self.map_stats.createOrReplaceTempView("map_stats")
