"""The map dimension: one display name per map id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension larger than this is joined by shuffle instead of being broadcast.
BROADCAST_MAX_MAPS = 100_000


@dataclass(frozen=True)
class MapCatalog:
    """The cleaned catalog together with the number of raw rows it was read from."""

    maps: DataFrame
    rows_read: int
    distinct_maps: int

    @property
    def broadcastable(self) -> bool:
        return self.distinct_maps <= BROADCAST_MAX_MAPS

    def hinted(self) -> DataFrame:
        """The catalog, with a broadcast hint only when its size is known to be small."""
        return F.broadcast(self.maps) if self.broadcastable else self.maps


def clean_map_catalog(raw: DataFrame) -> DataFrame:
    """Drop rows without an id; a repeated id keeps its smallest name in binary order."""
    return (raw.where(F.col("map_id").isNotNull())
            .groupBy("map_id").agg(F.min("map_name").alias("map_name")))


def load_map_catalog(raw: DataFrame) -> MapCatalog:
    """Clean the catalog and count what was read.

    The two counts are the size check behind every broadcast of the catalog.
    """
    maps = clean_map_catalog(raw)
    counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("map_id").alias("maps")).first()
    return MapCatalog(maps=maps, rows_read=int(counts["rows"]), distinct_maps=int(counts["maps"]))
