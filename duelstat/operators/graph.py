"""Connected communities of players who met, by label propagation on DataFrames.

Every player starts with its own id as label.  Each round, a player takes the smallest
label among itself and its opponents, then jumps to the label of its label (pointer
jumping), which shortens long chains quickly.  Rounds repeat until no label changes;
each round's labels are written to the shared folder and read back, so lineage stays
one round long and a lost executor only repeats the current round.

The joins are on player ids and labels, where one busy player (or one giant
component's label) is a hot key; adaptive execution splits such skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.runtime import stage_table

def undirected_edges(matches: DataFrame) -> DataFrame:
    return (matches.select(F.least("player_a", "player_b").alias("src"),
                           F.greatest("player_a", "player_b").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of the node's component, for edges (src, dst).

    Labels only ever fall, so the rounds end by themselves.
    """
    edges = stage_table(edges, "cc-edges")
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    labels = stage_table(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
                         .select("node", F.least("node", "label").alias("label")), "cc-labels")
    changed = True
    while changed:
        heard = (both.join(labels.withColumnRenamed("node", "src"), "src")
                 .select(F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")))
        spread = (labels.select("node", "label", F.col("label").alias("old")).unionByName(heard)
                  .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("higher"))
        jumped = (spread.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("higher", "label")).alias("label"), "old"))
        fresh = stage_table(jumped, "cc-labels")
        changed = bool(fresh.where(F.col("label") != F.col("old")).limit(1).count())
        labels = fresh.drop("old")
    return labels


def opponent_components(matches: DataFrame) -> DataFrame:
    """Per player: component id (smallest member), component size and matches played."""
    labels = connected_components(undirected_edges(matches))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    played = (matches.select(F.explode(F.array("player_a", "player_b")).alias("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("matches")))
    return (labels.join(sizes, "label").select(F.col("node").alias("user_id"),
                                              F.col("label").alias("component_id"), "component_size")
            .join(played, "user_id", "left")
            .select("user_id", "component_id", "component_size",
                    F.coalesce("matches", F.lit(0)).alias("matches")))
