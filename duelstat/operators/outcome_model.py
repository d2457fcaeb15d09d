"""Predict a match's outcome from both players' history before it.

Features of a match, for each of its two players, count only that player's matches
that finished before this match started: matches played, wins, draws and losses, and
the smoothed win ratio, plus the differences between the two players.  Counts come
from running sums over each player's matches in finish order, computed with the chunked
scan so a very active player does not pin one task.

The label is player_a's result (loss, draw, win).  A multinomial logistic regression
(Spark MLlib) is trained on the earlier part of the timeline and scored on the later,
held-out part, so the reported accuracy is out of time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.functions.scans import running_sums
from duelstat.runtime import stage_table

HOLDOUT_FRACTION = 0.2
FEATURES = ("a_played", "a_ratio", "a_draw_ratio", "b_played", "b_ratio", "b_draw_ratio",
            "ratio_diff", "played_diff")


def prior_history(matches: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Per match and side: the player's matches, wins and draws finished before its start.

    Finished player-match rows and one probe per (match, side) are merged per player in
    time order, probes before finishes at the same second; running sums then give each
    probe the totals of strictly earlier finishes.  No range join is needed.
    """
    key = ["player_a", "player_b", "map_id", "start_ts"]
    finished = player_matches.select(
        "user_id", F.col("finish_ts").alias("__t"), F.lit(1).alias("__kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("player_a", "string"), ("player_b", "string"), ("map_id", "string"), ("start_ts", "long"))],
        F.lit(None).cast("string").alias("side"),
        F.lit(1).alias("__p"), (F.col("outcome") == 1.0).cast("int").alias("__w"),
        (F.col("outcome") == 0.5).cast("int").alias("__d"))
    probes = [matches.select(F.col(f"player_{side}").alias("user_id"), F.col("start_ts").alias("__t"),
                             F.lit(0).alias("__kind"), *key, F.lit(side).alias("side"),
                             F.lit(0).alias("__p"), F.lit(0).alias("__w"), F.lit(0).alias("__d"))
              for side in ("a", "b")]
    merged = finished.unionByName(probes[0]).unionByName(probes[1])
    order = [F.col("__t"), F.col("__kind"), F.col("side"), F.col("player_a"), F.col("player_b"),
             F.col("map_id")]
    summed = running_sums(merged, ["user_id"], "__t", order,
                          {"played": F.col("__p"), "won": F.col("__w"), "drawn": F.col("__d")})
    return summed.where(F.col("__kind") == 0).select(*key, "side", "played", "won", "drawn")


def match_features(matches: DataFrame, player_matches: DataFrame) -> DataFrame:
    """One row per match with a valid outcome, both players' prior history and the label."""
    key = ["player_a", "player_b", "map_id", "start_ts"]
    rated = matches.where(F.col("outcome").isin(0.0, 0.5, 1.0))
    history = prior_history(rated, player_matches)
    sides = {side: history.where(F.col("side") == side).select(
        *key, *[F.col(c).alias(f"{side}_{c}") for c in ("played", "won", "drawn")]) for side in ("a", "b")}
    feats = rated.join(sides["a"], key).join(sides["b"], key)
    for side in ("a", "b"):
        played = F.col(f"{side}_played").cast("double")
        feats = (feats.withColumn(f"{side}_ratio", (F.col(f"{side}_won") + 1.0) / (played + 2.0))
                 .withColumn(f"{side}_draw_ratio", (F.col(f"{side}_drawn") + 1.0) / (played + 3.0))
                 .withColumn(f"{side}_played", played))
    return (feats.withColumn("ratio_diff", F.col("a_ratio") - F.col("b_ratio"))
            .withColumn("played_diff", F.log1p("a_played") - F.log1p("b_played"))
            .withColumn("label", (F.col("outcome") * 2).cast("double")))


def match_outcome_model(matches: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Held-out predictions: one row per later match with its predicted result."""
    feats = stage_table(match_features(matches, player_matches), "outcome-features")
    cutoff = feats.approxQuantile("finish_ts", [1.0 - HOLDOUT_FRACTION], 0.001)[0]
    train = feats.where(F.col("finish_ts") <= cutoff)
    test = feats.where(F.col("finish_ts") > cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ]).fit(train)
    scored = model.transform(test)
    p = vector_to_array("probability")
    return scored.select("player_a", "player_b", "map_id", "start_ts", "finish_ts", "outcome",
                         (F.col("prediction") / 2.0).alias("predicted_outcome"),
                         p[0].alias("p_loss"), p[1].alias("p_draw"), p[2].alias("p_win"))
