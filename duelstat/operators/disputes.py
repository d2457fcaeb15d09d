"""Match results that the opponent's own report contradicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.operators.cleaning import MATCH_FINISH, OUTCOMES, with_pair

SIDES = ("a", "b")


def disputed_results(clean: DataFrame) -> DataFrame:
    """Per player: results that could be checked, those disputed, disputed wins and the disputed share.

    A finish can be checked if it and at least one mirror (the opponent's finish of the same second,
    on whatever map) have a valid outcome. It is disputed if no mirror says the opposite of it. Reports
    of one pair and second are first counted by side and outcome, and these few counts decide about
    all of them: no report is joined with its mirrors, and each counts once however many it has.
    """
    finishes = with_pair(clean.where((F.col("event_type") == MATCH_FINISH) & F.col("outcome").isin(*OUTCOMES))
                         .select("user_id", "opponent_id", "ts", "outcome"))
    said = {(side, outcome): f"{side}_{i}" for side in SIDES for i, outcome in enumerate(OUTCOMES)}
    counts = finishes.groupBy("player_a", "player_b", "ts").agg(*[
        F.count(F.when((F.col("__reporter_is_a") == F.lit(side == "a")) & (F.col("outcome") == outcome), 1)).alias(name)
        for (side, outcome), name in said.items()])

    def results(side: str):
        other = SIDES[1 - SIDES.index(side)]
        answered = sum(F.col(said[other, outcome]) for outcome in OUTCOMES) > 0
        denied = {o: F.when(answered & (F.col(said[other, 1.0 - o]) == 0), F.col(said[side, o])).otherwise(0) for o in OUTCOMES}
        checked = F.when(answered, sum(F.col(said[side, outcome]) for outcome in OUTCOMES)).otherwise(0)
        return F.struct(F.col(f"player_{side}").alias("user_id"), checked.alias("checked"),
                        sum(denied.values()).alias("disputed"), denied[1.0].alias("wins"))

    per_player = (counts.select(F.inline(F.array(*map(results, SIDES)))).where("checked > 0").groupBy("user_id")
                  .agg(F.sum("checked").alias("checked_results"), F.sum("disputed").alias("disputed_results"),
                       F.sum("wins").alias("disputed_wins")))
    return per_player.withColumn("disputed_share", F.col("disputed_results") / F.col("checked_results"))
