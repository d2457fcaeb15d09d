"""Mix sources to target weights without repeating any source too often.

Each source gets a share of the word budget by its weight, but at most ``max_epochs`` times
its own words; what it cannot use goes to the others by weight, until none is above its cap.
A source then gives whole repetitions of all its documents and one seeded partial repetition:
documents in hash order until the target is met to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat.llm.text import row_columns, word_count
from duelstat.runtime import stage_table

#: Hash ranges a source is split into, so that running sums of a large source use many tasks.
HASH_RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0),
                   budget_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    Weights repeat over the sources in code-point order, NULL last. A source's cap per unit of
    weight says when the rising level reaches it, so sources in that order are capped until the
    level that the rest can share lies below the next cap. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    total = Window.partitionBy()
    capped = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("budget", F.sum("source_size").over(total) * F.lit(float(budget_share))))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = capped.withColumn("place", F.row_number().over(filling)).withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                               / F.sum("weight").over(rest))
    # The first source that the level leaves below its cap sets the level of all after it.
    free = F.col("cap") > F.col("level") * F.col("weight")
    level = F.min(F.when(free, F.struct("place", "level"))).over(total)
    return (levels.withColumn("shared", level["level"])
            .select("source", F.col("source_size").cast("long").alias("source_size"),
                    F.when(F.col("shared").isNull(), F.col("cap"))
                    .otherwise(F.least("cap", F.col("shared") * F.col("weight"))).alias("target")))


def plan_mixture(records: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """Add source_size, target and taken (words the mix takes) to ``records``.

    ``records`` has key, source and size, and may carry one more column, ``row``. A record
    without words takes none. Equal records each take their own part. Runs with one seed agree.
    """
    ranged = (records.withColumn("spot", F.xxhash64(F.lit(seed), "key"))
              .withColumn("range", F.shiftrightunsigned("spot", 54).cast("int")))
    sums = stage_table(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixture-sums")
    plan = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
              .select("p.source", "range", "before", "source_size", "target", whole.cast("long").alias("epochs"))
              .withColumn("extra", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")))
    running = (Window.partitionBy("r.source", "r.range").orderBy("spot", "key", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    joined = ranged.alias("r").join(ranges.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
                                    & (F.col("r.range") == F.col("t.range")))
    left = F.col("extra") - F.col("before") - F.coalesce(F.sum("size").over(running), F.lit(0))
    return joined.select(*[F.col(f"r.{name}") for name in records.columns], "source_size", "target", "epochs",
                         F.least("size", F.greatest(left, F.lit(0))).alias("part")).withColumn(
        "taken", F.col("epochs") * F.col("size") + F.col("part"))


def measured(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))


def mixture_report(documents: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; a NULL text has no words."""
    sized = stage_table(measured(documents), "mixture-sizes")
    return plan_mixture(sized, **options).select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus with the columns of ``documents``: one row per repetition.

    The document at which a source's target is met is cut there, after a word.
    """
    packed = documents.select(F.col("doc_id").alias("key"), "source",
                              word_count(F.col("text")).alias("size"), row_columns(documents).alias("row"))
    planned = plan_mixture(packed, **options)
    after_word = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
    first_words = F.array_join(F.slice(F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), after_word),
                                       F.lit(1), F.col("part").cast("int")), "")
    copies = F.array_repeat(F.col("row.text"), F.col("epochs").cast("int"))
    texts = (F.when(F.col("part") == 0, copies)
             .when(F.col("part") == F.col("size"), F.concat(copies, F.array("row.text")))
             .otherwise(F.concat(copies, F.array(first_words))))
    mixed = planned.select("row", F.explode(texts).alias("mixed"))
    replaced = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return mixed.select(*[replaced.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns])
