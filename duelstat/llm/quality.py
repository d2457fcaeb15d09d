"""A ledger of quality rules: every rule is evaluated once and leaves one failure bit.

Policies are bit masks over the stored ledger, so a new policy version, or the effect of
leaving out one rule, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.text import NOT_SPACE, words_of

_c = F.col

#: Name and failure condition of each rule; a rule's place is its bit, so new ones go last.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: _c("n_words") < 50,
    "repeated_windows": lambda: 100 * _c("n_repeat_words") > 50 * _c("n_words"),
    "symbols": lambda: 10 * _c("n_symbols") > _c("n_words"),
    "repeated_lines": lambda: 100 * _c("n_dup_lines") > 40 * _c("n_lines"),
    "capitals": lambda: 2 * _c("n_capitals") > _c("word_chars"),
    "word_runs": lambda: 5 * _c("n_word_runs") > _c("n_words"),
    "word_length": lambda: (_c("word_chars") < 2 * _c("n_words")) | (_c("word_chars") > 15 * _c("n_words")),
}

#: Policy versions: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask_of(policy: str) -> int:
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _covered(triples: Column) -> Column:
    """Words inside three-word windows that occur again, from window hashes sorted with their places."""
    n = F.size(triples)
    nothing = F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))
    beside = F.arrays_zip(triples.alias("own"), F.concat(nothing, F.slice(triples, F.lit(1), n - 1)).alias("last"),
                          F.concat(F.slice(triples, F.lit(2), n), nothing).alias("next"))
    again = F.filter(beside, lambda x: F.coalesce(x["own"]["hash"] == x["last"]["hash"], F.lit(False))
                     | F.coalesce(x["own"]["hash"] == x["next"]["hash"], F.lit(False)))
    places = F.sort_array(F.transform(again, lambda x: x["own"]["at"]))
    return F.aggregate(
        places, F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(at.alias("at"), (seen["n"] + F.least(F.lit(3), at - seen["at"])).alias("n")),
        lambda seen: seen["n"])


def measure(documents: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row of measurements per document; a NULL text has no words, lines or symbols.

    ``keep`` is carried through as ``row``. Windows are compared by 64-bit hashes.
    """
    row = (keep if keep is not None else F.lit(None)).alias("row")
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", row, text.alias("text"), words_of(F.col("text")).alias("words"),
                             F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    hashed = split.select(
        "doc_id", "row", _count(F.col("words")).alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        _count(F.col("lines")).alias("n_lines"),
        (_count(F.col("lines")) - _count(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.greatest(F.size("hashes") - 2, F.lit(0))
    pair = F.zip_with(F.slice("hashes", F.lit(1), n), F.slice("hashes", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    both = F.greatest(F.size("hashes") - 1, F.lit(0))
    runs = F.filter(F.zip_with(F.slice("hashes", F.lit(1), both), F.slice("hashes", F.lit(2), both),
                               lambda a, b: a == b), lambda same: same)
    windows = hashed.select(
        "*", _count(runs).alias("n_word_runs"),
        F.zip_with(pair, F.slice("hashes", F.lit(3), n), lambda a, b: F.xxhash64(a, b)).alias("windows"))
    placed = windows.drop("hashes").withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))))
    return placed.withColumn("n_repeat_words", F.coalesce(
        F.when(F.col("sorted").isNotNull(), _covered(F.col("sorted"))), F.lit(0).cast("long"))).drop("windows", "sorted")


def rule_ledger(documents: DataFrame, keep: Column | None = None) -> DataFrame:
    """Measurements and ``failed_rules``, a mask with one bit per failed rule."""
    bits = sum((F.when(failed(), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())), F.lit(0))
    return measure(documents, keep).withColumn("failed_rules", bits.cast("long"))


def passes(policy: str) -> Column:
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy))) == 0


def quality_report(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with each document's verdict under ``policy``, which never keeps what the base rules reject."""
    return (rule_ledger(documents).drop("row")
            .withColumn("base_failed", ~passes("base"))
            .withColumn("kept", passes("base") & passes(policy)))


def keep_good(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``documents`` that pass, unchanged."""
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns])
    verdict = passes("base") & passes(policy)
    # A filter would be pushed below the measurements and evaluate them anew for every rule.
    good = rule_ledger(documents, row).select(F.explode(F.when(verdict, F.array("row"))).alias("row"))
    return good.select(*[F.col(f"row.`{name}`").alias(name) for name in documents.columns])


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first counted by failure mask, so at most two to the number of rules rows remain.
    """
    masks = (ledger.select(F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy))).alias("mask"))
             .groupBy("mask").agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    return (masks.select("mask", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
