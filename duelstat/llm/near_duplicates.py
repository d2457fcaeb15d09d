"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's shingles are hashed once, and its smallest hashes are its sketch. Documents with
equal shingle sets form a class, of which one member goes on. Inverted lists of the sketch
values then bring together what may be similar: short lists give candidate pairs, which the
sketch of each pair's union filters and the full sets verify. Documents whose sketches lie
mostly in long lists belong to large families of copies. Each is verified against its family's
most typical member; the rest of the family is compared exactly in blocks, of which only a
spanning set of links leaves the task. Nothing is capped: a long list changes the way, not
the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.hashing import shingle_hashes
from duelstat.llm.text import row_columns
from duelstat.operators.graph import connected_components
from duelstat.runtime import stage_table

SKETCH = 32
#: Lists up to this length give pairs; longer ones mark families.
SHORT_LIST = 40
#: Shingles that one block of a family may hold, which bounds the memory of a comparison.
BLOCK_SHINGLES = 100_000
SIMILAR = 80  # per cent


def numbered(documents: DataFrame) -> DataFrame:
    """(row_id, row): each row of ``documents`` whole, with a number of its own, written once so that it never changes."""
    return stage_table(documents.select(F.monotonically_increasing_id().alias("row_id"), row_columns(documents).alias("row")),
                       "near-rows")


def shingled(rows: DataFrame, words: int, sets: bool) -> DataFrame:
    """(row_id, unnamed, doc_id, n_shingles, print1, print2, sketch), and the whole ``shingles`` if asked for.

    ``unnamed`` marks rows without a doc_id, which have 0 there.

    The two prints, a sum and a mixed sum over the set, tell different sets apart.
    """
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_hashes(text, words) for text in batch["text"]]
            out = pd.DataFrame({
                "row_id": batch["row_id"], "unnamed": batch["unnamed"], "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in found],
                "print1": [int(s.sum(dtype=np.int64)) for s in found],
                "print2": [int(((s ^ (s >> 29)) * np.int64(0x5851F42D4C957F2D)).sum(dtype=np.int64)) for s in found],
                "sketch": [s[:SKETCH] for s in found]})
            if sets:
                out["shingles"] = found
            yield out

    schema = "row_id long, unnamed boolean, doc_id long, n_shingles long, print1 long, print2 long, sketch array<long>"
    doc_id = F.col("row.doc_id").cast("long")
    return (rows.select("row_id", doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
                        F.coalesce("row.text", F.lit("")).alias("text"))
            .mapInPandas(sketched, schema + (", shingles array<long>" if sets else "")))


def similar(a: str, b: str) -> Column:
    """Whether two full sets reach the threshold."""
    shared = F.size(F.array_intersect(a, b))
    return F.lit(100) * shared >= F.lit(SIMILAR) * (F.size(a) + F.size(b) - shared)


def sizes_allow(a: str, b: str) -> Column:
    return F.lit(100) * F.least(a, b) >= F.lit(SIMILAR) * F.greatest(a, b)


def sketch_allows(a: str, b: str) -> Column:
    """The smallest values of both sketches are a sample of the union: at least half must be shared.

    At the threshold that share falls short by more than four standard deviations of the sample.
    """
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return 2 * F.size(F.array_intersect(F.array_intersect(union, a), b)) >= F.size(union)


def short_list_pairs(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b) with a < b that share a value of a short list and pass the size and sketch filters."""
    left = entries.select("value", F.col("row_id").alias("a"), F.col("n_shingles").alias("na"))
    right = entries.select("value", F.col("row_id").alias("b"), F.col("n_shingles").alias("nb"))
    pairs = left.join(right, "value").where((F.col("a") < F.col("b")) & sizes_allow("na", "nb")).select("a", "b").distinct()
    side = lambda name: sketches.select(F.col("row_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(sketch_allows("sketch_a", "sketch_b")).select("a", "b")


def spanning_links(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """Links that connect whatever is similar between two blocks of one family, without cycles."""
    none = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    if first.empty or second.empty:
        return none
    values, at = np.unique(np.concatenate([*first["shingles"], *second["shingles"]]), return_inverse=True)
    often = np.bincount(at, minlength=len(values)) > 1  # a value of one document cannot be shared
    column = np.cumsum(often) - 1
    sizes = [np.array([len(s) for s in side["shingles"]]) for side in (first, second)]
    rows = np.repeat(np.arange(len(first) + len(second)), np.concatenate(sizes))
    shown = np.zeros((len(first) + len(second), int(often.sum())), dtype=np.float32)
    shown[rows[often[at]], column[at[often[at]]]] = 1
    shared = np.rint(shown[:len(first)] @ shown[len(first):].T).astype(np.int64)
    linked = 100 * shared >= SIMILAR * (sizes[0][:, None] + sizes[1][None, :] - shared)
    ids = [first["row_id"].to_numpy(), second["row_id"].to_numpy()]
    linked &= ids[0][:, None] != ids[1][None, :]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    links = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = int(ids[0][i]), int(ids[1][j])
        if root(a) != root(b):
            parent[root(a)] = root(b)
            links.append((min(a, b), max(a, b)))
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64") if links else none


def family_links(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside families: documents half of whose sketch, or more, lies in long lists.

    ``entries`` are those of long lists. Similar documents share more of their sketches than
    half, so two of one family always meet in a list and get the same family label.
    """
    many = (entries.groupBy("row_id").agg(F.count(F.lit(1)).alias("n_long"), F.min("value").alias("first"),
                                          F.max("sketch_size").alias("sketch_size"), F.sum("length").alias("weight"))
            .where(2 * F.col("n_long") >= F.col("sketch_size")))
    many = stage_table(many, "near-many")
    ties = (entries.join(many.select("row_id", "first"), "row_id").where("value <> first")
            .select(F.least("first", "value").alias("a"), F.greatest("first", "value").alias("b")).distinct())
    labels = connected_components(ties.toDF("src", "dst"))
    family = stage_table(many.join(labels.withColumnRenamed("node", "first"), "first", "left")
                         .select("row_id", F.coalesce("label", "first").alias("family"), "weight"), "near-families")
    members = stage_table(family.join(sets.select("row_id", "n_shingles", "shingles"), "row_id"), "near-members")
    typical = (family.groupBy("family").agg(F.max(F.struct("weight", -F.col("row_id"))).alias("top"))
               .select("family", (-F.col("top")["col2"]).alias("typical")))
    centre = (members.select(F.col("row_id").alias("typical"), F.col("shingles").alias("own"))
              .join(typical, "typical").select("family", "typical", "own"))
    judged = stage_table(members.join(centre, "family")
                         .select("row_id", "family", "typical", similar("shingles", "own").alias("near")), "near-judged")
    to_centre = judged.where("near and row_id <> typical").select(
        F.least("row_id", "typical").alias("a"), F.greatest("row_id", "typical").alias("b"))

    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    spread = (members.join(blocks, "family").join(judged.select("row_id", "near"), "row_id")
              .withColumn("block", F.pmod(F.xxhash64("row_id"), F.col("blocks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = [F.col(name).alias(name) for name in ("family", "row_id", "shingles")]  # new columns for each side
    apart = spread.where("not near").select(*own, F.col("block").alias("i"), every.alias("j"))
    own = [F.col(name).alias(name) for name in ("family", "row_id", "shingles")]
    whole = spread.select(*own, every.alias("i"), F.col("block").alias("j"))
    keys = ["family", "i", "j"]
    rest = apart.groupBy(*keys).cogroup(whole.groupBy(*keys)).applyInPandas(spanning_links, "a long, b long")
    return to_centre.union(rest)


def grouped(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(row_id, doc_id, n_shingles, component_id, kept) for every numbered row."""
    prints = stage_table(shingled(rows, shingle_words, sets=False), "near-sketches")
    full = prints.where("n_shingles > 0")
    same = ["n_shingles", "print1", "print2"]
    classes = full.groupBy(*same).agg(F.min("row_id").alias("class_id"), F.first("sketch").alias("sketch"),
                                      F.min(F.struct("unnamed", "doc_id", "row_id")).alias("first"))
    classes = stage_table(classes, "near-classes")

    listed = classes.select(F.col("class_id").alias("row_id"), "n_shingles", F.size("sketch").alias("sketch_size"),
                            F.explode("sketch").alias("value"))
    lengths = listed.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    entries = stage_table(listed.join(lengths, "value"), "near-lists")
    sketches = classes.select(F.col("class_id").alias("row_id"), "sketch")
    pairs = stage_table(short_list_pairs(entries.where(F.col("length") <= SHORT_LIST), sketches), "near-pairs")

    long_lists = entries.where(F.col("length") > SHORT_LIST)
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("row_id")).union(
        long_lists.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"), F.max("sketch_size").alias("of"))
        .where("2 * n >= of").select("row_id")).distinct())
    sets = stage_table(shingled(rows.join(wanted, "row_id", "left_semi"), shingle_words, sets=True)
                       .select("row_id", "n_shingles", "shingles"), "near-sets")
    side = lambda name: sets.select(F.col("row_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    verified = pairs.join(side("a"), "a").join(side("b"), "b").where(similar("set_a", "set_b")).select("a", "b")
    links = verified.union(family_links(long_lists, sets))

    labels = connected_components(links.toDF("src", "dst"))
    members = (classes.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select(*same, "first", F.coalesce("label", "class_id").alias("component")))
    chosen = members.groupBy("component").agg(F.min("first").alias("chosen"))
    named = members.select(*same, "component").join(chosen, "component").select(*same, "chosen")
    found = prints.drop("sketch").join(named, same, "left").withColumn(
        "chosen", F.coalesce("chosen", F.struct("unnamed", "doc_id", "row_id")))
    return found.select("row_id", F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "n_shingles",
                        F.when(~F.col("chosen.unnamed"), F.col("chosen.doc_id")).alias("component_id"),
                        (F.col("chosen.row_id") == F.col("row_id")).alias("kept"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Rows are linked when their shingle sets, of lower-cased words, are at least 80 % alike; a
    component is named by its smallest doc_id, and one row with that id is kept. Shorter texts
    are one shingle. Without words, a row is linked with nothing, not even its equals. Rows are
    compared each for itself, also when they repeat a doc_id or have none.
    """
    return grouped(numbered(documents.select("doc_id", "text")), shingle_words).drop("row_id")


def keep_representatives(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The rows of ``documents`` that represent their group, unchanged: one of each group."""
    rows = numbered(documents)
    kept = grouped(rows, shingle_words).where("kept").select("row_id")
    return rows.join(kept, "row_id", "left_semi").select(
        *[F.col(f"row.`{name}`").alias(name) for name in documents.columns])
