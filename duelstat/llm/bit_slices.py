"""Exact top-k inner products over a bit-sliced index.

Blocks of vectors are stored as slices: one bitmap per attribute and bit of its coarse value.
For a query, bitmap adders sum the slices, weighted by the query's coarse components, into a
bit-sliced score for the whole block. Rows are then selected from the most significant slice
downward. What rounding may have changed is bounded per row, so every row that could still be
among the best is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelstat.runtime import stage_table

#: Vectors in one indexed block, and queries that meet a block together.
BLOCK_ROWS = 65_536
QUERY_ROWS = 256
ATTRIBUTE_BITS = 4
QUERY_LEVELS = 3  # coarse components of a query reach from -3 to 3


def quantised(vector: Column) -> Column:
    """floor(256 x) per component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def usable(vector: Column) -> Column:
    """Neither NULL nor holding a NULL or non-finite component."""
    infinite = F.lit(float("inf"))
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == infinite))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; components that a vector lacks count as 0.

    Floating-point numbers hold the products exactly, and faster, unless components are huge.
    """
    lengths = np.array([len(v) for v in vectors])
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = np.concatenate([*vectors]) if len(vectors) else []
    return out if np.abs(out).max(initial=0) > 2 ** 20 else out.astype(np.float64)


def add_slices(total: list[np.ndarray], addend: list[np.ndarray], shift: int) -> None:
    """Add a bit-sliced number, times two to the ``shift``, with a ripple of bitmap operations."""
    carry = None
    for place in range(shift, len(total)):
        other = addend[place - shift] if place - shift < len(addend) else None
        if other is None and carry is None:
            return
        old = total[place]
        if other is None or carry is None:
            term = carry if other is None else other
            total[place], carry = old ^ term, old & term
        else:
            half = old ^ other
            total[place], carry = half ^ carry, (old & other) | (half & carry)


class BitSlicedBlock:
    """Slices of ``vectors``, each attribute rounded down to ``ATTRIBUTE_BITS`` bits above its lowest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        self.low = vectors.min(axis=0)
        span = int((vectors.max(axis=0) - self.low).max()) + 1
        self.step = max(1, math.ceil(span / 2 ** ATTRIBUTE_BITS))
        coarse = ((vectors - self.low) // self.step).astype(np.int64)
        rest = (vectors - self.low) - coarse * self.step - (self.step - 1) / 2
        self.rest_norm = np.sqrt((rest ** 2).sum(axis=1))
        self.norm = np.sqrt(((vectors - self.low) ** 2.0).sum(axis=1))
        self.slices = [[self._bitmap(coarse[:, d] >> bit & 1) for bit in range(ATTRIBUTE_BITS)]
                       for d in range(vectors.shape[1])]
        self.inverse = [[~s for s in attribute] for attribute in self.slices]
        self.valid = self._bitmap(np.ones(self.rows, dtype=np.uint8))

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-self.rows // 64) * 64, dtype=np.uint8)
        padded[:self.rows] = bits
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def _members(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[:self.rows])

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bit slices of the weighted coarse attributes. A negative weight adds the complement,
        which shifts every row's sum by the same amount."""
        most = int(np.abs(weights).sum()) * (2 ** ATTRIBUTE_BITS - 1)
        total = [np.zeros_like(self.valid) for _ in range(max(1, most.bit_length()))]
        for d in np.flatnonzero(weights):
            source = self.slices[d] if weights[d] > 0 else self.inverse[d]
            for bit in range(int(abs(weights[d])).bit_length()):
                if abs(int(weights[d])) >> bit & 1:
                    add_slices(total, source, bit)
        return total

    def at_least_top(self, total: list[np.ndarray], k: int) -> np.ndarray:
        """Rows of the k largest sums with all ties, from the most significant slice downward."""
        sure, open_ = np.zeros_like(self.valid), self.valid
        for part in reversed(total):
            upper = open_ & part
            if int(np.bitwise_count(sure | upper).sum()) >= k:
                open_ = upper
            else:
                sure, open_ = sure | upper, open_ & ~part
        return self._members(sure | open_)

    def top(self, query: np.ndarray, k: int, skip: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of the k best but ``skip``; equal scores go by ``order``."""
        scale = max(1.0, float(np.abs(query).max()) / QUERY_LEVELS)
        weights = np.rint(query / scale).astype(np.int64)
        total = self.sums(weights)
        found = self.at_least_top(total, k + len(skip))
        sure = np.sort((self.vectors[found] @ query)[~np.isin(found, skip)])[::-1]
        if len(sure) >= k:
            # Exact score = scale * step * coarse sum + a constant + what rounding left out.
            coarse = np.zeros(self.rows)
            for place, part in enumerate(total):
                coarse += np.unpackbits(part.view(np.uint8), bitorder="little")[:self.rows] * float(2 ** place)
            complement = (2 ** ATTRIBUTE_BITS - 1) * int(-weights[weights < 0].sum())
            fixed = float(query @ self.low) + scale * float(weights.sum()) * (self.step - 1) / 2
            error = (np.linalg.norm(query - scale * weights) * self.norm
                     + scale * np.linalg.norm(weights) * self.rest_norm)
            possible = scale * self.step * (coarse - complement) + fixed + error * (1 + 1e-9) + 1e-6
            found = np.flatnonzero(possible >= sure[k - 1])
        else:
            found = np.arange(self.rows)
        found = found[~np.isin(found, skip)]
        scores = self.vectors[found] @ query
        best = np.lexsort((order[found], -scores))[:k]
        return found[best], scores[best]


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best inner products of each query with all other rows.

    Queries are the rows whose vec_id ``every`` divides. Unusable vectors take no part, missing
    components count as 0, and equal scores go to the smaller vec_id. Rows that repeat a vec_id
    are one vector. Queries meet the index in blocks, and each pair of blocks returns only k rows
    per query.
    """
    usable_rows = (vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                   .select("vec_id", quantised(F.col("embedding")).alias("vector")).dropDuplicates(["vec_id"]))
    usable_rows = stage_table(usable_rows, "vectors")
    is_query = F.col("vec_id") % every == 0
    n, queries, width = usable_rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1)), F.max(F.size("vector"))).first()
    blocks, groups = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(queries / QUERY_ROWS))
    part = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            ids = rows["vec_id"].to_numpy()
            block, place = BitSlicedBlock(matrix(rows["vector"], width)), {v: i for i, v in enumerate(ids)}
            for query_id, query in zip(asked["vec_id"], matrix(asked["vector"], width)):
                own = np.array([place[query_id]] if query_id in place else [], dtype=np.int64)
                found, scores = block.top(query, k, own, ids)
                out += [(query_id, int(ids[i]), int(s)) for i, s in zip(found, scores)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    asked = usable_rows.where(is_query).select(
        F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), part(groups, 1).alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rows = usable_rows.select(
        F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), part(blocks, 2).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    best = (asked.groupBy("group", "block").cogroup(rows.groupBy("group", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
