"""Exact top-k inner products against scoring every pair."""

from __future__ import annotations

import math
import os

import numpy as np

from duelstat.llm import bit_slices


def expected(rows, every, k):
    good = {r.vec_id: np.array([math.floor(float(x) * 256) for x in r.embedding]) for r in rows
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    width = max(map(len, good.values()), default=0)
    good = {i: np.pad(v, (0, width - len(v))) for i, v in good.items()}
    out = set()
    for q in good:
        if q % every == 0:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return out


def check(frame, every=50, k=5):
    got = [tuple(r) for r in bit_slices.nearest(frame, every, k).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(frame.collect(), every, k)


def test_all_vectors(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")))


def test_odd_vectors_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", 70)
    monkeypatch.setattr(bit_slices, "QUERY_ROWS", 10)
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(60)]  # ties
    rows += [(300, None), (310, [1.0, None] * 4), (320, [float("nan")] * 8), (330, [float("inf")] * 8), (340, []), (350, [2.0]), (360, [0.0] * 8)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    check(frame, every=10)
    check(frame.limit(3), every=1)
    assert bit_slices.nearest(frame.where("false")).count() == 0
