"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from duelstat.llm import hard_negatives


def expected(rows, every):
    good = {}
    for r in rows:
        if r.vec_id is not None and r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            good[r.vec_id] = (r.label, [math.floor(float(x) * 256) for x in r.embedding])
    score = lambda a, b: sum(x * y for x, y in zip(good[a][1], good[b][1]))
    out = set()
    for anchor in (i for i in good if i % every == 0):
        ranked = sorted((-score(anchor, i), i) for i in good if i != anchor)
        for high, positive in [x for x in ranked if good[x[1]][0] == good[anchor][0]][:5]:
            fits = [(s, i) for s, i in ranked if good[i][0] != good[anchor][0] and -80 * high <= -100 * s <= -100 * high]
            out |= {(anchor, positive, rank + 1, i, -high, -s) for rank, (s, i) in enumerate(fits[:5])}
    return out


def check(frame, every=100):
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, every).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(frame.collect(), every)
    return got


def test_all_vectors(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet")
        if os.path.exists(path):
            assert check(spark.read.parquet(path).dropDuplicates(["vec_id"]))


def test_odd_vectors_in_many_trees(spark, monkeypatch):
    for name, value in {"TREE_ROWS": 60, "LEAF_ROWS": 7, "BRANCHES": 4, "PROBE_ROWS": 20}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 5))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.2 * draw.normal(size=5)], int(draw.integers(3))) for i in range(240)]
    rows += [(300 + i, rows[3][1], i % 3) for i in range(130)]  # a very common vector, so ties
    rows += [(500, None, 1), (510, [1.0, None, 1.0, 1.0, 1.0], 1), (520, [float("nan")] * 5, 1), (530, [float("inf")] * 5, 1),
             (540, [], 1), (550, [2.0], 1), (560, [0.0] * 5, 1), (570, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, probe int")
    assert check(frame, every=10)
    twice = frame.union(frame.where("vec_id < 50"))
    assert sorted(map(tuple, hard_negatives.hard_negatives(twice, 10).collect())) == sorted(check(frame, every=10))
    assert hard_negatives.hard_negatives(frame.where("false")).count() == 0


def test_distant_branches_are_skipped():
    """In clustered vectors, a ring around an anchor meets few leaves."""
    draw = np.random.default_rng(2)
    centres = 200 * draw.normal(size=(60, 16))
    vectors = np.floor(centres[np.arange(12_000) % 60] + 8 * draw.normal(size=(12_000, 16)))
    longest = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
    tree = hard_negatives.DistanceTree(vectors, np.arange(12_000) % 2, np.arange(12_000), longest)
    own = (vectors[:50] ** 2).sum(axis=1)
    probes = pd.DataFrame({"probe": range(50), "anchor_id": range(50), "label": 0, "same": False, "low": own * 0.95, "high": own,
                           "vector": list(vectors[:50].astype(np.int64))})
    tree.search(probes, 5)
    assert tree.scored < 0.1 * 50 * 12_000
