"""Mine hard negatives with a multiway hyperplane tree over all vectors.

Each node of the tree has a few rows as split points, and every other row below it belongs to
the branch of its nearest one. A node keeps, for each split point and branch, the range of
distances between them. A search asks for scores inside a window, which is a ring around the
anchor: a branch is skipped as soon as the ring cannot meet its range as seen from any split
point. Leaves are scored exactly.

The top node spans the cluster. Its branches are separate trees, built once and stored, and large
branches are dealt into several trees, so a very common vector cannot overload a task. An anchor
is sent only to the branches that its ring can meet. Inner products become distances by one more
component, which gives every row the same length.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat.llm.bit_slices import matrix, quantised, usable
from duelstat.runtime import stage_table

#: Rows of one stored tree, and of one exactly scored leaf.
TREE_ROWS, LEAF_ROWS = 32_768, 256
#: Branches of an inner node and, at most, of the top node.
BRANCHES, TOP_BRANCHES = 12, 128
#: Levels of a stored tree; what is left below them becomes a leaf of any size.
LEVELS = 40
#: Rows among which a node looks for its split points; any choice gives the same results.
SAMPLE_ROWS = 2_048
#: Searches that meet a tree together.
PROBE_ROWS = 8_192

TREES = "branch int, piece int, tree binary, nearest array<double>, farthest array<double>"
PROBES = "probe long, anchor_id long, label int, same boolean, low double, high double, vector array<long>"
FOUND = "probe long, vec_id long, score double"


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with the component that brings each to the length ``longest``."""
    rest = np.maximum(0.0, longest ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1))
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1)[None, :] - 2.0 * (rows @ points.T)
    return np.sqrt(np.maximum(0.0, squares))


def spread_out(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows, each as far as possible from those before it."""
    chosen = [0]
    nearest = distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 1e-6 * (1 + np.abs(rows[0]).max()):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


class Rings:
    """Where a search may find rows: scores from ``low`` to ``high``, seen as distances from its vector."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float64)
        self.squares = (self.vectors ** 2).sum(axis=1) + longest ** 2

    def radius(self, which: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, self.squares[which] - 2.0 * score))

    def meets(self, which: np.ndarray, to_points: np.ndarray, low: np.ndarray, high: np.ndarray,
              nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """Whether each ring can hold rows ``nearest`` to ``farthest`` from the points that are ``to_points`` away."""
        slack = 1e-6 * np.sqrt(self.squares[which])[:, None] + 1e-6
        outer, inner = self.radius(which, low)[:, None] + slack, self.radius(which, high)[:, None] - slack
        return ((to_points - outer <= farthest) & (to_points + outer >= nearest) & (to_points + farthest >= inner)).all(axis=1)


class DistanceTree:
    """One stored tree over rows with a label and an id."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, longest: float):
        self.longest = longest
        self.order: list[np.ndarray] = []
        self.placed = 0
        self.root = self._node(lifted(vectors, longest), np.arange(len(ids)))
        order = np.concatenate(self.order)
        self.vectors, self.labels, self.ids = vectors[order], labels[order], ids[order]
        del self.order

    def _node(self, rows: np.ndarray, members: np.ndarray, level: int = 0) -> tuple:
        """A leaf (first, last) or an inner node (points, nearest, farthest, branches)."""
        if len(members) > LEAF_ROWS and level < LEVELS:
            points = spread_out(rows[members[::math.ceil(len(members) / SAMPLE_ROWS)]], BRANCHES)
            away = distances(rows[members], points)
            branch = away.argmin(axis=1)
            groups = [np.flatnonzero(branch == b) for b in range(len(points))]
            if max(map(len, groups)) < len(members):
                groups = [group for group in groups if len(group)]
                nearest, farthest = (np.array([side(away[group], axis=0) for group in groups]) for side in (np.min, np.max))
                return points, nearest, farthest, [self._node(rows, members[group], level + 1) for group in groups]
        self.order.append(members)
        self.placed += len(members)
        return self.placed - len(members), self.placed

    def search(self, probes: pd.DataFrame, k: int) -> pd.DataFrame:
        """The ``k`` best rows in each probe's window, ties by id; ``scored`` then says how many scores that took."""
        anchors, self_anchor = np.unique(probes["anchor_id"].to_numpy(), return_inverse=True)
        first = np.unique(self_anchor, return_index=True)[1]
        vectors = matrix(probes["vector"].iloc[first], self.vectors.shape[1])
        rings = Rings(vectors, self.longest)
        label, same, high = (probes[name].to_numpy() for name in ("label", "same", "high"))
        low = probes["low"].to_numpy().astype(np.float64)
        scores = np.full((len(probes), k), -np.inf)
        ids = np.zeros((len(probes), k), dtype=np.int64)
        self.scored = 0

        def keep_best(probe: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
            touched = np.unique(probe)
            probe = np.concatenate([np.repeat(touched, k), probe])
            score, vec_id = np.concatenate([scores[touched].ravel(), score]), np.concatenate([ids[touched].ravel(), vec_id])
            order = np.lexsort((vec_id, -score, probe))
            probe, score, vec_id = probe[order], score[order], vec_id[order]
            place = np.arange(len(probe)) - np.searchsorted(probe, probe)
            top = place < k
            scores[probe[top], place[top]], ids[probe[top], place[top]] = score[top], vec_id[top]
            low[touched] = np.maximum(low[touched], scores[touched, k - 1])

        def visit(node: tuple, active: np.ndarray) -> None:
            if len(node) == 2:
                rows = slice(*node)
                asked, place = np.unique(self_anchor[active], return_inverse=True)
                self.scored += len(asked) * (node[1] - node[0])
                for at in range(rows.start, rows.stop, LEAF_ROWS):  # equal rows can fill a large leaf
                    part = slice(at, min(at + LEAF_ROWS, rows.stop))
                    score = (vectors[asked] @ self.vectors[part].T)[place]
                    fits = (score >= low[active, None]) & (score <= high[active, None])
                    fits &= (self.labels[part] == label[active, None]) == same[active, None]
                    fits &= self.ids[part] != anchors[self_anchor[active], None]
                    probe, row = np.nonzero(fits)
                    if len(probe):
                        keep_best(active[probe], score[probe, row].astype(np.float64), self.ids[part][row])
                return
            points, nearest, farthest, branches = node
            away = distances(rings.vectors[self_anchor[active]], points)
            for place in range(len(branches)):
                alive = rings.meets(self_anchor[active], away, low[active], high[active], nearest[place], farthest[place])
                if alive.any():
                    visit(branches[place], active[alive])

        visit(self.root, np.arange(len(probes)))
        probe, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"probe": probes["probe"].to_numpy()[probe], "vec_id": ids[probe, place], "score": scores[probe, place]})


class Forest:
    """The top node in the driver, its branches as stored trees."""

    def __init__(self, rows: DataFrame):
        """``rows`` has vec_id, label and vector, each vec_id once."""
        n, self.width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(
            F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()
        self.rows = n
        if not n:
            return
        self.longest = longest ** 0.5
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
        self.points = spread_out(lifted(matrix(sample, self.width), self.longest), min(TOP_BRANCHES, math.ceil(n / TREE_ROWS)))
        placed = stage_table(self._placed(rows), "negatives-placed")
        self.pieces = {r.branch: math.ceil(r["count"] / TREE_ROWS) for r in placed.groupBy("branch").count().collect()}
        self.trees = stage_table(self._planted(placed), "negatives-trees")
        ranges = self.trees.select("branch", F.posexplode(F.arrays_zip("nearest", "farthest")).alias("point", "range"))
        self.nearest, self.farthest = np.full((2, len(self.points), len(self.points)), np.inf)
        for r in ranges.groupBy("branch", "point").agg(F.min("range.nearest").alias("low"), F.max("range.farthest").alias("high")).collect():
            self.nearest[r.branch, r.point], self.farthest[r.branch, r.point] = r.low, r.high

    def _pieces(self, branch: str = "branch"):
        return F.create_map(*[F.lit(int(x)) for pair in self.pieces.items() for x in pair])[F.col(branch)]

    def _placed(self, rows: DataFrame) -> DataFrame:
        points, width, longest = self.points, self.width, self.longest

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    away = distances(lifted(matrix(batch["vector"], width), longest), points)
                    yield batch.assign(branch=away.argmin(axis=1))

        return rows.select("vec_id", "label", "vector").mapInPandas(place, "vec_id long, label int, vector array<long>, branch int")

    def _planted(self, placed: DataFrame) -> DataFrame:
        points, width, longest = self.points, self.width, self.longest

        def plant(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("vec_id")
            vectors = matrix(rows["vector"], width)
            away = distances(lifted(vectors, longest), points)
            tree = DistanceTree(vectors, rows["label"].to_numpy(), rows["vec_id"].to_numpy(), longest)
            return pd.DataFrame({"branch": rows["branch"].iloc[:1].to_numpy(), "piece": rows["piece"].iloc[:1].to_numpy(), "tree": [pickle.dumps(tree)],
                                 "nearest": [away.min(axis=0)], "farthest": [away.max(axis=0)]})

        piece = F.pmod(F.xxhash64("vec_id"), self._pieces()).cast("int")
        return placed.withColumn("piece", piece).groupBy("branch", "piece").applyInPandas(plant, TREES)

    def search(self, probes: DataFrame, k: int, home: bool | None = None) -> DataFrame:
        """(probe, vec_id, score): at least the ``k`` best rows of each probe's window, ties by vec_id.

        ``home`` restricts the search to the probe's nearest branch, or to all the others.
        """
        points, width, longest, nearest, farthest = self.points, self.width, self.longest, self.nearest, self.farthest

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                vectors = matrix(batch["vector"], width)
                rings, every = Rings(vectors, longest), np.arange(len(batch))
                own = distances(lifted(vectors, longest), points).argmin(axis=1)
                away = distances(rings.vectors, points)
                low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
                for branch in range(len(points)):
                    if home:
                        met = own == branch
                    else:
                        met = rings.meets(every, away, low, high, nearest[branch], farthest[branch])
                        met &= (own != branch) | (home is None)
                    yield batch[met].assign(branch=branch)

        groups = max(1, math.ceil(probes.count() / PROBE_ROWS))
        sent = (probes.mapInPandas(send, f"{PROBES}, branch int")
                .withColumn("piece", F.explode(F.sequence(F.lit(0), self._pieces() - 1)))
                .withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")))
        trees = self.trees.select("branch", "piece", "tree", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

        def look(asked: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or tree.empty:
                return pd.DataFrame({"probe": [], "vec_id": [], "score": []}).astype({"probe": "int64", "vec_id": "int64", "score": "float64"})
            return pickle.loads(tree["tree"].iloc[0]).search(asked, k)

        keys = ["branch", "piece", "group"]
        return sent.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(look, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, closeness: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Anchors are the rows whose vec_id ``every`` divides. A score is the inner product of two
    vectors in steps of 1/256, exact below 2**53. An anchor's positives are its best other rows of
    the same label. The negatives of a positive are the best rows of other labels that score at most
    as high as it does and at least ``closeness`` per cent of that. Equal scores go to the smaller
    vec_id. Rows without a label, a vec_id or a finite vector take no part, missing components count
    as 0, rows that repeat a vec_id are one row, and other columns are ignored.
    """
    whole = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = (whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("int").alias("label"), quantised(F.col("embedding")).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = stage_table(rows, "negatives-rows")
    forest = Forest(rows)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not forest.rows:
        return vectors.sparkSession.createDataFrame([], result)
    infinite = F.lit(float("inf"))
    anchors = rows.where(F.col("vec_id") % every == 0)
    asked = anchors.select(F.col("vec_id").alias("probe"), F.col("vec_id").alias("anchor_id"), "label", F.lit(True).alias("same"),
                           (-infinite).alias("low"), infinite.alias("high"), "vector")
    near = stage_table(forest.search(asked, positives, home=True), "negatives-home")
    narrowed = asked.join(best(near, positives).groupBy("probe").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")), "probe", "left")
    narrowed = narrowed.withColumn("low", F.when(F.col("n") >= positives, F.col("least")).otherwise(-infinite)).drop("n", "least")
    partners = best(near.unionByName(forest.search(narrowed.select(*asked.columns), positives, home=False)), positives)
    partners = stage_table(partners.select(F.col("probe").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                                           F.col("score").alias("positive_score")), "negatives-positives")

    windows = partners.select("anchor_id", "positive_score").distinct().where("positive_score >= 0")
    windows = stage_table(windows.join(anchors.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        F.monotonically_increasing_id().alias("probe"), "anchor_id", "label", F.lit(False).alias("same"),
        F.expr(f"cast((cast(positive_score as long) * {closeness} + 99) div 100 as double)").alias("low"), F.col("positive_score").alias("high"), "vector"), "negatives-windows")
    chosen = best(forest.search(windows, negatives), negatives).join(windows.select("probe", "anchor_id", F.col("high").alias("positive_score")), "probe")
    return (partners.join(chosen, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")))
