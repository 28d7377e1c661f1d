"""Mines hard negatives: vectors of other labels that score almost as high as a positive.

An anchor's positives are the best-scoring rows of its own label. For each positive, the
negatives are the best rows of other labels whose score lies in a window below the
positive's. Scores are inner products of whole-number vectors, so they are exact; ties
go to the least id.

All rows are dealt into blocks, and each block is packed into an R-tree by sort-tile-
recursion, first by label, then by the coordinates that vary most. The box around a
node's vectors gives an interval for each term of the inner product, and so for the
score. A best-first queue opens the node with the highest possible score and drops nodes
outside every window or strictly below the k-th score found so far. What the blocks find
is then merged.

Rows with a null id or label, or with a vector that is null or holds null or non-finite
components, take no part; only vectors of equal length are compared. Equal rows of a
label are searched once. Of anchors that share an id, the least by label and vector
counts. Empty tables give an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.products import Ids, distinct_vectors, exact, matrix, meet, whole_numbers
from isobar.session import save

LEAF_ROWS = 128
FAN_OUT = 8
#: Coordinates, besides the label, by which rows are packed.
PACKED_COORDINATES = 2


def tile(rows: np.ndarray, keys: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Leaves of rows: sorted by the first key, cut into slabs, and each slab tiled by the other keys."""
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    leaves = -(-len(rows) // LEAF_ROWS)
    slabs = leaves if len(keys) == 1 else int(np.ceil(leaves ** (1 / len(keys))))
    size = max(1, -(-leaves // max(1, slabs))) * LEAF_ROWS
    for start in range(0, len(rows), size):
        slab = rows[start : start + size]
        if len(keys) == 1:
            yield slab
        else:
            yield from tile(slab, keys[1:])


class Tree:
    """An R-tree over vectors and their labels; level 0 holds the leaves."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        widest = np.argsort(-vectors.std(axis=0), kind="stable")[:PACKED_COORDINATES]
        self.leaves = list(tile(np.arange(len(vectors)), [labels, *vectors[:, widest].T]))
        order = np.concatenate(self.leaves)
        starts = np.cumsum([0, *(len(leaf) for leaf in self.leaves)])[:-1]
        low = [f.reduceat(x[order], starts) for f, x in ((np.minimum, vectors), (np.minimum, labels))]
        high = [f.reduceat(x[order], starts) for f, x in ((np.maximum, vectors), (np.maximum, labels))]
        self.levels = [(*low, *high)]
        while len(starts) > 1:
            starts = np.arange(0, len(starts), FAN_OUT)
            low, high = [np.minimum.reduceat(x, starts) for x in low], [np.maximum.reduceat(x, starts) for x in high]
            self.levels.append((*low, *high))

    def intervals(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The least and the greatest score possible for each anchor in each node, by level."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, _, high, _ in self.levels]


class Best:
    """The best rows with a score from ``least`` to ``most``; null bounds are open."""

    def __init__(self, least: int | None, most: int | None, n: int):
        self.least = -np.inf if least is None else least
        self.most = np.inf if most is None else most
        self.n, self.rows, self.scores = n, None, None

    def add(self, rows: np.ndarray, scores: np.ndarray, first_ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if not fits.any():
            return
        rows, scores = rows[fits], scores[fits]
        if self.rows is not None:
            rows, scores = np.concatenate([self.rows, rows]), np.concatenate([self.scores, scores])
        order = np.lexsort((first_ids[rows], -scores))[: self.n]
        self.rows, self.scores = rows[order], scores[order]
        if len(order) == self.n:
            self.least = self.scores[-1]


def look_up(tree: Tree, vectors: np.ndarray, labels: np.ndarray, first_ids: np.ndarray,
            anchor: np.ndarray, label: int, same: bool, bounds: list[tuple[np.ndarray, np.ndarray]], wanted: list[Best]) -> None:
    """Fill the ``wanted`` windows of one anchor with rows of its own label, or of all others."""
    top = len(tree.levels) - 1
    queue = [(-bounds[top][1][0], top, 0)]
    while queue:
        highest, level, node = heapq.heappop(queue)
        if all(-highest < w.least for w in wanted):
            return
        lowest = bounds[level][0][node]
        if not any(-highest >= w.least and lowest <= w.most for w in wanted):
            continue
        _, first_label, _, last_label = (x[node] for x in tree.levels[level])
        if not first_label <= label <= last_label if same else first_label == label == last_label:
            continue
        if level:
            children = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(tree.levels[level - 1][0])))
            for child in children:
                heapq.heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
            continue
        rows = tree.leaves[node]
        rows = rows[(labels[rows] == label) == same]
        scores = vectors[rows] @ anchor
        for window in wanted:
            window.add(rows, scores, first_ids)


def best_in_windows(anchors: DataFrame, searched: DataFrame, same: bool, n: int) -> DataFrame:
    """The ``n`` best rows in each of an anchor's ``windows``, among its own label or among all others.

    Returns ``anchor_id``, ``window`` (its place in the anchor's list), ``rank``, ``vec_id`` and ``score``.
    """

    def run(asking: pa.Table, rows: pa.Table) -> dict:
        anchors, vectors = exact(matrix(asking["vector"]), matrix(rows["vector"]))
        labels, ids = rows["label"].to_numpy(), Ids(rows["ids"])
        tree = Tree(vectors, labels)
        bounds = tree.intervals(anchors)
        out = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
        for i, (anchor_id, label, windows) in enumerate(zip(*(asking[c].to_pylist() for c in ("anchor_id", "label", "windows")))):
            wanted = [Best(w["least"], w["most"], n) for w in windows]
            look_up(tree, vectors, labels, ids.first, anchors[i], label, same, [(low[i], high[i]) for low, high in bounds], wanted)
            for place, window in enumerate(wanted):
                if window.rows is not None:
                    found, scores = ids.best(window.rows, window.scores, n)
                    for name, values in zip(out, (np.full(len(found), anchor_id), np.full(len(found), place), found, scores)):
                        out[name].append(values)
        return {name: np.concatenate(values) if values else [] for name, values in out.items()}

    found = meet(anchors, searched, run, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    anchors: DataFrame, rows: DataFrame, *, scale: int, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    Both tables hold ``vec_id``, ``label`` and ``embedding``. A negative's score is from
    ``least_percent`` to ``most_percent`` of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        ids = [F.col(c).cast("long").alias(c) for c in ("vec_id", "label")]
        return df.select(*ids, whole_numbers("embedding", scale).alias("vector")).dropna()

    # One more, since an anchor finds itself among its label.
    searched = save(distinct_vectors(usable(rows), ["label", "vector"], max(positives + 1, negatives)), "vectors")
    window = F.struct(F.lit(None).cast("long").alias("least"), F.lit(None).cast("long").alias("most"))
    one_each = usable(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    asking = save(one_each.select("anchor_id", "row.*", F.array(window).alias("windows")), "anchors")
    own = best_in_windows(asking, searched, True, positives + 1).where("vec_id != anchor_id")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    own = own.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    own = save(own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Positives of equal score share a window, whose bounds are rounded inwards to whole scores.
    def window_of(score: Column) -> Column:
        low, high = score * F.lit(least_percent), score * F.lit(most_percent)
        whole = lambda hundreds: (hundreds / 100).cast("long")
        return F.struct(whole(low + F.pmod(-low, F.lit(100))).alias("least"), whole(high - F.pmod(high, F.lit(100))).alias("most"))

    scores = own.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    asking = save(asking.drop("windows").join(scores, "anchor_id").withColumn("windows", F.transform("scores", window_of)), "anchors")
    others = best_in_windows(asking.drop("scores"), searched, False, negatives).join(asking.select("anchor_id", "scores"), "anchor_id")
    others = others.select("anchor_id", F.get("scores", "window").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return own.join(others, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
