"""Hard negatives for training embedding models.

An anchor's positives are the nearest vectors with its label.  Its hard negatives for a positive
are the nearest vectors with other labels whose score lies in a window below the positive's: close
enough to teach something, far enough not to be unlabelled positives.

All vectors are searched, in blocks.  Every block has a cover tree.  Its vectors get one more
component that gives all the same norm, so that the largest inner product is the shortest distance.
A node's children are centres that lie further apart than the radius that each of them covers;
centre and radius bound the inner products of everything below.  The search takes the node with the
best bound first, skips those outside all windows, and computes exact scores in the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import settle

SCALE = 256                    # components are rounded down to 1 / SCALE, which makes scores exact
BLOCK = 1 << 14                # vectors in one tree
ANCHORS = 1 << 14              # anchors that search it in one task
FANOUT, LEAF = 16, 1024       # large leaves: one product over many rows costs less than many small ones
LARGEST = (1 << 63) - 1


def matrix(vectors: pa.ListArray, scale: int = SCALE) -> np.ndarray:
    """The rounded vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


class Node(NamedTuple):
    members: np.ndarray
    centres: np.ndarray        # one row for each child
    radii: np.ndarray
    children: list[Node]


class CoverTree:
    """A cover tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points
        square = (points ** 2).sum(axis=1)
        self.norm = square.max(initial=0)
        self.lifted = np.column_stack([points, np.sqrt(np.maximum(self.norm - square, 0))])
        self.largest = np.abs(points).max(initial=0)
        self.root = self._node(np.arange(len(points)))

    def scores(self, members: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond the range of a long count as its ends."""
        rows = self.points[members]
        if self.largest * np.abs(query).max(initial=0) * len(query) < 1 << 53:
            return (rows @ query).astype(np.int64)
        exact = [int(x) for x in query]
        return np.array([min(max(sum(int(a) * b for a, b in zip(row, exact)), -LARGEST), LARGEST) for row in rows], np.int64)

    def _node(self, members: np.ndarray) -> Node:
        """Each new centre is the point furthest from those before, so none covers another."""
        if len(members) <= LEAF:
            return Node(members, self.lifted[:0], np.zeros(0), [])
        points = self.lifted[members]
        nearest, owner, centres = np.full(len(members), np.inf), np.zeros(len(members), np.int64), []
        while len(centres) < FANOUT and nearest.max() > 0:
            centres.append(int(nearest.argmax()))
            away = ((points - points[centres[-1]]) ** 2).sum(axis=1)
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], len(centres) - 1
        if len(centres) == 1:      # copies of one point
            return Node(members, self.lifted[:0], np.zeros(0), [])
        groups = [np.flatnonzero(owner == k) for k in range(len(centres))]
        radii = np.sqrt([nearest[g].max() for g in groups])
        return Node(members, points[centres], radii, [self._node(members[g]) for g in groups])

    def leaves(self, query: np.ndarray, wanted: Callable[[float, float], bool]) -> Iterator[np.ndarray]:
        """The members of leaves, best bound first.

        ``wanted`` says for a lower and an upper bound whether such inner products still matter.
        """
        own = float(query @ query)
        lifted, slack, order = np.append(query, 0.0), 1e-7 * (own + self.norm) + 1e-6, 0
        heap = [(-np.inf, 0, -np.inf, self.root)]
        while heap:
            upper, _, lower, node = heapq.heappop(heap)
            if not wanted(lower, -upper):
                continue
            if not node.children:
                yield node.members
                continue
            distance = np.sqrt(np.maximum(own + self.norm - 2 * (node.centres @ lifted), 0))
            near = (own + self.norm - np.maximum(distance - node.radii, 0) ** 2) / 2 + slack
            far = (own + self.norm - (distance + node.radii) ** 2) / 2 - slack
            for child, high, low in zip(node.children, near.tolist(), far.tolist()):
                order += 1
                heapq.heappush(heap, (-high, order, low, child))


class Best:
    """The ``k`` best of the scores from ``low`` to ``high``; ties go to the smaller id."""

    def __init__(self, k: int, low: int = -LARGEST, high: int = LARGEST):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def wants(self, lower: float, upper: float) -> bool:
        return upper >= self.low and lower <= self.high

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.low = int(self.scores[-1])


def window_of(positive_score: int, low: int, high: int) -> tuple[int, int]:
    """The integer scores from ``low`` to ``high`` percent of ``positive_score``."""
    return -(-low * positive_score // 100), high * positive_score // 100


def _by_blocks(anchors: DataFrame, vectors: DataFrame, counts: tuple[int, int], search, schema: str) -> DataFrame:
    """``search(anchors, tree, candidates)`` for every block of anchors and every block of vectors."""
    pairs = 2 * counts[0] * counts[1]

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
                .repartition(pairs, "anchor_block", "block"))

    columns = [field.split()[0] for field in schema.split(", ")]

    def task(_, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            queries, points = matrix(left["embedding"].combine_chunks()), matrix(right["embedding"].combine_chunks())
            width = max(points.shape[1], queries.shape[1])
            queries, points = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, points))
            tree, ids, labels = CoverTree(points), right["vec_id"].to_numpy(), right["label"]
            same = {}
            for query, anchor in zip(queries, left.drop_columns(["embedding"]).to_pylist()):
                label = anchor["label"]
                if label not in same:
                    same = {label: pc.equal(labels, label).to_numpy()}
                rows += search(anchor, query, tree, ids, same[label])
        values = zip(*rows) if rows else [()] * len(columns)
        return pa.table([pa.array(v, pa.int64()) for v in values], names=columns)

    left = dealt(anchors, "anchor_block", counts[0], "block", counts[1])
    right = dealt(vectors, "block", counts[1], "anchor_block", counts[0])
    keys = ["anchor_block", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(task, schema)


def _first(df: DataFrame, k: int, keys: list[str], score: str, tie: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, *, n_positives: int = 5, n_negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``.  Scores are inner products of the rounded vectors.
    For each anchor and each of its ``n_positives`` positives the ``n_negatives`` best vectors of
    other labels are returned whose score is ``low`` to ``high`` percent of the positive's.  Ties go
    to the smaller ``vec_id``.

    Rows with a null id, label or vector and vectors with null or non-finite components take no part.
    Rows that repeat a ``vec_id`` count once, as the one with the smallest label and vector.  Missing
    components of shorter vectors are zeros.  Other columns are ignored.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = settle(vectors.select("vec_id", "label", "embedding")
                  .where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~unusable)
                  .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    anchors = settle(rows.where(is_anchor))
    counts = max(1, -(-anchors.count() // ANCHORS)), max(1, -(-rows.count() // BLOCK))

    def positives_in(anchor, query, tree, ids, same):
        best = Best(n_positives)
        for members in tree.leaves(query, best.wants):
            members = members[same[members] & (ids[members] != anchor["vec_id"])]
            best.add(tree.scores(members, query), ids[members])
        return [(anchor["vec_id"], i, s) for i, s in zip(best.ids, best.scores)]

    def negatives_in(anchor, query, tree, ids, same):
        windows = [(p, Best(n_negatives, *window_of(p["score"], low, high))) for p in anchor["positives"]]
        for members in tree.leaves(query, lambda lower, upper: any(w.wants(lower, upper) for _, w in windows)):
            members = members[~same[members]]
            scores = tree.scores(members, query)
            for _, best in windows:
                best.add(scores, ids[members])
        return [(anchor["vec_id"], p["id"], i, p["score"], s) for p, best in windows for i, s in zip(best.ids, best.scores)]

    positives = _first(_by_blocks(anchors, rows, counts, positives_in, "anchor_id long, positive_id long, score long"),
                       n_positives, ["anchor_id"], "score", "positive_id")
    chosen = settle(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")))
    found = _by_blocks(anchors.join(chosen, "vec_id"), rows, counts, negatives_in,
                       "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, n_negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
