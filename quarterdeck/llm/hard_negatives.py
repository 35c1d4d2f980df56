"""Mine hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Components are rounded down to 1/256, so scores (inner products) are whole numbers and ties are
exact. Every anchor is scored against all vectors, but most scores are only bounded: anchors are
linked by a tree of short edges, and a vector's score at an anchor differs from that at the
anchor's parent by at most the length of the edge times the length of the vector. Only vectors
whose bounds meet the window of scores that still count for the anchor are scored again.

A first pass over the table finds each anchor's positives, a second one the negatives below each
of them. Tasks keep a few rows per anchor, so what is shuffled does not grow with the table. Anchors
are sent out in sets of bounded size, each with its own two passes.

Rows with a null id, label, vector or component, or a component that is not finite, take no part, nor
do vectors longer than 2^23, whose scores may not fit 64 bits.
Shorter vectors count as padded with zeros. Repeated rows each take a place; of anchors with one id
the smallest row counts, and rows with an anchor's id are never its positives or negatives. Without
anchors or positives the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored

SCALE = 256
#: Most anchors of one pass, about, and of one tree.
ANCHORS_AT_ONCE, TREE_ANCHORS = 1 << 14, 512
BLOCK_VECTORS = 4096
#: Below this, sums of products are exact in double precision.
EXACT = 2**53
#: Squared length up to which all scores fit 64 bits.
MOST_SQUARE = 2.0**46
FOUND_SCHEMA = "anchor long, place int, score long, id long"


@dataclass(frozen=True)
class Search:
    """Positives per anchor, negatives per positive, and the share of the positive's score, in
    percent, that a negative's score must lie between."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90


def whole_vectors(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers: doubles where all scores fit, else Python integers."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    return rows


def exact_type(*matrices: np.ndarray) -> type:
    """A number type in which the inner products of all rows are exact."""
    most = max((np.abs(m).max(initial=0) for m in matrices), default=0)
    return float if most**2 * matrices[0].shape[1] < EXACT else object


@dataclass
class Anchors:
    """Anchors in tree order: each follows its ``parent`` (-1 for the first of a tree), at the distance
    ``edge``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_trees(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Link anchors, in sets of one or few labels, to minimum spanning trees."""
    by_label = np.lexsort((ids, labels))
    order, parents, edges = [], [], []
    for begin in range(0, len(ids), TREE_ANCHORS):
        rows = by_label[begin : begin + TREE_ANCHORS]
        points = vectors[rows].astype(float)
        near, link = np.full(len(rows), np.inf), np.full(len(rows), -1)
        place, left = np.zeros(len(rows), int), np.ones(len(rows), bool)
        for _ in rows:
            new = int(np.where(left, near, np.inf).argmin()) if len(order) > begin else 0
            new = new if left[new] else int(np.flatnonzero(left)[0])
            parents.append(-1 if link[new] < 0 else begin + place[link[new]])
            edges.append(near[new])
            place[new], left[new] = len(order) - begin, False
            order.append(rows[new])
            distance = np.linalg.norm(points - points[new], axis=1)
            closer = left & (distance < near)
            near[closer], link[closer] = distance[closer], new
    order = np.array(order, int)
    return Anchors(ids[order], labels[order], vectors[order], np.array(parents, int), np.array(edges))


def scored(
    anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
    window: Callable[[int], tuple[bool, float, float]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor, the vectors that may count for it, and their exact scores.

    ``window`` says of an anchor whether vectors of its own label count, or of others, and the
    lowest and highest score that do.
    """
    kind = exact_type(vectors, anchors.vectors)
    vectors, points = vectors.astype(kind), anchors.vectors.astype(kind)
    lengths = np.linalg.norm(vectors.astype(float), axis=1) * (1 + 1e-9)
    low, high = (np.empty((len(anchors.ids), len(ids))) for _ in range(2))
    for i, parent in enumerate(anchors.parent):
        same, least, most = window(i)
        counts = (labels == anchors.labels[i]) == same
        counts &= ids != anchors.ids[i]
        if parent < 0:
            scores = vectors @ points[i]
            low[i] = high[i] = scores.astype(float)
            rows = np.flatnonzero(counts & (low[i] >= least) & (low[i] <= most))
            yield i, rows, scores[rows]
            continue
        reach = anchors.edge[i] * lengths + 1
        low[i], high[i] = low[parent] - reach, high[parent] + reach
        rows = np.flatnonzero(counts & (high[i] >= least) & (low[i] <= most))
        scores = vectors[rows] @ points[i]
        low[i, rows] = high[i, rows] = scores.astype(float)
        yield i, rows, scores


class Best:
    """The first ``size`` rows by score, highest first, then by id."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if inside.any():
            scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.size:
                self.low = self.scores[-1]


def best_rows(vectors: DataFrame, anchors: Anchors, same: bool, lists: Callable[[int], list[Best]], size: int) -> DataFrame:
    """Rows of ``FOUND_SCHEMA``: for each anchor and each of its ``lists`` (``place``), the first ``size``
    vectors of its own or of other labels."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, [lists(i) for i in range(len(anchors.ids))]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = shared.value
        trees = [*np.flatnonzero(anchors.parent < 0).tolist(), len(anchors.ids)]

        def window(i: int) -> tuple[bool, float, float]:
            open_lists = [b for b in best[i] if b.low <= b.high]
            return same, min((b.low for b in open_lists), default=np.inf), max((b.high for b in open_lists), default=-np.inf)

        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(begin, BLOCK_VECTORS)
                ids, labels = (part.column(c).to_numpy() for c in (0, 1))
                rows = whole_vectors(part.column(2), anchors.vectors.shape[1])
                for a, b in zip(trees, trees[1:]):
                    tree = Anchors(
                        anchors.ids[a:b], anchors.labels[a:b],
                        np.pad(anchors.vectors[a:b], ((0, 0), (0, rows.shape[1] - anchors.vectors.shape[1]))),
                        np.where(anchors.parent[a:b] < 0, -1, anchors.parent[a:b] - a), anchors.edge[a:b],
                    )
                    for i, found, scores in scored(tree, ids, labels, rows, lambda i: window(a + i)):
                        for kept in best[a + i] if len(found) else ():
                            kept.add(scores, ids[found])
        out = [
            (anchor, place, int(score), row)
            for anchor, kept in zip(anchors.ids.tolist(), best)
            for place, b in enumerate(kept)
            for score, row in zip(b.scores.tolist(), b.ids.tolist())
        ]
        columns = list(zip(*out)) or [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "place", "score", "id"])

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(search, FOUND_SCHEMA)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(embeddings: DataFrame, every: int = 100, search: Search = Search()) -> DataFrame:
    """Hard negatives of all rows whose ``vec_id`` is divisible by ``every``: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1, for each positive), ``negative_id`` and both scores.

    An anchor's positives are the rows of its label with the highest scores, its negatives under a
    positive those of other labels with the highest scores inside the window. Of equal scores the
    smaller id comes first.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (square < MOST_SQUARE)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"
    )
    chosen = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id")
    chosen = stored(chosen.agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    sets = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    parts = []
    for part in range(sets):
        rows = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == part).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        points = whole_vectors(rows["embedding"].combine_chunks())
        anchors = spanning_trees(ids, labels, points)
        positives = best_rows(vectors, anchors, True, lambda i: [Best(search.positives)], search.positives).collect()
        windows = {i: [] for i in anchors.ids.tolist()}
        for row in sorted(positives, key=lambda r: r["rank"]):
            windows[row.anchor].append(row)

        def below(i: int) -> list[Best]:
            return [
                Best(search.negatives, -(-search.low * p.score // 100), search.high * p.score // 100)
                for p in windows[int(anchors.ids[i])]
            ]

        known = chosen.sparkSession.createDataFrame(
            [(p.anchor, p["rank"] - 1, p.id, p.score) for p in positives],
            "anchor long, place int, positive_id long, positive_score long",
        )
        found = best_rows(vectors, anchors, False, below, search.negatives).join(known, ["anchor", "place"])
        parts.append(found.select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ))
    if not parts:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return embeddings.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(stored(part, "hard-negatives"))
    return out
