"""Mine hard negatives: rows that resemble an anchor nearly as much as its positives do, under another label.

1. *Scores*: anchors are taken some thousands at a time and compared with all
   rows, block by block.  A first pass finds each anchor's positives; with their
   scores known, a second one passes on only negatives that can follow them.
2. *Secondary sort*: scores are shuffled by anchor and sorted by anchor,
   descending score and id.
3. *Windows*: one pass over the sorted rows opens a window at each positive and
   deals it the negatives that follow, until it is full or they score too low.
   No anchor's rows are gathered.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_risk.sources.store import TableStore

POSITIVES = 5
NEGATIVES = 5
#: The lowest score of a negative, as a percentage of the positive's.
LEAST_PERCENT = 80
#: Vector components are rounded down to this fraction, so that scores are whole numbers in any order of summation.
SCALE = 256
#: Anchors that are sent to all tasks at once.
ANCHORS = 16_384
#: Rows compared in one piece, and the scores that are held at a time.
BLOCK_ROWS = 1 << 16
SCORES = 1 << 22
_SCORES = "anchor_id long, score long, negative boolean, vec_id long"


@dataclass
class Vectors:
    """Ids, labels and whole-number vectors of equal length, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @cached_property
    def largest(self) -> int:
        return int(np.abs(self.values).max(initial=0))

    @cached_property
    def real(self) -> np.ndarray:
        return self.values.astype(np.float64)

    def where(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])

    def scores(self, others: Vectors) -> np.ndarray:
        """Inner product of each vector with each of the others."""
        if self.largest * others.largest * self.values.shape[1] < 1 << 53:  # exact in floating point, which is faster
            return (self.real @ others.real.T).astype(np.int64)
        return self.values @ others.values.T


def _by_length(rows: pa.Table) -> dict[int, Vectors]:
    """Rows by the length of their vectors; only vectors of one length have a score."""
    rows = rows.combine_chunks().sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat, stops = vectors.flatten().to_numpy(), np.cumsum(lengths)
    out = {}
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        values = flat[(stops[at] - length)[:, None] + np.arange(length)]
        out[int(length)] = Vectors(rows["vec_id"].to_numpy()[at], rows["label"].to_numpy()[at], values)
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, Vectors]]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            yield _by_length(pa.Table.from_batches(waiting))
            waiting = []
    if waiting:
        yield _by_length(pa.Table.from_batches(waiting))


def _score_table(found: list[tuple[int, np.ndarray, np.ndarray]], negative: bool) -> pa.RecordBatch:
    """Rows of ``_SCORES`` from (anchor, scores, ids)."""
    anchors = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
    scores, ids = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (1, 2))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors), pa.array(scores), pa.array(np.full(len(ids), negative)), pa.array(ids)],
        ["anchor_id", "score", "negative", "vec_id"],
    )


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the earlier first among equals."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        places = np.concatenate([above, equal[: count - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _positives(batches: Iterator[pa.RecordBatch], anchors: dict[int, Vectors], count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's own label in each block."""
    for block in _blocks(batches):
        for length, rows in block.items():
            if length not in anchors:
                continue
            for label in np.intersect1d(anchors[length].labels, rows.labels):
                own, others = (v.where(v.labels == label) for v in (anchors[length], rows))
                found = []
                step = max(1, SCORES // len(others.ids))
                for at in range(0, len(own.ids), step):
                    piece = own.where(slice(at, at + step))
                    for anchor, scores in zip(piece.ids, piece.scores(others)):
                        other = others.ids != anchor
                        best = _first(scores[other], count)
                        found.append((anchor, scores[other][best], others.ids[other][best]))
                yield _score_table(found, False)


def _negatives(
    batches: Iterator[pa.RecordBatch], anchors: dict[int, Vectors], positives: dict[int, list[int]], count: int, least_percent: int
) -> Iterator[pa.RecordBatch]:
    """The rows of other labels in each block that can be among the first to follow one of the anchor's positives."""
    for block in _blocks(batches):
        for length, rows in block.items():
            if length not in anchors:
                continue
            own, found = anchors[length], []
            step = max(1, SCORES // len(rows.ids))
            for at in range(0, len(own.ids), step):
                piece = own.where(slice(at, at + step))
                for anchor, label, scores in zip(piece.ids, piece.labels, piece.scores(rows)):
                    if int(anchor) not in positives:
                        continue
                    tops = np.unique(positives[int(anchor)])
                    near = np.flatnonzero((scores <= tops[-1]) & (100 * scores >= least_percent * tops[0]) & (rows.labels != label))
                    near = near[np.lexsort((near, -scores[near]))]
                    values = scores[near]
                    places = np.searchsorted(-values, -tops)[:, None] + np.arange(count)
                    inside = places < len(values)
                    inside[inside] = (100 * values[places[inside]] >= least_percent * np.broadcast_to(tops[:, None], places.shape)[inside])
                    chosen = np.unique(places[inside])
                    found.append((anchor, values[chosen], rows.ids[near[chosen]]))
            yield _score_table(found, True)


def _windows(batches: Iterator[pa.RecordBatch], n_positives: int, n_negatives: int, least_percent: int) -> Iterator[pa.RecordBatch]:
    """Deal negatives to the positives before them; rows come by anchor and descending score, positives first among equals."""
    anchor, n_opened, windows = None, 0, []
    for batch in batches:
        out = []
        for own, score, negative, vec_id in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "vec_id"))):
            if own != anchor:
                anchor, n_opened, windows = own, 0, []
            if not negative:
                n_opened += 1
                if n_opened <= n_positives:
                    windows.append([vec_id, score, 0])
                continue
            windows = [w for w in windows if w[2] < n_negatives and 100 * score >= least_percent * w[1]]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], vec_id, window[1], score))
        columns = list(zip(*out)) or [()] * 6
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int32() if n == "rank" else pa.int64() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, of the rows that can be compared.

    Rows without an id, a label or a vector, or with a component that is NULL or
    not finite, can't.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    return rows.where(usable & ~F.coalesce(bad, F.lit(True))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector")
    )


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    store: TableStore,
    n_positives: int = POSITIVES,
    n_negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """Hard negatives for each positive of each anchor among ``rows`` (``vec_id``, ``embedding``, ``label``).

    An anchor's positives are the ``n_positives`` other rows of its label with
    the highest inner products.  A positive's negatives are the first
    ``n_negatives`` rows of other labels that score no more than it, and no less
    than ``least_percent`` of it.  Among equal scores the smaller id comes first.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows that ``whole_vectors`` leaves out take no part, and vectors of different
    lengths aren't compared.  Repeated rows are rows of their own, but a row
    never counts as another row of its own id, and of anchors with one id only
    the first (by label and vector) is used.  All rows are compared with all
    anchors; at most ``anchors_at_once`` of these pass through the driver together.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
    vectors = whole_vectors(rows)
    anchors = whole_vectors(rows.where("is_anchor")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors = anchors.select("vec_id", "first.*")
    groups = max(1, math.ceil(anchors.count() / anchors_at_once))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    scored = []
    for group in range(groups):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        own = spark.sparkContext.broadcast(_by_length(table))
        near = store.write_version(vectors.mapInArrow(lambda b, own=own: _positives(b, own.value, n_positives), _SCORES), "positives")
        best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_positives)
        found: dict[int, list[int]] = defaultdict(list)
        for anchor, score in best.select("anchor_id", "score").collect():
            found[anchor].append(score)
        tops = spark.sparkContext.broadcast(dict(found))
        far = vectors.mapInArrow(lambda b, own=own, tops=tops: _negatives(b, own.value, tops.value, n_negatives, least_percent), _SCORES)
        scored.append(near.unionAll(far))
    pairs = scored[0]
    for more in scored[1:]:
        pairs = pairs.unionAll(more)
    return (
        pairs.repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
        .mapInArrow(
            lambda b: _windows(b, n_positives, n_negatives, least_percent),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
