"""Quality rules: text statistics with fixed limits, then a trained classifier.

The classifier is a logistic regression over hashed word and character
n-grams.  An n-gram's feature value is its share of the document's n-grams, so
a document's score is a mean of weights and needs no sparse vectors.  It is
fitted on a bounded sample of labelled documents; a part of the sample that the
weights never saw calibrates the scores to probabilities (Platt scaling).
Documents are scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.llm.arrays import SpanHasher, character_ngrams, per_row, shingles, text_blocks, words
from wager_risk.llm.tables import read_table

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits on the statistics, and the classifier's features, sample and threshold."""

    least_words: int = 10
    most_repeat_percent: int = 20
    repeat_window: int = 5
    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (2, 3)
    buckets: int = 1 << 16
    #: At most so many labelled documents are used to fit the classifier.
    training_rows: int = 2000
    #: Every n-th of them only calibrates.
    calibration_share: int = 4
    least_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # of word buckets, then of character buckets
    slope: float
    offset: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -500, 500)))


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its row has an equal one, and whether an earlier one is equal."""
    order = np.lexsort((hashes, rows))  # stable: equal entries keep their text order
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    twice, later = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def block_statistics(data: np.ndarray, offsets: np.ndarray, window: int = 5) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS`` for each document of a block."""
    count = len(offsets) - 1
    found = words(data, offsets)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # Lines that have a word, compared as whole lines.
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    stop = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
    filled = np.searchsorted(found.start, stop) > np.searchsorted(found.start, start)
    start, stop = start[filled], stop[filled]
    line_row = np.searchsorted(offsets, start, side="right") - 1
    _, later = _repeated(line_row, SpanHasher(data).spans(start, stop))
    # Words covered by a window that the document holds twice or more.
    covered = np.zeros(len(found.row) + 1, np.int64)
    places = np.flatnonzero(found.row[: max(0, len(found.row) - window + 1)] == found.row[window - 1 :])
    hashes, rows = shingles(found.hash, found.row, window)
    places = places[_repeated(rows, hashes)[0]]
    np.add.at(covered, places, 1)
    np.add.at(covered, places + window, -1)
    return {
        "n_words": per_row(found.row, count),
        "word_chars": per_row(found.row, count, characters[found.stop] - characters[found.start]),
        "n_symbols": sums(SYMBOLS[data]),
        "n_dup_lines": per_row(line_row[later], count),
        "n_repeat_words": per_row(found.row[np.cumsum(covered)[:-1] > 0], count),
    }


def _features(data: np.ndarray, offsets: np.ndarray, rules: QualityRules) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and rows of the word n-grams, then of the character n-grams."""
    found = words(data, offsets)
    parts = [shingles(found.hash, found.row, size) for size in rules.word_sizes]
    yield (
        np.concatenate([h & np.uint64(rules.buckets - 1) for h, _ in parts]).astype(np.int64),
        np.concatenate([r for _, r in parts]),
    )
    buckets, rows = character_ngrams(data, offsets, rules.character_sizes, rules.buckets)
    yield buckets + rules.buckets, rows


def block_scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, rules: QualityRules) -> np.ndarray:
    """Sum of the mean weights of a document's word and character n-grams."""
    count = len(offsets) - 1
    score = np.zeros(count)
    for buckets, rows in _features(data, offsets, rules):
        score += per_row(rows, count, weights[buckets]) / np.maximum(per_row(rows, count), 1)
    return score


def train(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel:
    """Fit the classifier on at most ``rules.training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The sample is the
    labelled ids with the smallest hashes, so it is the same in every run and
    small enough to be sent to the tasks that scan the documents.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rules.training_rows)
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                entries = []
                for buckets, rows in _features(data, offsets, rules):
                    keys, counts = np.unique(rows.astype(np.int64) * (2 * rules.buckets) + buckets, return_counts=True)
                    rows, buckets = np.divmod(keys, 2 * rules.buckets)
                    entries.append((rows, buckets, counts / np.maximum(per_row(rows, end - first, counts), 1)[rows]))
                rows, buckets, shares = (np.concatenate(x) for x in zip(*entries))
                order = np.argsort(rows, kind="stable")
                at = np.searchsorted(rows[order], np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end],
                        batch.column("quality")[first:end],
                        pa.ListArray.from_arrays(at, pa.array(buckets[order], pa.int32())),
                        pa.ListArray.from_arrays(at, pa.array(shares[order], pa.float32())),
                    ],
                    ["doc_id", "quality", "buckets", "shares"],
                )

    rows = (
        docs.where(F.col("text").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(vectors, "doc_id long, quality int, buckets array<int>, shares array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(rows, rules)


def _fit(rows: pa.Table, rules: QualityRules) -> QualityModel:
    """Logistic regression by full-batch Adam on part of the rows, Platt scaling on the rest.

    With labels of one kind only, every document gets that kind's probability.
    """
    quality = rows["quality"].to_numpy().astype(float)
    weights = np.zeros(2 * rules.buckets)
    if len(set(quality)) < 2:
        return QualityModel(weights, 0.0, 20.0 if not len(quality) or quality[0] else -20.0)
    lengths = np.array([len(x) for x in rows["buckets"].to_numpy()])
    row = np.repeat(np.arange(len(quality)), lengths)
    bucket = np.concatenate(rows["buckets"].to_numpy())
    share = np.concatenate(rows["shares"].to_numpy()).astype(float)
    fitted = np.arange(len(quality)) % rules.calibration_share > 0
    # Rare kinds weigh as much as common ones.
    balance = np.where(quality > 0, 0.5 / max(quality[fitted].mean(), 1e-6), 0.5 / max(1 - quality[fitted].mean(), 1e-6))
    balance = np.where(fitted, balance, 0) / fitted.sum()
    mean, spread, bias = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for step in range(1, 101):
        score = np.bincount(row, share * weights[bucket], minlength=len(quality)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - quality)
        slope = np.bincount(bucket, share * error[row], minlength=len(weights)) + 1e-8 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights - 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
        bias -= 0.5 * error.sum()
    score = np.bincount(row, share * weights[bucket], minlength=len(quality))
    slope, offset = _platt(score[~fitted], quality[~fitted], bias)
    return QualityModel(weights, slope, offset)


def _platt(score: np.ndarray, quality: np.ndarray, bias: float) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton's method."""
    if len(set(quality)) < 2:
        return 1.0, bias
    good, bad = (quality > 0).sum(), (quality == 0).sum()
    target = np.where(quality > 0, (good + 1) / (good + 2), 1 / (bad + 2))  # never exactly 0 or 1
    scale = max(float(score.std()), 1e-9)
    x = np.stack([(score + bias) / scale, np.ones_like(score)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta), -2, 2)
    return float(beta[0] / scale), float(beta[0] * bias / scale + beta[1])


def apply_rules(docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics, probability and verdict for every row of ``docs``.

    A NULL or empty text has no words and fails the limits.  Repeated rows are
    each judged; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                counts = block_statistics(data, offsets, rules.repeat_window)
                counts = {k: v.astype(np.int64) for k, v in counts.items()}
                failed = (counts["n_words"] < rules.least_words) | (
                    100 * counts["n_repeat_words"] > rules.most_repeat_percent * counts["n_words"]
                )
                chance = shared.value.probability(block_scores(data, offsets, shared.value.weights, rules))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end],
                        *(pa.array(counts[name]) for name in STATISTICS),
                        pa.array(failed),
                        pa.array(~failed & (chance >= rules.least_probability)),
                        pa.array(chance),
                    ],
                    ["doc_id", *STATISTICS, "base_failed", "kept", "probability"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge,
        "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, kept boolean, probability double",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document with a classifier trained on the folder's labels."""
    docs = read_table(spark, folder, "documents")
    return apply_rules(docs, train(docs, read_table(spark, folder, "labels")))
