"""Language identification with naive Bayes over character n-grams.

Character n-grams are hashed into a fixed number of buckets.  Training counts
the buckets per language over every labelled document, with one small matrix
per task, and turns the sums into a matrix of log-probabilities.  The matrix
(languages x buckets, a few megabytes) is broadcast and documents are scored
in Arrow batches: a sparse matrix of bucket counts per document times the
log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.llm.arrays import character_ngrams, text_blocks
from wager_risk.llm.tables import read_table

UNDETERMINED = "und"
#: Hold a document out of training if crc32 of its id, as text, leaves this remainder.
FOLDS, HELD_OUT_FOLD = 4, 2
#: Numbers, keys and checksums say nothing about the language around them.
CODES = r"[A-Za-z0-9]*[0-9][A-Za-z0-9]*"
#: The mean log-probability of a text with n n-grams strays by about this over the root of n.
SHORT_TEXT_SPREAD = 8.0
#: A text may be this much less typical than all but a hundredth of the held-out ones.
TYPICAL_SHARE, TYPICAL_MARGIN = 0.01, 1.0


@dataclass(frozen=True)
class NgramSpace:
    """Which character n-grams are counted, and in how many buckets."""

    sizes: tuple[int, ...] = (1, 2, 3)
    buckets: int = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # buckets x languages
    space: NgramSpace
    least_typical: np.ndarray | None = None  # by language; without it no text is too strange


def _ngrams(texts: pa.Array, space: NgramSpace) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of a column in lower case, block by block, with the row of each."""
    for first, end, data, offsets in text_blocks(pc.utf8_lower(texts)):
        buckets, rows = character_ngrams(data, offsets, space.sizes, space.buckets)
        yield first, end, buckets, rows


def _small(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that copies of their texts take little memory."""
    for batch in batches:
        yield from (batch.slice(first, rows) for first in range(0, len(batch), rows))


def train(labelled: DataFrame, space: NgramSpace = NgramSpace()) -> LanguageModel:
    """Fit the model on the rows of ``labelled`` (``text``, ``lang``) that have both.

    Every row counts.  Each task adds its rows up in one count matrix per
    language it meets, so the shuffle carries a matrix per task and language,
    not n-grams, and the driver receives one matrix per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list] = {}
        for batch in _small(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, end, buckets, rows in _ngrams(batch.column("text"), space):
                block = langs[first:end]
                for lang in set(block):
                    of_lang = block == lang
                    entry = seen.setdefault(lang, [0, np.zeros(space.buckets, np.int64)])
                    entry[0] += int(of_lang.sum())
                    entry[1] += np.bincount(buckets[of_lang[rows]], minlength=space.buckets)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([str(k) for k in seen], pa.string()),
                pa.array([v[0] for v in seen.values()], pa.int64()),
                pa.array([v[1].tobytes() for v in seen.values()], pa.binary()),
            ],
            ["lang", "documents", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_sums(batches, space.buckets)

    partial = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", F.col("lang").cast("string").alias("lang"))
        .mapInArrow(count, "lang string, documents long, counts binary")
    )
    sums = partial.repartition("lang").mapInArrow(add, partial.schema).collect()
    rows = sorted(sums, key=lambda r: r["lang"])
    if not rows:
        return LanguageModel([], np.zeros(0), np.zeros((space.buckets, 0)), space)
    counts = np.stack([np.frombuffer(r["counts"], np.int64) for r in rows], axis=1) + 0.5
    documents = np.array([r["documents"] for r in rows], float)
    return LanguageModel(
        [r["lang"] for r in rows], np.log(documents / documents.sum()), np.log(counts / counts.sum(axis=0)), space
    )


def count_sums(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Add up the count matrices of each language in a partition, one at a time."""
    sums: dict[str, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            entry = sums.setdefault(row["lang"], [0, np.zeros(buckets, np.int64)])
            entry[0] += row["documents"]
            entry[1] += np.frombuffer(row["counts"], np.int64)
    for lang, (documents, counts) in sums.items():
        yield pa.RecordBatch.from_pylist([{"lang": lang, "documents": documents, "counts": counts.tobytes()}])


def train_with_limits(labelled: DataFrame, space: NgramSpace = NgramSpace()) -> LanguageModel:
    """``train``, and learn how typical a text of each language is at least.

    The limits come from documents that a first model hasn't seen (``doc_id``
    decides) and puts in the right language.  A language without any takes the
    lowest limit of the others.
    """
    unseen = held_out(F.col("doc_id"))
    first = train(labelled.where(~unseen), space)
    model = train(labelled, space)
    shared = labelled.sparkSession.sparkContext.broadcast(first)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            best, _, typical = score_texts(without_codes(batch.column("text")), shared.value)
            right = (best == np.array(batch.column("lang").to_pylist(), object)) & (best != UNDETERMINED)
            yield pa.RecordBatch.from_arrays([pa.array(best[right], pa.string()), pa.array(typical[right])], ["lang", "typical"])

    rows = (
        labelled.where(unseen & F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", F.col("lang").cast("string").alias("lang"))
        .mapInArrow(measure, "lang string, typical double")
        .groupBy("lang")
        .agg(F.percentile_approx("typical", TYPICAL_SHARE).alias("low"))
        .collect()
    )
    limits = {r["lang"]: r["low"] - TYPICAL_MARGIN for r in rows}
    lowest = min(limits.values(), default=-np.inf)
    return replace(model, least_typical=np.array([limits.get(lang, lowest) for lang in model.languages]))


def without_codes(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, CODES, " ")


def score_texts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Most probable language of each text, its posterior probability, and how typical the text is of it.

    The posterior only compares the languages, and nears 1 for any long text.
    How typical a text is doesn't depend on its length: it is the mean
    log-probability of its n-grams, plus what a short text may stray.
    """
    best = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    typical = np.full(len(texts), -np.inf)
    if not model.languages:
        return best, score, typical
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    for first, end, buckets, rows in _ngrams(texts, model.space):
        logs = np.stack(
            [np.bincount(rows, weights[buckets], minlength=end - first) for weights in model.log_probability.T], axis=1
        )
        count = np.maximum(np.bincount(rows, minlength=end - first), 1)
        mean = logs / count[:, None]
        logs += model.log_prior
        top = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        found = letters[first:end]
        best[first:end][found] = np.array(model.languages, object)[top[found]]
        score[first:end][found] = share[found]
        typical[first:end][found] = (mean[np.arange(len(top)), top] + SHORT_TEXT_SPREAD / np.sqrt(count))[found]
    return best, score, typical


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    A NULL text, or one without a letter, is ``und`` with score 0, and so is
    every text if the model was trained on no rows.  Repeated rows are each
    scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, _ = score_texts(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is clear.

    Rejects texts that are ``und``, score below ``least_score`` or are less
    typical of their language than the model's limit, such as random letters and
    languages that the model doesn't know.  Words with digits don't count, so a
    text of nothing else is rejected.  A model that was trained on no rows
    rejects nothing.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limits = {} if model.least_typical is None else dict(zip(model.languages, model.least_typical))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            best, score, typical = score_texts(without_codes(batch.column("text")), shared.value)
            limit = np.array([limits.get(lang, -np.inf) for lang in best])
            yield batch.filter(pa.array((best != UNDETERMINED) & (score >= least_score) & (typical >= limit)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id) -> Column:
    """Whether a document is kept out of training, decided by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from a model of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
