"""Remove lines that many documents share, with levelled sorted runs of line hashes.

A run is a table of line hashes and the documents that hold them, bucketed and
sorted by hash.  Documents come in batches, the newest first:

1. A new batch is merge-joined with the runs.  Lines that the runs already have
   from enough later documents are repeats and go no further.
2. What is left becomes a run of its own.
3. Once a level has ``FAN_OUT`` runs, they are merged into one of the next level,
   so there are never more runs to join than levels, times ``FAN_OUT`` less one.

A run keeps ``least_docs`` documents of a line at most, however common it is.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wager_risk.llm.arrays import CODES, FOLDED_CODES, SPACE, SpanHasher, mix, text_blocks
from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

LEAST_CHARACTERS = 20
LEAST_DOCS = 3
BATCHES = 4
FAN_OUT = 2
#: Text whose lines share a bucket of the runs.
BUCKET_TEXT_BYTES = 256 << 20

#: Codes of a second hash, which takes line hashes to 128 bits.
_LOW_CODES = np.random.default_rng(20240301).permutation(CODES)
_LOW_CODES[65:91] = _LOW_CODES[97:123]
_KEY = ["high", "low"]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and document row of each line of a block; an empty document has one empty line."""
    newline = np.flatnonzero(data == 10)
    first = np.arange(len(offsets)) + np.searchsorted(newline, offsets)
    start, stop = (np.empty(first[-1], np.int64) for _ in range(2))
    opens, closes = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    opens[first[:-1]] = closes[first[1:] - 1] = True
    start[opens], start[~opens] = offsets[:-1], newline + 1
    stop[closes], stop[~closes] = offsets[1:], newline
    return start, stop, np.cumsum(opens) - 1


def _line_keys(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray, least_characters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines are long enough to be compared, and both hashes of each line.

    White space at the ends and the case of A-Z don't count.
    """
    solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, stop)
    left = np.where(b > a, solid[a], start)
    right = np.where(b > a, solid[b - 1] + 1, start)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    compared = characters[right] - characters[left] >= least_characters
    return compared, *(SpanHasher(data, codes).spans(left, right) for codes in (FOLDED_CODES, _LOW_CODES))


def _holders(batches: Iterator[pa.RecordBatch], least_characters: int, least_docs: int) -> Iterator[pa.RecordBatch]:
    """Each line hash of a document once.

    Within a batch of documents, those before the last ``least_docs`` that hold
    a line are repeats already, so a line that all documents have is no hot key.
    """
    for batch in batches:
        doc_ids, number = (batch.column(c).to_numpy() for c in ("doc_id", "batch"))
        parts = []
        for first, _, data, offsets in text_blocks(batch.column("text")):
            start, stop, row = _lines(data, offsets)
            compared, high, low = _line_keys(data, start, stop, least_characters)
            parts.append((first + row[compared], high[compared], low[compared]))
        row, high, low = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, t) for t in "lLL")
        doc = doc_ids[row]
        order = np.lexsort((~doc, low, high))  # ~x orders integers downwards
        row, high, low, doc = row[order], high[order], low[order], doc[order]
        new_key = np.ones(len(doc), bool)
        new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new = new_key.copy()
        new[1:] |= doc[1:] != doc[:-1]
        rank = np.cumsum(new)
        rank -= rank[np.flatnonzero(new_key)][np.cumsum(new_key) - 1] - 1 if len(rank) else 0
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc[new]),
                pa.array(number[row[new]]),
                pa.array(high[new].view(np.int64)),
                pa.array(low[new].view(np.int64)),
                pa.array(rank[new] > least_docs),
            ],
            ["doc_id", "batch", "high", "low", "repeat"],
        )


class LineRuns:
    """Sorted runs of line hashes in levels.

    Each batch must hold earlier documents (smaller ids) than those before it.
    A row's ``rank`` counts the documents with its line from the latest on.
    """

    def __init__(self, store: TableStore, buckets: int, least_docs: int = LEAST_DOCS):
        self.store, self.buckets, self.least_docs = store, buckets, least_docs
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []
        self.names: list[str] = []

    def _write(self, rows: DataFrame) -> DataFrame:
        """Write rows as a run; those of rank ``least_docs + 1`` and up lie in a folder of their own."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.select("high", "low", "doc_id", "rank", (F.col("rank") > self.least_docs).alias("repeat"))
            .repartition(self.buckets, *_KEY)
            .write.option("path", f"{self.store.root}/{name}")
            .partitionBy("repeat")
            .bucketBy(self.buckets, *_KEY)
            .sortBy(*_KEY)
            .saveAsTable(name)
        )
        self.names.append(name)
        return self.store.spark.table(name)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Compare a batch (``doc_id``, ``high``, ``low``) with the runs and add it as a run."""
        order = Window.partitionBy(*_KEY).orderBy(F.desc("doc_id"))
        ranked = lines.repartition(self.buckets, *_KEY).withColumn("own_rank", F.dense_rank().over(order))
        held = [F.lit(0)]
        for n, run in enumerate(self.runs()):
            ranked = ranked.join(run.groupBy(*_KEY).agg(F.max("rank").alias(f"held_{n}")), _KEY, "left")
            held.append(F.coalesce(F.col(f"held_{n}"), F.lit(0)))
        later = F.greatest(*held) if len(held) > 1 else held[0]
        table = self._write(ranked.select("high", "low", "doc_id", (F.col("own_rank") + later).alias("rank")))
        self.repeats.append(table.where("repeat"))
        self._push(table.where("NOT repeat"), 0)

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_OUT:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionAll(other)
            self.levels[level] = []
            self._push(self._write(merged).where("NOT repeat"), level + 1)

    def repeated(self) -> DataFrame:
        """``doc_id``, ``high`` and ``low`` of every line that goes."""
        rows = self.runs()[0]
        for run in self.runs()[1:]:
            rows = rows.unionAll(run)
        common = rows.where(F.col("rank") == self.least_docs).select(*_KEY).distinct()
        out = rows.where("rank > 1").join(common, _KEY, "left_semi").select("doc_id", *_KEY)
        for rows in self.repeats:
            out = out.unionAll(rows.select("doc_id", *_KEY))
        return out

    def forget(self) -> None:
        """Take the runs out of the session's catalog; their files stay."""
        for name in self.names:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _without_lines(batches: Iterator[pa.RecordBatch], least_characters: int) -> Iterator[pa.RecordBatch]:
    """Take the listed lines out of each document."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            start, stop, row = _lines(data, offsets)
            gone = np.zeros(len(start), bool)
            rows = batch.slice(first, end - first)
            listed = rows.column("highs")
            if listed.null_count < len(listed):
                of = np.repeat(np.arange(len(rows)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                high, low = (rows.column(c).flatten().to_numpy().view(np.uint64) for c in ("highs", "lows"))
                place = high + mix(of.astype(np.uint64))
                order = np.argsort(place)
                place, low, of = place[order], low[order], of[order]
                compared, own_high, own_low = _line_keys(data, start, stop, least_characters)
                own = own_high + mix(row.astype(np.uint64))
                at = np.minimum(np.searchsorted(place, own), len(place) - 1)
                gone = compared & (place[at] == own) & (low[at] == own_low) & (of[at] == row)
            # Every line but a document's first owns the newline before it, and so does the first one that stays.
            opens = np.ones(len(row), bool)
            opens[1:] = row[1:] != row[:-1]
            stays = np.flatnonzero(~gone)
            leads = np.zeros(len(row), bool)
            leads[stays[np.r_[True, row[stays][1:] != row[stays][:-1]]] if len(stays) else stays] = True
            edges = np.zeros(len(data) + 1, np.int32)
            cut = (gone | leads) & ~opens
            np.add.at(edges, start[cut] - 1, 1)
            np.add.at(edges, start[cut], -1)
            np.add.at(edges, start[gone], 1)
            np.add.at(edges, stop[gone], -1)
            kept = np.cumsum(edges[:-1]) == 0
            at = np.concatenate([[0], np.cumsum(kept)])[offsets]
            text = data[kept].tobytes()
            sums = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            count = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.bincount(row, minlength=count)),
                    pa.array(np.bincount(row[gone], minlength=count)),
                    pa.array(sums, pa.string()),
                    pa.LargeStringArray.from_buffers(count, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(text)).cast(pa.string()),
                ],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256", "text"],
            )


def drop_common_lines(
    docs: DataFrame,
    store: TableStore,
    least_characters: int = LEAST_CHARACTERS,
    least_docs: int = LEAST_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """Drop each line that ``least_docs`` documents hold from all but the last of them.

    Lines are compared without white space at their ends and without the case of
    A-Z; those of fewer than ``least_characters`` characters always stay.  The last
    document is the one with the largest ``doc_id``.  Returns ``doc_id``,
    ``n_lines``, ``n_dropped``, ``kept_sha256`` and ``text`` (what is left) for
    every row.

    A NULL text is one empty line.  Rows without an id stay whole and aren't
    compared.  Rows with the same id count as one document and lose the same
    lines.  Runs are written to ``store``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    shares = F.array(*(F.lit(n / batches) for n in range(batches)))
    total, bounds = named.agg(F.sum(F.octet_length("text")), F.percentile_approx("doc_id", shares)).first()
    total, bounds = total or 0, sorted(set(bounds or []))[1:]
    number = F.lit(0)
    for bound in bounds:
        number = number + (F.col("doc_id") <= bound).cast("int")
    lines = store.write_version(
        named.withColumn("batch", number).mapInArrow(
            lambda b: _holders(b, least_characters, least_docs),
            "doc_id long, batch int, high long, low long, repeat boolean",
        ),
        "lines",
        partition_by=["batch"],
    )
    runs = LineRuns(store, max(8, math.ceil(total / BUCKET_TEXT_BYTES)), least_docs)
    for n in range(len(bounds) + 1):
        runs.add(lines.where((F.col("batch") == n) & ~F.col("repeat")).drop("batch", "repeat"))
    repeated = runs.repeated().unionAll(lines.where("repeat").select("doc_id", *_KEY))
    repeated = store.write_version(repeated, "repeated_lines")
    runs.forget()
    by_document = repeated.groupBy("doc_id").agg(F.collect_list("high").alias("highs"), F.collect_list("low").alias("lows"))
    return docs.join(by_document, "doc_id", "left").mapInArrow(
        lambda b: _without_lines(b, least_characters),
        "doc_id long, n_lines long, n_dropped long, kept_sha256 string, text string",
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the checksum of what is left."""
    store = TableStore(spark, namespace(spark, folder, "line_runs"))
    return drop_common_lines(read_table(spark, folder, "documents"), store).drop("text")
