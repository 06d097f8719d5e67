"""Token ids in Parquet files that can be read in part.

Every document is a row: its id, its number of tokens and a list column of
token ids.  Ids are dictionary-encoded; row groups and pages are kept small
enough that the page index lets a reader fetch a range of documents, or the
counts without the tokens.  Rows are in ascending document order across files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wager_risk.llm.arrays import SPACE, text_blocks
from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

END_ID = 2
#: Parquet writer settings: 64 MB row groups and 256 KB pages, each page with its index entry.
FILE_SETTINGS = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}
SCHEMA = "doc_id long, ids array<int>, n_tokens long, file int, start_in_file long"


#: Text that is encoded in one piece.
PIECE_BYTES = 4 << 20
#: A-Z as a-z, letters and digits, and the marks that never belong to the word before them.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) != "'" for c in range(256)])


class _Places(dict):
    """Numbers new keys in order of appearance."""

    def __missing__(self, key: bytes) -> int:
        self[key] = place = len(self)
        return place


@dataclass
class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    For tokenizers that fold case, drop white space and never join across it,
    the ids of a text are those of its words in a row.  A mark after a letter or
    digit begins a word of its own to them, so it does here too.
    ``most_words`` bounds the memory, which keeps the words met first: the
    frequent ones.
    """

    path: str
    most_words: int = 500_000
    places: _Places = field(default_factory=_Places)

    def __post_init__(self) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(self.path)
        self.ids, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _forget_last(self) -> None:
        """Drop the words beyond ``most_words``."""
        while len(self.places) > self.most_words:
            self.places.popitem()
        self.stops = self.stops[: len(self.places) + 1]
        self.ids = self.ids[: self.stops[-1]]

    @staticmethod
    def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The words of a block of texts in a row, and how many each text has."""
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        if b"<|" not in data.tobytes():  # special tokens, such as <|endoftext|>, count in lower case only
            data = _LOWER[data]
            cut[1:-1] |= _WORD[data[:-1]] & _MARK[data[1:]]
        cut, space = cut[:-1], SPACE[data]
        begins = ~space & (cut | np.concatenate([[True], space[:-1]]))[: len(data)]
        counts = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
        return np.insert(data, np.flatnonzero(cut), 32).tobytes().split(), counts

    def _learn(self, new: list[bytes]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum())])
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts in a row, each with ``end_id`` after it, and where each starts."""
        self._forget_last()
        known = len(self.places)
        words, counts = self._split(data, offsets)
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if len(self.places) > known:
            self._learn(list(islice(reversed(self.places), len(self.places) - known))[::-1])
        start, length = self.stops[place], np.diff(self.stops)[place]
        before = np.concatenate([[0], np.cumsum(length)])
        text_start = before[np.concatenate([[0], np.cumsum(counts)])] + np.arange(len(offsets))
        out = np.full(text_start[-1], end_id, np.int32)
        inside = np.ones(len(out), bool)
        inside[text_start[1:] - 1] = False
        out[inside] = self.ids[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        return out, text_start


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every row of ``docs`` in ascending ``doc_id`` order.

    NULL and empty texts have the end id only; repeated rows are each encoded.
    ``file`` numbers the partition, and ``start_in_file`` counts the ids before
    a document in it.  Texts, which are smaller than their ids, are what moves.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, file, start = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text"), PIECE_BYTES):
                part = batch.slice(first, end - first)
                ids, at = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids)),
                        pa.array(np.diff(at)),
                        pa.array(np.full(len(part), file, np.int32)),
                        pa.array(at[:-1] + start),
                    ],
                    ["doc_id", "ids", "n_tokens", "file", "start_in_file"],
                )
                start += int(at[-1])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, SCHEMA)
    )


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    encode_documents(docs, tokenizer_path).write.options(**FILE_SETTINGS).parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``start`` (ids of all documents before); token pages aren't read."""
    rows = spark.read.parquet(path).drop("ids")
    return _with_start(rows, rows)


def _with_start(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ids in all earlier files to ``start_in_file``, from a table with one row per file."""
    totals = counts.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_file")).alias("start")
    return rows.join(F.broadcast(before), "file").select("*", start).drop("file", "before", "start_in_file")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_counts``, with the crc32 of each document's ids as 4-byte little-endian numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            names = ["doc_id", "n_tokens", "file", "start_in_file"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"]
            )

    rows = spark.read.parquet(path)
    sums = rows.mapInArrow(check, "doc_id long, n_tokens long, file int, start_in_file long, ids_crc32 long")
    return _with_start(sums, rows)


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents into token files and describe each from what the files hold."""
    path = TableStore(spark, namespace(spark, folder)).next_version_path("token_files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path, path)
    return read_token_checksums(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
