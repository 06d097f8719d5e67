"""Benchmark decontamination: short test items found inside long documents.

Containment search with MinHash, partitioned by item size.  An item is the set
of its word shingles, and its signature holds the smallest shingle hashes.  How
many it holds is set per size class, so that a document can't contain the wanted
share of the item's shingles without containing one from the signature:

    signature length = (1 - least share) * largest size in the class + 1

Every candidate that a signature finds is then verified by counting which of
the item's shingles the document really has.  Documents are never shuffled.
The benchmark is sent to the tasks in blocks of bounded size, one scan each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.llm.arrays import FOLDED_CODES, NOT_ALPHANUMERIC, Words, shingles, text_blocks, words
from wager_risk.llm.tables import read_table

#: Most bytes of item text in one broadcast block.
ITEM_BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22


@dataclass(frozen=True)
class Containment:
    """Shingle length in words, and the share of an item that makes a match."""

    shingle_words: int = 5
    least_share: float = 0.8


@dataclass(frozen=True)
class ItemIndex:
    """Shingles of a block of items; each shingle lists the items that have it."""

    item_ids: pa.Array  # of long, with NULLs
    sizes: np.ndarray  # distinct shingles of each item
    short: np.ndarray  # which items have fewer words than a shingle
    lengths: list[int]  # words in a shingle: fewer than usual for very short items
    hashes: np.ndarray  # all shingles, sorted
    first: np.ndarray  # where the items of each shingle start in the next two
    items: np.ndarray
    in_signature: np.ndarray
    quick: np.ndarray  # which low bits of a hash occur at all


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return words(data, offsets, NOT_ALPHANUMERIC, FOLDED_CODES)


def build_index(item_ids: list[int | None], texts: list[str | None], rule: Containment = Containment()) -> ItemIndex:
    """Index items; those without a word are left out, as they match nothing."""
    hashes, items, lengths, short = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set(), np.zeros(len(texts), bool)
    for first, end, data, offsets in text_blocks(pa.array(texts, pa.string())):
        found = _words(data, offsets)
        counts = np.bincount(found.row, minlength=end - first)
        short[first:end] = counts < rule.shingle_words
        for length in range(1, rule.shingle_words + 1):
            own = counts == length if length < rule.shingle_words else counts >= length
            if own.any():
                lengths.add(length)
                chosen = own[found.row]
                h, row = shingles(found.hash[chosen], found.row[chosen], length)
                hashes.append(h)
                items.append(row + first)
    pairs = np.unique(np.rec.fromarrays([np.concatenate(items), np.concatenate(hashes)], names="item,hash"))
    item, hashed = pairs["item"].astype(np.int64), pairs["hash"]
    sizes = np.bincount(item, minlength=len(texts))
    # Size classes double: 1, 2-3, 4-7, ...  Pairs are sorted, so the rank within an item is the MinHash rank.
    largest = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)) - 1
    signature = np.floor((1 - rule.least_share) * largest + 1e-9) + 1
    rank = np.arange(len(item)) - (np.cumsum(sizes) - sizes)[item]
    order = np.argsort(hashed, kind="stable")
    distinct, first = np.unique(hashed[order], return_index=True)
    quick = np.zeros(1 << _FILTER_BITS, bool)
    quick[distinct & np.uint64(len(quick) - 1)] = True
    return ItemIndex(
        pa.array(item_ids, pa.int64()), sizes, short, sorted(lengths), distinct, np.append(first, len(order)),
        item[order], (rank < signature[item])[order], quick,
    )


def block_matches(data: np.ndarray, offsets: np.ndarray, index: ItemIndex, rule: Containment) -> np.ndarray:
    """Rows of (document row, item, shared shingles) for one block of documents."""
    found = _words(data, offsets)
    seen = []
    for length in index.lengths:
        hashes, rows = shingles(found.hash, found.row, length)
        near = np.flatnonzero(index.quick[hashes & np.uint64(len(index.quick) - 1)])
        at = np.searchsorted(index.hashes, hashes[near])
        hit = index.hashes[np.minimum(at, len(index.hashes) - 1)] == hashes[near]
        seen.append(np.stack([rows[near][hit], at[hit]], axis=1))
    if not seen:
        return np.zeros((0, 3), np.int64)
    row, shingle = np.unique(np.concatenate(seen), axis=0).T
    counts = index.first[shingle + 1] - index.first[shingle]
    entry = np.repeat(index.first[shingle] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    pair = np.repeat(row, counts) * len(index.sizes) + index.items[entry]
    pair, place = np.unique(pair, return_inverse=True)
    candidate = np.bincount(place, index.in_signature[entry], minlength=len(pair)) > 0
    shared = np.bincount(place, minlength=len(pair))
    row, item = np.divmod(pair, len(index.sizes))
    match = candidate & (shared >= rule.least_share * index.sizes[item] - 1e-9)
    return np.stack([row, item, shared], axis=1)[match]


def item_indexes(items: DataFrame, rule: Containment = Containment()) -> Iterator[ItemIndex]:
    """Indexes of all ``items`` (``item_id``, ``text``), each small enough to broadcast."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = math.ceil(total / ITEM_BLOCK_BYTES)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.toArrow()
        yield build_index(rows["item_id"].to_pylist(), rows["text"].to_pylist(), rule)


def find_leaks(docs: DataFrame, items: DataFrame, rule: Containment = Containment()) -> DataFrame:
    """A row for each document and benchmark item that it contains.

    Columns: ``doc_id``, ``item_id``, ``n_shared`` and ``n_shingles`` (of the
    item) and ``containment``.  Words are runs of letters and digits, compared
    without regard to A-Z case.  An item shorter than a shingle counts as one
    shingle; NULL and wordless texts match nothing.  Items and documents without
    an id are searched like others and reported with NULL.  Repeated rows of
    either table each give their own rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").isNotNull())

    def search(index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in text_blocks(batch.column("text")):
                    row, item, count = block_matches(data, offsets, shared.value, rule).T
                    size = shared.value.sizes[item]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(row + first)),
                            shared.value.item_ids.take(pa.array(item)),
                            pa.array(count),
                            pa.array(size),
                            pa.array(count / np.maximum(size, 1)),
                        ],
                        ["doc_id", "item_id", "n_shared", "n_shingles", "containment"],
                    )

        return docs.mapInArrow(scan, schema)

    found = [search(index) for index in item_indexes(items, rule)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, items: DataFrame, rule: Containment = Containment(), short_items: bool = False) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item.

    Items with fewer words than a shingle, such as "Yes", occur in many texts by
    chance, so they drop a document only with ``short_items``.
    """
    spark = docs.sparkSession
    for index in item_indexes(items, rule):
        shared = spark.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for first, _, data, offsets in text_blocks(batch.column("text")):
                    row, item, _ = block_matches(data, offsets, shared.value, rule).T
                    keep[first + (row if short_items else row[~shared.value.short[item]])] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document of a folder."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
