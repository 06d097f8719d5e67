"""Groups of documents with nearly the same n-grams: an exact Jaccard join.

Two documents are linked if the sets of their word n-grams overlap enough
(Jaccard similarity).  Links are found by rare-first prefix filtering:

1. Documents with equal sets become one class.
2. N-grams are ordered from rare to frequent.  Linked sets share an n-gram
   among the first ``size - ceil(least * size) + 1`` of each, so only these
   prefixes are joined.  N-grams that the same classes share count once.
3. In each list of classes with a common prefix n-gram, a pair has to pass
   the length filter, the positional filter (what can follow the shared n-gram)
   and the suffix filter: sets are split into parts by hash, and parts of unequal
   size must differ.
4. Pairs that pass are verified on whole texts, each pair once.

Groups of thousands of near copies would have millions of linked pairs.  Their
members only need to be connected, so the most similar pairs that could connect
a list (a spanning forest) are verified first.  Then all pairs that pass
the filters and still lie in different components are verified.  No link
between components is missed, and no list is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wager_risk.llm.arrays import FOLDED_CODES, SPACE, mix, shingles, text_blocks, words
from wager_risk.llm.components import connected_components
from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

#: Sets are described by how many n-grams fall in each part; a full part may hold more.
PARTS, FULL = 128, 255
FREQUENCY_CELLS = 1 << 18
#: Longer lists are compared block by block, in tasks of their own.
LIST_BLOCK = 2048


@dataclass(frozen=True)
class Similarity:
    """Words in an n-gram, and the least Jaccard similarity of linked documents in percent."""

    words: int = 5
    least_percent: int = 80

    def least_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """N-grams that sets of these sizes must share at least."""
        return -(-self.least_percent * (a + b) // (100 + self.least_percent))


def block_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document of a block: rows in order, and sorted hashes in each.

    A document of fewer words has a single n-gram, its whole sequence.
    """
    found = words(data, offsets, SPACE, FOLDED_CODES)
    counts = np.bincount(found.row, minlength=len(offsets) - 1)
    hashes, rows = shingles(found.hash, found.row, size)
    for length in range(1, size):
        few = (counts == length)[found.row]
        if few.any():
            h, r = shingles(found.hash[few], found.row[few], length)
            hashes, rows = np.concatenate([hashes, mix(h + np.uint64(length))]), np.concatenate([rows, r])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], hashes[new]


def text_set(text: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return block_sets(data, np.array([0, len(data)]), size)[1]


def count_ngrams(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """How many documents have the n-grams of each of a fixed number of cells.

    All documents count.  Tasks add up their own documents, so a few hundred
    kilobytes leave each; the exact counts only matter for n-grams so frequent
    that they stand out of their cell.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                cells += np.bincount(
                    (block_sets(data, offsets, rule.words)[1] % np.uint64(FREQUENCY_CELLS)).astype(np.int64), minlength=FREQUENCY_CELLS
                )
        slices = cells.astype(np.int64).reshape(64, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(64), pa.int32()), pa.array([s.tobytes() for s in slices], pa.binary())], ["slice", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"]
        )

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    cells = np.zeros((64, FREQUENCY_CELLS // 64), np.int64)
    for r in rows:
        cells[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    return cells.ravel()


def describe(docs: DataFrame, frequency: np.ndarray, rule: Similarity) -> DataFrame:
    """For each document: size and signature of its set, prefix in rare-first order, and part sizes."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                count = end - first
                rows, hashes = block_sets(data, offsets, rule.words)
                size = np.bincount(rows, minlength=count)
                at = np.cumsum(size) - size
                signature = [np.zeros(count, np.uint64) for _ in range(2)]
                for s, salt in zip(signature, (1, 2)):
                    np.add.at(s, rows, mix(hashes ^ np.uint64(salt)))
                order = np.lexsort((hashes, shared.value[(hashes % np.uint64(FREQUENCY_CELLS)).astype(np.int64)], rows))
                length = size + rule.least_percent * size // -100 + 1
                length[size == 0] = 0
                chosen = hashes[order][np.arange(len(rows)) - at[rows] < length[rows]]
                part = (hashes >> np.uint64(32)) % np.uint64(PARTS)
                parts = np.bincount(rows * PARTS + part.astype(np.int64), minlength=count * PARTS).reshape(count, PARTS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end],
                        pa.array(size),
                        *(pa.array(s.view(np.int64)) for s in signature),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), pa.array(chosen.view(np.int64))),
                        pa.array([p.tobytes() for p in np.minimum(parts, FULL).astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "size", "signature", "signature_2", "prefix", "parts"],
                )

    schema = "doc_id long, size long, signature long, signature_2 long, prefix array<long>, parts binary"
    return docs.select("doc_id", "text").mapInArrow(build, schema)


def shared_lists(classes: DataFrame) -> DataFrame:
    """Classes that share prefix n-grams: ``list``, ``block``, ``other_block``, ``doc_id``, ``position``.

    N-grams with the same classes make one list, which keeps their first
    position in each.  A list of many classes is cut into blocks, and every two
    blocks meet in a group of their own.
    """
    sharing = Window.partitionBy("ngram")
    lists = (
        classes.select("doc_id", F.posexplode("prefix").alias("position", "ngram"))
        .select(
            "doc_id",
            "position",
            F.count("*").over(sharing).alias("members"),
            F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).over(sharing).alias("list"),
        )
        .where("members > 1")
        .groupBy("list", "members", "doc_id")
        .agg(F.min("position").alias("position"))
    )
    blocks = F.ceil(F.col("members") / LIST_BLOCK).cast("int")
    return (
        lists.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.xxhash64("list", "members", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            "doc_id",
            "position",
        )
    )


def _passing(size: np.ndarray, position: np.ndarray, parts: np.ndarray, one: int, rule: Similarity) -> np.ndarray:
    """Upper bound of each class's similarity with ``one``, or 0 where a filter rules a link out."""
    most = np.minimum(parts, parts[one]).sum(axis=1)
    if (parts[one] == FULL).any():
        most = np.minimum(size, size[one])
    most = np.minimum(most, np.minimum(size - position, size[one] - position[one]))
    enough = most >= rule.least_shared(size, size[one])
    return np.where(enough, most / (size + size[one] - most), 0.0)


def _group_pairs(size, position, parts, component, rule: Similarity, forest: bool) -> list[tuple[int, int]]:
    """Pairs of one group to verify: the most similar ones that connect it, or all between components."""
    pairs = []
    if not forest:
        for one in range(len(size)):
            good = (_passing(size, position, parts, one, rule) > 0) & (component != component[one])
            pairs += [(one, int(other)) for other in np.flatnonzero(good[:one])]
        return pairs
    # Grow a tree by the most similar outside class (Prim); start a new one when nothing passes.
    outside = np.ones(len(size), bool)
    best, partner, one = np.zeros(len(size)), np.zeros(len(size), int), 0
    for _ in range(len(size)):
        outside[one] = False
        similarity = _passing(size, position, parts, one, rule)
        closer = similarity > best
        best[closer], partner[closer] = similarity[closer], one
        one = int(np.argmax(np.where(outside, best, -1.0)))
        if outside[one] and best[one] > 0:
            pairs.append((int(partner[one]), one))
    return pairs


def candidate_pairs(groups: DataFrame, rule: Similarity, forest: bool) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` to verify, from rows of ``group`` with their classes' description."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs_of(rows: pa.Table) -> pa.RecordBatch:
            group, doc, size, position, component = (
                rows[c].to_numpy() for c in ("group", "doc_id", "size", "position", "component")
            )
            parts = np.frombuffer(b"".join(rows["parts"].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int32)
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            count = np.diff(np.append(first, len(group)))
            # Most groups are pairs; they are filtered all at once.
            a = first[(count == 2) & (component[first] != component[np.minimum(first + 1, len(group) - 1)])]
            b = a + 1
            most = np.where((parts[a] == FULL).any(axis=1), size[a], np.minimum(parts[a], parts[b]).sum(axis=1))
            most = np.minimum(most, np.minimum(size[a] - position[a], size[b] - position[b]))
            good = most >= rule.least_shared(size[a], size[b])
            found = [np.stack([a[good], b[good]], axis=1)]
            for at, n in zip(first[count > 2], count[count > 2]):
                own = slice(at, at + n)
                if len(np.unique(component[own])) > 1:
                    pairs = _group_pairs(size[own], position[own], parts[own], component[own], rule, forest)
                    found.append(np.array(pairs, int).reshape(-1, 2) + at)
            one, other = doc[np.concatenate(found)].T
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                waiting.append(batch)
                rows = pa.Table.from_batches(waiting).combine_chunks()
                group = rows["group"].to_numpy()
                cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
                if cut:
                    yield pairs_of(rows.slice(0, cut))
                waiting = rows.slice(cut).to_batches()
        if waiting:
            yield pairs_of(pa.Table.from_batches(waiting))

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long").distinct()


def verified(pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """Those of ``pairs`` whose texts are similar enough, counted on their whole sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for b, text, other_text in zip(*(batch.column(c).to_pylist() for c in ("b", "text_b", "text_a"))):
                if b != last:
                    last, own = b, text_set(_unpacked(text), rule.words)
                other = text_set(_unpacked(other_text), rule.words)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * shared >= rule.least_percent * (len(own) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.selectExpr("doc_id AS a", "text AS text_a"), "a")
    return with_a.join(texts.selectExpr("doc_id AS b", "text AS text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        check, "a long, b long"
    )


def _packed(docs: DataFrame) -> DataFrame:
    """Compress texts before they are shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            packed = [len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "text"])

    return docs.mapInArrow(pack, "doc_id long, text binary")


def _unpacked(text: bytes) -> bytes:
    return pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True)


def near_copies(docs: DataFrame, store: TableStore, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    The component is the smallest ``doc_id`` that links lead to, the document's
    own included.  Words are split at ASCII white space and compared without
    regard to A-Z case.  NULL, empty and wordless texts have no n-grams and are
    linked with nothing.  Repeated rows each get a row.  Ids should be unique;
    of one that has several texts, each row is placed by its own text, and links
    of either may join both.  A row without an id takes the component of its copies,
    if there are any.
    Intermediate results are written to ``store``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    described = store.write_version(describe(docs, count_ngrams(docs, rule), rule), "sets")
    filled = described.where("size > 0 AND doc_id IS NOT NULL")
    key = ["size", "signature", "signature_2"]
    classes = filled.groupBy(*key).agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"), F.first("parts").alias("parts")
    )
    classes = store.write_version(classes, "classes")
    groups = store.write_version(
        shared_lists(classes).join(classes.select("doc_id", "size", "parts"), "doc_id"), "groups"
    )
    forest = store.write_version(
        candidate_pairs(groups.withColumn("component", F.col("doc_id")), rule, forest=True), "pairs"
    )
    active = forest.selectExpr("a AS doc_id").unionAll(forest.selectExpr("b AS doc_id")).distinct()
    named = docs.where("doc_id IS NOT NULL AND text <> ''")
    texts = store.write_version(_packed(named).join(active, "doc_id", "left_semi"), "texts")
    links = verified(forest, texts, rule)
    stars = connected_components(links)
    between = groups.join(active, "doc_id", "left_semi").join(stars.withColumnRenamed("member", "doc_id"), "doc_id", "left")
    rest = candidate_pairs(between.withColumn("component", F.coalesce("centre", "doc_id")), rule, forest=False)
    more = verified(rest, texts, rule)
    stars = connected_components(stars.selectExpr("member AS a", "centre AS b").unionAll(more))
    members = described.join(classes.select(*key, F.col("doc_id").alias("class")), key, "left")
    return members.join(stars, members["class"] == stars["member"], "left").select(
        members["doc_id"], F.col("size").alias("n_shingles"), F.coalesce("centre", "class", members["doc_id"]).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, store: TableStore, rule: Similarity = Similarity()) -> DataFrame:
    """``docs``, with its columns, without all but the first document of each group of near copies.

    The first is the one with the smallest ``doc_id``.  Of rows that repeat both
    id and text one stays.  Texts without words are in no group and stay.
    """
    later = near_copies(docs, store, rule).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select("*", F.xxhash64("text").alias("_text"))
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text").select(*docs.columns)


def near_copy_groups(spark: SparkSession, folder: str, rule: Similarity = Similarity(words=3, least_percent=90)) -> DataFrame:
    """Component of every document of a folder."""
    store = TableStore(spark, namespace(spark, folder, "near copies"))
    return near_copies(read_table(spark, folder, "documents").select("doc_id", "text"), store, rule)
