"""Remove passages that an earlier document already has, by prefix-free parsing.

A position is a trigger if the rolling hash of the ``TRIGGER`` bytes there is
the smallest of some window of ``least`` bytes.  Triggers depend on nearby text
alone, so equal passages are cut alike wherever they stand, and every window has
one.  The windows that share a trigger make a phrase:

1. *Parse*: each document becomes a row of phrases, each known by the hashes of
   its trigger and of its content.
2. *Dictionary*: equal phrases meet.  All but those of the earliest document
   are repeats from end to end; what is left is one copy of each phrase.
3. *Suffixes*: different phrases with the same trigger can still share
   windows, at the edges of a passage.  Their suffixes are sorted by their first
   ``least`` bytes.  Phrases overlap by that length less one, so this is the
   order of the whole corpus to that depth, and equal windows are neighbours.
   A trigger with very many windows isn't sorted in one place: its windows are
   spread by their own hashes, and equal ones meet.

Only phrases are compared, never all positions, and a phrase that many
documents share leaves each batch of documents once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.llm.arrays import SpanHasher, text_blocks
from wager_risk.llm.tables import read_table
from wager_risk.sources.store import TableStore, namespace

LEAST_BYTES = 50
TRIGGER = 16
#: Text whose phrases are compared in one piece.
BUCKET_TEXT_BYTES = 8 << 20
#: A trigger with more windows than this in its phrases has them spread over tasks.
TRIGGER_WINDOWS = 1 << 18
#: Windows of such triggers that are compared before they are shuffled.
SPREAD_WINDOWS = 1 << 19
#: Documents that are parsed together; some kilobytes each are held several times over.
PARSE_ROWS = 4096
_FOUND = "doc_id long, tag int, start int, stop int, trigger long, spread boolean, bucket int"
#: Hashes keep 48 bits each; phrases are equal if both are.
_PHRASE = np.dtype(
    [("trigger", "<u4"), ("trigger_end", "<u2"), ("content", "<u4"), ("content_end", "<u2")]
    + [("doc", "<i8"), ("tag", "<u2"), ("start", "<u4"), ("windows", "u1")]
)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if have < width else values


def parse(data: np.ndarray, offsets: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, ...]:
    """Phrases of a block: document row, start in it, number of windows, trigger and content hash."""
    if len(data) < least:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hasher = SpanHasher(data)
    trigger = _smallest(hasher.windows(TRIGGER), least - TRIGGER + 1)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = row[: len(trigger)] == row[least - 1 :]
    new = np.ones(len(trigger) + 1, bool)
    new[1:-1] = (trigger[1:] != trigger[:-1]) | (row[1 : len(trigger)] != row[: len(trigger) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    # A run of one repeated byte has one trigger throughout; long phrases are cut at fixed lengths.
    windows = np.diff(first)
    first = first[:-1]
    if (windows > 255).any():
        pieces = -(-windows // 255)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, windows = np.repeat(first, pieces) + 255 * piece, np.minimum(np.repeat(windows, pieces) - 255 * piece, 255)
    keep = whole[first]
    first, windows = first[keep], windows[keep]
    content = hasher.spans(first, first + windows + least - 1)
    return row[first].astype(np.int64), first - offsets[row[first]], windows, trigger[first], content


def _hash(phrases: np.ndarray, name: str) -> np.ndarray:
    return phrases[name].astype(np.uint64) << np.uint64(16) | phrases[f"{name}_end"]


def _earliest(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order by phrase and document; in it, where phrases begin and each row's earliest document."""
    trigger, content, doc = _hash(phrases, "trigger"), _hash(phrases, "content"), phrases["doc"]
    order = np.lexsort((doc, content, trigger))
    new = np.ones(len(order), bool)
    new[1:] = (trigger[order][1:] != trigger[order][:-1]) | (content[order][1:] != content[order][:-1])
    first = np.flatnonzero(new)
    return order, new, doc[order][first][np.cumsum(new) - 1]


def _parse_batches(batches: Iterator[pa.RecordBatch], buckets: int, least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of documents, packed by bucket of their trigger.

    Of phrases that are equal within a batch of documents only the earliest
    document's are compared with other batches; the rest are repeats already.
    """
    for batch in (whole.slice(first, PARSE_ROWS) for whole in batches for first in range(0, len(whole), PARSE_ROWS)):
        doc_ids, tags = (batch.column(c).to_numpy() for c in ("doc_id", "tag"))
        parts = []
        for first, _, data, offsets in text_blocks(batch.column("text")):
            row, start, windows, trigger, content = parse(data, offsets, least)
            part = np.zeros(len(row), _PHRASE)
            for name, value in (("trigger", trigger), ("content", content)):
                part[name], part[f"{name}_end"] = value >> np.uint64(16) & np.uint64(0xFFFFFFFF), value & np.uint64(0xFFFF)
            part["doc"], part["tag"], part["start"], part["windows"] = doc_ids[first + row], tags[first + row], start, windows
            parts.append(part)
        phrases = np.concatenate(parts) if parts else np.zeros(0, _PHRASE)
        order, _, earliest = _earliest(phrases)
        phrases = phrases[order]
        later = phrases["doc"] > earliest
        yield _found(phrases[later], least)
        phrases = phrases[~later]
        bucket = phrases["trigger_end"].astype(np.int64) * buckets >> 16
        order = np.lexsort((phrases["start"], phrases["doc"], bucket))
        phrases, bucket = phrases[order], bucket[order]
        at = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
        packed = [_pack(phrases[a:b]) for a, b in zip(at, np.append(at[1:], len(bucket)))]
        none = pa.nulls(len(at), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                none, *[pa.nulls(len(at), pa.int32())] * 3, none, pa.nulls(len(at), pa.bool_()),
                pa.array(bucket[at].astype(np.int32)), pa.array(packed, pa.binary()),
            ],
            ["doc_id", "tag", "start", "stop", "trigger", "spread", "bucket", "phrases"],
        )


def _pack(phrases: np.ndarray) -> bytes:
    """Compress phrases field by field and byte by byte: most high bytes are zero."""
    planes = (np.ascontiguousarray(phrases[name]).view(np.uint8).reshape(len(phrases), -1).T for name in _PHRASE.names)
    return len(phrases).to_bytes(8, "little") + pa.compress(np.concatenate(list(planes)).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    count, at = int.from_bytes(packed[:8], "little"), 0
    planes = np.frombuffer(pa.decompress(packed[8:], count * _PHRASE.itemsize, "zstd", asbytes=True), np.uint8).reshape(-1, count)
    phrases = np.zeros(count, _PHRASE)
    for name in _PHRASE.names:
        width = _PHRASE[name].itemsize
        phrases[name] = np.ascontiguousarray(planes[at : at + width].T).view(_PHRASE[name]).ravel()
        at += width
    return phrases


def _found(phrases: np.ndarray, least: int, spread: np.ndarray | None = None) -> pa.RecordBatch:
    """Byte spans of phrases: repeats, or with ``spread`` those whose suffixes are to be compared."""
    count = len(phrases)
    start = phrases["start"].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(phrases["doc"]),
            pa.array(phrases["tag"].astype(np.int32)),
            pa.array(start),
            pa.array(start + phrases["windows"] + np.int32(least - 1)),
            pa.nulls(count, pa.int64()) if spread is None else pa.array(_hash(phrases, "trigger").view(np.int64)),
            pa.nulls(count, pa.bool_()) if spread is None else pa.array(spread),
            pa.nulls(count, pa.int32()),
            pa.nulls(count, pa.binary()),
        ],
        ["doc_id", "tag", "start", "stop", "trigger", "spread", "bucket", "phrases"],
    )


def _compare_phrases(batches: Iterator[pa.RecordBatch], least: int, most: int) -> Iterator[pa.RecordBatch]:
    """Compare the phrases of one bucket after another; rows come sorted by bucket."""

    def compare(packed: list[bytes]) -> Iterator[pa.RecordBatch]:
        phrases = np.concatenate([_unpack(p) for p in packed])
        order, new, earliest = _earliest(phrases)
        phrases = phrases[order]
        later = phrases["doc"] > earliest
        yield _found(phrases[later], least)
        trigger = _hash(phrases, "trigger")
        first = np.r_[True, trigger[1:] != trigger[:-1]]
        group, first = np.cumsum(first) - 1, np.flatnonzero(first)
        several = np.bincount(group, new) > 1
        # With a single document behind all of a trigger's phrases there's nothing earlier.
        lowest, highest = np.minimum.reduceat(phrases["doc"], first), np.maximum.reduceat(phrases["doc"], first)
        left = ~later & (several & (lowest < highest))[group]
        spread = np.bincount(group, phrases["windows"] * left) > most
        yield _found(phrases[left], least, spread[group[left]])

    current, packed = None, []
    for batch in batches:
        settled = batch.filter(batch.column("bucket").is_null())
        if len(settled):
            yield settled
        for bucket, phrases in zip(batch.column("bucket").to_pylist(), batch.column("phrases")):
            if bucket is None:
                continue
            if bucket != current and packed:
                yield from compare(packed)
                packed = []
            current = bucket
            packed.append(phrases.as_py())
    if packed:
        yield from compare(packed)


def _packed_texts(docs: DataFrame) -> DataFrame:
    """Compress texts before they are shuffled: ``doc_id``, ``tag``, ``n_bytes``, ``packed``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("tag"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                ],
                ["doc_id", "tag", "n_bytes", "packed"],
            )

    return docs.mapInArrow(pack, "doc_id long, tag int, n_bytes long, packed binary")


def _by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """One row per document with its spans, no more than the document has phrases."""
    return spans.groupBy("doc_id").agg(*(F.collect_list(c).alias(f"{c}s") for c in columns))


def _spread_windows(phrases: list[tuple], least: int) -> pa.RecordBatch:
    """Windows of phrases as phrases of their own, each under its own hash instead of the trigger.

    Of windows that are equal here only the earliest document's are compared
    with others.  The rest are repeats already and have a ``stop``.
    """
    doc, tag, start, text = zip(*phrases)
    size = np.array([len(t) for t in text])
    windows = size - least + 1
    of = np.repeat(np.arange(len(size)), windows)
    place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    data = np.frombuffer(b"".join(text), np.uint8)
    at = (np.cumsum(size) - size)[of] + place
    key, content = SpanHasher(data).windows(least)[at], np.lib.stride_tricks.sliding_window_view(data, least)
    doc = np.array(doc, np.int64)[of]
    start = (np.array(start)[of] + place).astype(np.int32)
    order = np.lexsort((doc, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    same = np.flatnonzero(~new)
    new[same[(content[at[order[same]]] != content[at[order[same - 1]]]).any(axis=1)]] = True
    later = np.zeros(len(order), bool)
    later[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    # Repeats are dealt out by place, as one window can have very many.
    key = np.where(later, key + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + doc.view(np.uint64), key)
    stops = np.concatenate([[0], np.cumsum(np.where(later, 0, least))]).astype(np.int32)
    phrase = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(stops), pa.py_buffer(content[at[~later]].tobytes())])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc), pa.array(np.array(tag, np.int32)[of]), pa.array(start),
            pa.array((start + least).astype(np.int32), mask=~later), pa.array(key.view(np.int64)), phrase,
        ],
        ["doc_id", "tag", "start", "stop", "trigger", "phrase"],
    )


def _cut_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Fetch the bytes of phrases from their documents; those of very common triggers as single windows."""
    wide: list[tuple] = []
    n_wide = 0
    for batch in batches:
        rows: list[tuple] = []
        for r in batch.filter(batch.column("triggers").is_valid()).to_pylist():
            text = pa.decompress(r["packed"], r["n_bytes"], "zstd", asbytes=True)
            for tag, start, stop, trigger, spread in zip(r["tags"], r["starts"], r["stops"], r["triggers"], r["spreads"]):
                if tag != r["tag"]:
                    continue
                if not spread:
                    rows.append((r["doc_id"], tag, start, None, trigger, text[start:stop]))
                    continue
                wide.append((r["doc_id"], tag, start, text[start:stop]))
                n_wide += stop - start - least + 1
                if n_wide >= SPREAD_WINDOWS:
                    yield _spread_windows(wide, least)
                    wide, n_wide = [], 0
        columns = list(zip(*rows)) or [()] * 6
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "tag", "start", "stop", "trigger", "phrase"]
        )
    if wide:
        yield _spread_windows(wide, least)


def _sort_suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Find windows that a phrase shares with one of an earlier document; rows come sorted by trigger and document.

    Phrases are taken some tens of thousands at a time, cut between triggers.
    Rows with a ``stop`` are repeats already.
    """
    spans = ["doc_id", "tag", "start", "stop"]

    def sort(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        phrase = rows["phrase"].combine_chunks()
        phrase = phrase.chunk(0) if isinstance(phrase, pa.ChunkedArray) else phrase
        at = np.frombuffer(phrase.buffers()[1], np.int32)[phrase.offset : phrase.offset + len(phrase) + 1].astype(np.int64)
        data = np.frombuffer(phrase.buffers()[2], np.uint8)
        windows = np.diff(at) - least + 1
        of = np.repeat(np.arange(len(phrase)), windows)
        place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        suffixes = np.zeros((len(of), -(-least // 8) * 8), np.uint8)
        suffixes[:, :least] = np.lib.stride_tricks.sliding_window_view(data, least)[at[of] + place]
        keys = suffixes.view(">u8").astype(np.uint64)
        doc = rows["doc_id"].to_numpy()[of]
        order = np.lexsort((doc, *keys.T[::-1]))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]).any(axis=1)
        earliest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        hit = np.sort(order[doc[order] > earliest])
        start = rows["start"].to_numpy()[of[hit]] + place[hit]
        # Windows in a row make one span.
        new = np.ones(len(hit), bool)
        new[1:] = (of[hit][1:] != of[hit][:-1]) | (start[1:] != start[:-1] + 1)
        head, tail = np.flatnonzero(new), np.flatnonzero(np.roll(new, -1))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc[hit[head]]),
                pa.array(rows["tag"].to_numpy()[of[hit[head]]]),
                pa.array(start[head].astype(np.int32)),
                pa.array((start[tail] + least).astype(np.int32)),
            ],
            ["doc_id", "tag", "start", "stop"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch.column("stop").is_valid()).select(spans)
        batch = batch.filter(batch.column("stop").is_null())
        if not len(batch):
            continue
        trigger = batch.column("trigger").to_numpy()
        cut = int(np.searchsorted(trigger, trigger[-1]))  # the last trigger may go on in the next batch
        if cut or (waiting and waiting[-1].column("trigger")[-1].as_py() != trigger[0]):
            if waiting or cut:
                yield sort(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield sort(pa.Table.from_batches(waiting))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked bytes out of each document."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            text = pa.decompress(r["packed"], r["n_bytes"], "zstd", asbytes=True) if r["n_bytes"] else b""
            removed = spans = 0
            if r["starts"]:
                own = np.array(r["tags"]) == r["tag"]
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, np.array(r["starts"])[own], 1)
                np.add.at(edges, np.array(r["stops"])[own], -1)
                gone = np.cumsum(edges) > 0
                removed, spans = int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                text = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
            rows.append((r["doc_id"], r["n_bytes"], removed, spans, hashlib.sha256(text).hexdigest(), text))
        columns = list(zip(*rows)) or [()] * 6
        types = (*[pa.int64()] * 4, pa.string(), pa.binary())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def remove_repeats(
    docs: DataFrame, store: TableStore, least: int = LEAST_BYTES, trigger_windows: int = TRIGGER_WINDOWS
) -> DataFrame:
    """Take out of each text every byte in a ``least``-byte string that starts in an earlier document.

    Earlier means a smaller ``doc_id``.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the bytes that are
    left, which can start or end within a character) for every row.

    NULL and short texts stay whole, and so do rows without an id, which others
    aren't compared with either.  Repeated rows count as one document and come
    out alike; different texts with one id are told apart by a 16-bit checksum.
    A trigger with more than ``trigger_windows`` windows is many tasks' work.
    Intermediate results are written to ``store``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    tag = (F.crc32(text.cast("binary")) % 65536).cast("int").alias("tag")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tag, text.alias("text"))
    named = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= least))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_TEXT_BYTES))

    schema = f"{_FOUND}, phrases binary"
    spread = F.coalesce(F.col("bucket").cast("long"), F.col("doc_id"))
    found = store.write_version(
        named.mapInArrow(lambda b: _parse_batches(b, buckets, least), schema)
        .repartition(spread)
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda b: _compare_phrases(b, least, trigger_windows), schema)
        .drop("bucket", "phrases"),
        "phrases",
        free_shuffles=True,
    )
    repeats, open_phrases = found.where("trigger IS NULL"), found.where("trigger IS NOT NULL")
    # Both joins keep all texts, so that Spark shuffles them once for the two.
    texts = _packed_texts(docs)
    shared = (
        texts.join(_by_document(open_phrases, "tag", "start", "stop", "trigger", "spread"), "doc_id", "left")
        .mapInArrow(lambda b: _cut_phrases(b, least), "doc_id long, tag int, start int, stop int, trigger long, phrase binary")
        .repartition("trigger")
        .sortWithinPartitions("trigger", "doc_id")
        .mapInArrow(lambda b: _sort_suffixes(b, least), "doc_id long, tag int, start int, stop int")
    )
    spans = repeats.select("doc_id", "tag", "start", "stop").unionByName(shared)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(_by_document(spans, "tag", "start", "stop"), "doc_id", "left").mapInArrow(_remove, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    store = TableStore(spark, namespace(spark, folder, "repeats"))
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), store).drop("kept")
