"""The corpus jobs on the small test tables, against brute force or held-out rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wager_risk.llm import decontamination, jaccard_join, language, mixing, pseudonyms, quality, repeats, sharding, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


def test_repeated_passages(spark, sf0001, texts):
    first: dict[bytes, int] = {}
    data = {doc: text.encode() for doc, text in sorted(texts.items())}
    for doc, text in data.items():
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    got = {r.doc_id: r for r in repeats.repeated_passages(spark, sf0001).collect()}
    assert got.keys() == texts.keys() and any(r.n_removed for r in got.values())
    for doc, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        spans = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        assert tuple(got[doc])[1:5] == (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_document_tokens(spark, sf0001, texts):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, []
    for doc, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.document_tokens(spark, sf0001).collect())) == expected


def test_near_copy_groups(spark, sf0001, texts):
    sets, group = {}, {doc: doc for doc in texts}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if g == old else g for doc, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copy_groups(spark, sf0001).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in texts} and len(set(group.values())) < len(group)


def test_document_shards(spark, sf0001, texts):
    got = sharding.document_shards(spark, sf0001).collect()
    load, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in got) == sorted(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load) < 40 and max(load.values()) <= max(2 * sum(load.values()) / 40, max(len(t.encode()) + 16 for t in texts.values()) * 1.5)


def test_benchmark_leaks(spark, sf0001, texts):
    def grams(text: str, n: int = 5) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    items = {r.item_id: grams(r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    own = {doc: grams(text) for doc, text in texts.items()}
    expected = {(doc, item) for doc in own for item, wanted in items.items() if len(wanted & own[doc]) >= 0.8 * len(wanted)}
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, sf0001).collect()} == expected != set()


def test_mixing_schedule(spark, sf0001, texts):
    rows = mixing.mixing_schedule(spark, sf0001, block_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    bytes_of, weight = collections.Counter(), {}
    for r in sorted(rows, key=lambda r: (r.turn, r.start)):
        assert r.release <= r.turn < r.deadline and r.block == r.start // 2000
        assert r.start == bytes_of[r.source]  # documents of a source follow each other without a gap
        bytes_of[r.source] += len(texts[r.doc_id].encode())
        weight[r.source] = r.weight
    turns = {(r.source, r.block): r.turn for r in rows}
    for (source, block), turn in turns.items():
        if weight[source]:
            assert abs((turn + 1) * weight[source] - (block + 1)) < 1.01


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    got = language.document_languages(spark, sf001).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    judged = [r.lang_pred == truth[r.doc_id] for r in got if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 150 and sum(judged) >= 0.95 * len(judged)


def test_quality_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    model = quality.train(docs, labels.where(~held_out))
    judged = quality.apply_rules(docs, model).where("NOT base_failed").join(labels.where(held_out), "doc_id").collect()
    good, bad = ([r for r in judged if r.quality == q] for q in (1, 0))
    assert len(good) > 20 and sum(r.kept for r in good) >= 0.9 * len(good)
    assert sum(r.kept for r in bad) <= 0.2 * len(bad)
    # Calibrated: the mean probability is near the share of good documents.
    assert np.mean([r.probability for r in judged]) == pytest.approx(len(good) / len(judged), abs=0.15)


def test_statistics_count_symbols_and_lines(spark):
    text = "a # b\n##|\n a # b\n\n\na # b <é> & 100% *\n"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = quality.apply_rules(frame, quality.train(frame, frame.selectExpr("doc_id", "1 AS quality"))).first()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:n] for n, line in enumerate(lines))
    assert (row.n_words, row.n_symbols, row.n_dup_lines) == (len(WORD.findall(text)), len(re.findall(r"[#*$%&|<>]", text)), repeated)


def test_pseudonyms_link_equal_values(spark, sf0001, texts):
    spark.conf.set(pseudonyms.KEY_SETTING, "a key made up for the test")
    got = {r.doc_id: r.text or "" for r in pseudonyms.pseudonymised_documents(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    mail = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,}", re.A)
    names: dict[str, str] = {}
    for doc, text in texts.items():
        old, new = mail.findall(text), mail.findall(got[doc])
        assert len(old) == len(new)
        for a, b in zip(old, new):
            assert names.setdefault(a, b) == b != a
    assert names and len(set(names.values())) == len(names)
