"""Token files against the tokenizer itself, and every corpus operator on a table without rows."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wager_risk.llm import decontamination, jaccard_join, language, mixing, pseudonyms, quality, repeats, sharding, token_files
from wager_risk.llm.arrays import text_blocks
from wager_risk.sources.store import TableStore

SCHEMA = "doc_id long, text string, lang string, source string, ids string, shard string"


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One fish, two FISH.", None, "", " \n\t", "don't <|endoftext|> É́ 3.5, x.,", "word " * 30_000, "one fish, two fish."]
    rows = [(i * 3, text, "en", "s", "clash", "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)
    token_files.write_token_files(docs, path, f"{tmp_path}/tokens")
    got = sorted(tuple(r) for r in token_files.read_token_checksums(spark, f"{tmp_path}/tokens").select("start", "doc_id", "n_tokens", "ids_crc32").collect())
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc, text, *_ in sorted(rows + rows[:1], key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((start, doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_words_and_marks():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, rnd = Tokenizer.from_file(path), token_files.WordEncoder(path), random.Random(8)
    # Made-up strings of characters that meet at the edges of words.
    texts = ["".join(rnd.choices("aB1é'.,#)(<=!- \n\u00a0\u0338\u0301\U0001f600", k=rnd.randint(0, 30))) for _ in range(4000)]
    texts += ["it's IT'S. we'll,'re", "3.5, x., 's. O'#", "", "a", "."]
    for first, end, data, offsets in text_blocks(pa.array(texts), 5000):
        ids, at = encoder.encode(data, offsets)
        for text, a, b in zip(texts[first:end], at[:-1], at[1:]):
            assert ids[a:b].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], text


def test_tables_without_rows(spark, store, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words that make up an item")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(docs, labels)
    results = [
        quality.apply_rules(docs, model),
        repeats.remove_repeats(docs, store),
        jaccard_join.near_copies(docs, store),
        jaccard_join.keep_one_of_each(docs, store),
        decontamination.find_leaks(docs, items),
        decontamination.drop_leaks(docs, items),
        language.keep_identified(docs, language.train(docs)),
        mixing.mix(docs, mixing.tempered_parts(docs)),
        sharding.assign_shards(docs, 4),
        pseudonyms.replace_personal_values(docs, "k"),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, f"{tmp_path}/tokens")
    assert token_files.read_token_counts(spark, f"{tmp_path}/tokens").count() == 0
