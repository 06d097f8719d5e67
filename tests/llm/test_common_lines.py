"""Lines that many documents share, against a brute-force version on small invented documents."""

from __future__ import annotations

import collections
import hashlib
import random
import tempfile

import pytest

from wager_risk.llm.line_runs import documents_without_common_lines, drop_common_lines
from wager_risk.sources.store import TableStore

SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def expected(texts: dict[int, str | None], least_characters: int, least_docs: int) -> dict[int, tuple]:
    """What each document keeps, by the rule read plainly."""
    holders = collections.defaultdict(set)
    lines = {doc: (text or "").split("\n") for doc, text in texts.items()}
    for doc, own in lines.items():
        for line in own:
            holders[line.strip(SPACE).translate(FOLD)].add(doc)
    out = {}
    for doc, own in lines.items():
        kept = []
        for line in own:
            key = line.strip(SPACE).translate(FOLD)
            if len(key) < least_characters or len(holders[key]) < least_docs or doc == max(holders[key]):
                kept.append(line)
        text = "\n".join(kept)
        out[doc] = (len(own), len(own) - len(kept), hashlib.sha256(text.encode()).hexdigest(), text)
    return out


def result(frame) -> dict[int, tuple]:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256, r.text) for r in frame.collect()}


@pytest.mark.parametrize("least_docs,batches", [(3, 4), (2, 5), (4, 1)])
def test_lines_that_many_documents_have(spark, store, least_docs, batches):
    rnd = random.Random(least_docs)
    pool = ["".join(rnd.choices("abÉ é.", k=rnd.randint(8, 14))) for _ in range(60)]
    texts: dict[int, str | None] = {}
    for doc in rnd.sample(range(3_000_000_000), 150):
        own = [rnd.choice(["", " ", "\t"]) + rnd.choice(pool) + rnd.choice(["", "\r"]) for _ in range(rnd.randint(0, 6))]
        texts[doc] = "\n".join(line.upper() if rnd.random() < 0.2 and line.isascii() else line for line in own)
    common = "the same line in all documents"
    texts = {doc: f"{text}\n{common}" if doc % 5 else text for doc, text in texts.items()}
    texts |= {1: None, 2: "", 3: "\n\n", 4: "\n" + common, 5: common + "\n", 6: common, 7: (common + "\n") * 3000}
    docs = spark.createDataFrame([(d, t, "clash", "clash") for d, t in texts.items()], "doc_id long, text string, high string, rank string")
    assert result(drop_common_lines(docs.repartition(3), store, 10, least_docs, batches)) == expected(texts, 10, least_docs)


def test_rows_without_an_id_and_repeated_rows(spark, store):
    line = "a line that is long enough"
    rows = [(None, line), (1, line), (1, line), (2, line), (3, line + "\nmore")]
    got = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), store).collect())
    assert got == [(0, 0, line), (1, 1, ""), (1, 1, ""), (2, 1, ""), (3, 0, line + "\nmore")]
    two = spark.createDataFrame(rows[:4], "doc_id long, text string")  # one document twice and another: two documents
    assert {r.n_dropped for r in drop_common_lines(two, store).collect()} == {0}
    assert drop_common_lines(two.limit(0), store).collect() == []


def test_the_job_on_a_folder(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in documents_without_common_lines(spark, sf0001).collect()}
    assert got == {doc: row[:3] for doc, row in expected(texts, 20, 3).items()}
    assert any(row[1] for row in got.values())
