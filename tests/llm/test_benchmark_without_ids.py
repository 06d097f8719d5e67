"""Benchmark items and documents without an id are searched like others."""

from __future__ import annotations

from wager_risk.llm import decontamination


def test_missing_ids(spark):
    item = "which of these seven words comes last"
    items = spark.createDataFrame([(None, item), (1, "another question about rivers and lakes"), (None, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {item} then"), (None, f"and {item}"), (3, "clean")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=repr) == [(1, None), (None, None)]
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).collect()] == [3]
