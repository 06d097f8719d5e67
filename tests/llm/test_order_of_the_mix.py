"""The order of the mix outlives files that are read back in another order."""

from __future__ import annotations

import corpus_pipeline
from wager_risk.llm import mixing


def test_turns_restore_the_order(spark, tmp_path):
    rows = [(i, chr(97 + i % 26) * (100_000 + 9_000 * (i % 40)), f"s{i % 7 % 3}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    wanted = [r.doc_id for r in mixing.mix(docs, mixing.tempered_parts(docs)).select("doc_id").collect()]
    corpus_pipeline.mixed_sources(spark, docs, "").repartition(5).write.parquet(f"{tmp_path}/mixed")
    result = corpus_pipeline.sharded(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    result.repartition(6).write.parquet(f"{tmp_path}/sharded")
    back = spark.read.parquet(f"{tmp_path}/sharded")
    assert back.columns == [*docs.columns, "turn", "start", "shard"] and len(back.inputFiles()) > 1
    assert [r.doc_id for r in back.orderBy("turn", "start").select("doc_id").collect()] == wanted
    assert back.select("turn").distinct().count() > 10
