"""Exports hold all entries of case files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wager_risk.plans import io_jobs, workflow_jobs


def test_case_files_are_exported(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r["snapshot"]: r["rows"] for r in io_jobs.export_snapshots(spark, sf0001, out_dir=out).collect()}
    files = workflow_jobs.case_files(spark, sf0001).groupBy("player_id", "section").count().collect()
    assert written["case_files"] == sum(r["count"] for r in files)
    some = next(r.player_id for r in files if r.section == "query" and r.player_id)
    one = io_jobs.read_case_document(spark, os.path.join(out, "case_files"), some)
    got = {r.section: r["count"] for r in one.groupBy("section").count().collect()}
    assert got == {r.section: r["count"] for r in files if r.player_id == some}
    assert one.where(F.col("payload").isNull()).count() == 0
