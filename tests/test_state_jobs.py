"""Stateful jobs: refreshes, history appends, trigger runs, case events,
versioned tables and streaming ingestion with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from rows import AS_OF, assessments, bets, players, recent

from wager_risk.config import COMPONENTS
from wager_risk.operators import cases, features, scoring, staging
from wager_risk.plans import scoring_jobs
from wager_risk.plans.context import Inputs
from wager_risk.sources.store import TableStore
from wager_risk.streaming.ingest import read_clean_bets, run_bet_ingest
from wager_risk.streaming.rescoring import PlayerTable, ScoreState, run_rescoring


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_case_events_fold(spark):
    t0 = dt.datetime(2026, 12, 1, 9, 0)
    ev = spark.createDataFrame(
        [
            ("e1", "CASE-A", "A", "x", " Start", t0),
            ("e2", "CASE-A", "A", "y", "submit", t0 + dt.timedelta(hours=2)),
            ("e2", "CASE-A", "A", "y", "submit", t0 + dt.timedelta(hours=2)),
            ("e3", "CASE-B", "B", "z", "SUBMIT ", t0),
            ("e4", "CASE-C", "C", "z", "start", t0),
            ("e5", "CASE-C", "C", "z", "submit", t0 + dt.timedelta(hours=1)),
            ("e6", "CASE-C", "C", "w", "start", t0 + dt.timedelta(hours=3)),
        ],
        "event_id string, case_id string, player_id string, analyst_id string, action string, event_at timestamp_ntz",
    )
    got = {r.case_id: r for r in cases.fold_case_events(ev).collect()}
    assert got["CASE-A"].status == "SUBMITTED" and got["CASE-A"].started_at == t0
    assert got["CASE-A"].submitted_at == t0 + dt.timedelta(hours=2)
    assert got["CASE-B"].started_at == t0 and got["CASE-B"].status == "SUBMITTED"
    assert got["CASE-C"].status == "IN_PROGRESS" and got["CASE-C"].submitted_at is None
    assert got["CASE-C"].started_at == t0 + dt.timedelta(hours=3) and got["CASE-C"].analyst_id == "w"


def test_store_versions_never_overwrite(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    a = store.write_version(spark.range(3), "t")
    b = store.write_version(spark.range(5), "t")
    assert store.versions("t") == [1, 2]
    assert a.count() == 3 and b.count() == 5 and store.read_latest("t").count() == 5


def test_shuffle_files_go_once_a_version_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}

    before = shuffled()
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.write_version(spark.range(1000).repartition(4, "id"), "t", free_shuffles=True).count() == 1000
    end = time.time() + 20
    # The count has a shuffle of its own, of one row a task.
    while (left := sum(os.path.getsize(f) for f in shuffled() - before if os.path.exists(f))) > 1000 and time.time() < end:
        time.sleep(0.2)
    assert left <= 1000


def test_stream_ingest_survives_restart(spark):
    # made-up deliveries: a repeated bet, a bet failing cleaning, two waves
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, d) for d in ("landing", "table", "ckpt"))
    wave1 = [
        ("B1", "PLR_0001_MA", recent(3), "NFL", 10.0, "win"),
        ("B2", "PLR_0001_MA", recent(2), "nfl ", 20.0, "loss"),
        ("B2", "PLR_0001_MA", recent(2), "nfl ", 20.0, "loss"),
        ("B3", "PLR_0002_NJ", recent(2), "NBA", 0.0, "loss"),
    ]
    wave2 = [("B2", "PLR_0001_MA", recent(2), "nfl ", 20.0, "loss"), ("B4", "PLR_0002_NJ", recent(1), "NBA", 5.0, "win")]
    bets(spark, wave1).coalesce(1).write.mode("append").parquet(landing)
    run_bet_ingest(spark, landing, table, ckpt)
    bets(spark, wave2).coalesce(1).write.mode("append").parquet(landing)
    run_bet_ingest(spark, landing, table, ckpt)
    run_bet_ingest(spark, landing, table, ckpt)
    got = read_clean_bets(spark, table)
    assert sorted(r.bet_id for r in got.collect()) == ["B1", "B2", "B4"]
    assert {r.sport_category for r in got.collect()} == {"NFL", "NBA"}


def test_stream_keeps_late_bets_and_drops_late_copies(spark):
    # made-up deliveries: an old bet lands after newer ones, and a copy comes ten days later
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, d) for d in ("landing", "table", "ckpt"))
    first = ("B1", "PLR_0001_MA", recent(2), "NFL", 10.0, "win")
    for wave in ([first], [("B2", "PLR_0001_MA", recent(40), "NFL", 5.0, "win")], [first]):
        rows = bets(spark, wave)
        late = F.expr("INTERVAL 10 DAYS") if wave == [first] else F.expr("INTERVAL 0 DAYS")
        rows.withColumn("loaded_at", F.col("loaded_at") + late).coalesce(1).write.mode("append").parquet(landing)
        run_bet_ingest(spark, landing, table, ckpt)
    assert sorted(r.bet_id for r in read_clean_bets(spark, table).collect()) == ["B1", "B2"]


def test_stream_repeats_a_half_stored_batch(spark):
    # made-up deliveries: the stop came after one of two files had been stored
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, d) for d in ("landing", "table", "ckpt"))
    rows = [(f"B{i}", "PLR_0001_MA", recent(i % 3 + 1), "NFL", 10.0, "win") for i in range(6)]
    bets(spark, rows[:2]).coalesce(1).write.parquet(landing)
    run_bet_ingest(spark, landing, table, ckpt)
    half = staging.clean_bets(bets(spark, rows[2:4])).withColumn("bet_date", F.to_date("bet_timestamp"))
    half.write.mode("append").partitionBy("bet_date").parquet(table)
    bets(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    run_bet_ingest(spark, landing, table, ckpt)
    assert sorted(r.bet_id for r in read_clean_bets(spark, table).collect()) == [f"B{i}" for i in range(6)]


def test_stream_adds_one_file_to_a_date(spark):
    # made-up deliveries: forty bets on three dates
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, d) for d in ("landing", "table", "ckpt"))
    bets(spark, [(f"B{i}", "PLR_0001_MA", recent(i % 3 + 1), "NFL", 10.0, "win") for i in range(40)]).coalesce(1).write.parquet(landing)
    run_bet_ingest(spark, landing, table, ckpt)
    files = [f for d in os.listdir(table) if d.startswith("bet_date=") for f in os.listdir(os.path.join(table, d)) if f.endswith(".parquet")]
    assert len(files) == 3 and read_clean_bets(spark, table).count() == 40


def test_rescoring_counts_each_bet_once(spark):
    # made-up deliveries: every bet of the first wave comes again with the second
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    rows = [
        (f"B{i}", f"PLR_000{i % 2}_MA", recent(i % 6 + 1, hour=i % 24), "NFL" if i % 3 else "DARTS", 10.0 + i, "loss" if i % 4 else "win")
        for i in range(40)
    ]
    dim = staging.distinct_players(staging.clean_players(players(spark, [("PLR_0000_MA", "MA"), ("PLR_0001_MA", "MA"), ("PLR_0002_NJ", "NJ")])))
    assessment = features.assessment_composite(dim, staging.clean_assessments(assessments(spark, [])), AS_OF)
    unfinished = spark.createDataFrame([("PLR_0000_MA", 0.9, 1)], "player_id string, composite_risk_score double, version int")
    for wave in (rows[:25], rows):
        # A stop in the middle of a write leaves files without their end mark.
        left = TableStore(spark, f"{root}/state").next_version_path("scores")
        unfinished.write.parquet(left)
        os.remove(f"{left}/_SUCCESS")
        bets(spark, wave).repartition(2).write.mode("append").parquet(landing)
        state = ScoreState(spark, f"{root}/state", dim, assessment, AS_OF, buckets=4)
        run_rescoring(spark, landing, state, ckpt)
    clean = staging.clean_bets(bets(spark, rows))
    batch = scoring.risk_scores(dim, features.loss_chasing(clean, AS_OF), features.market_drift(clean, AS_OF), assessment, AS_OF)
    got = _rows(state.scores(), *COMPONENTS, "player_id", "risk_category")
    assert got == _rows(batch, *COMPONENTS, "player_id", "risk_category") and len(got) == 3
    assert spark.read.parquet(f"{root}/state/bets").count() == len(rows)


def test_current_rows_survive_merging(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    expected = {}
    for n in range(9):
        rows = {f"P{n % 4}": n, f"P{n % 3}": -n}
        PlayerTable(store, "scores", merge_after=3).upsert(spark.createDataFrame(list(rows.items()), "player_id string, score long"))
        expected |= rows
        table = PlayerTable(store, "scores", merge_after=3)
        assert {r.player_id: r.score for r in table.read().collect()} == expected and len(table._paths()) <= 3


def test_analyst_sql_reads_the_given_views_only(spark, sf0001):
    from wager_risk.sources.sinks import analyst_query

    # made-up account for the test
    view = {"accounts": spark.createDataFrame([("P1", "a@mail.example.org")], "player_id string, email string")}
    path = f"{sf0001}/player_accounts.parquet"
    spark.range(3).createOrReplaceTempView("other")
    for sql in (
        f"SELECT * FROM parquet.`{path}`",
        "SELECT * FROM other",
        f"SELECT 1 WHERE EXISTS (SELECT 1 FROM parquet.`{path}`)",
        "SELECT * FROM other, (WITH other AS (SELECT 1 AS x) SELECT x FROM other)",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home') FROM accounts",
        "SELECT (SELECT max(java_method('java.lang.System', 'getProperty', 'user.home')))",
        "SELECT input_file_name() FROM accounts",
        "SELECT * FROM range(5)",
    ):
        with pytest.raises(ValueError, match="query rejected: (reads|calls) "):
            analyst_query(spark, view, sql)
    for sql in (
        "WITH a AS (SELECT * FROM accounts) SELECT * FROM a;",
        "WITH other AS (SELECT * FROM accounts) SELECT * FROM other",
        "SELECT a.player_id FROM accounts a JOIN accounts b USING (player_id) WHERE length(a.player_id) BETWEEN 1 AND 3",
        "SELECT player_id FROM (SELECT *, row_number() OVER (ORDER BY player_id) AS n FROM accounts) WHERE n IN (SELECT count(*) FROM accounts)",
    ):
        assert [r.asDict() for r in analyst_query(spark, view, sql).collect()] == [{"player_id": "P1"}]


def test_listings_read_stored_scores(spark, tmp_path):
    folder = str(tmp_path)
    made = {
        "player_accounts": players(spark, [("PLR_0001_MA", "MA"), ("PLR_0002_NJ", "NJ")]),
        "bet_transactions": bets(spark, [(f"B{i}", "PLR_0001_MA", recent(i % 5 + 1), "NFL", 5.0, "loss") for i in range(9)]),
        "assessments": assessments(spark, []),
    }
    for name, rows in made.items():
        rows.write.parquet(f"{folder}/{name}.parquet")

    def plan(frame) -> str:
        return frame._jdf.queryExecution().executedPlan().toString()

    computed = {tuple(r) for r in scoring_jobs.scores(spark, folder).collect()}
    assert "bet_amount" in plan(scoring_jobs.top_signals(spark, folder))
    scoring_jobs.score_players(spark, folder)
    assert {tuple(r) for r in scoring_jobs.scores(spark, folder).collect()} == computed
    assert "bet_amount" not in plan(scoring_jobs.top_signals(spark, folder))
    # Another time or more bets: nothing is stored for these.
    assert "bet_amount" in plan(scoring_jobs.top_signals(spark, folder, AS_OF - dt.timedelta(days=1)))
    made["bet_transactions"].limit(1).write.mode("append").parquet(f"{folder}/bet_transactions.parquet")
    assert "bet_amount" in plan(scoring_jobs.top_signals(spark, folder))


def test_flagship_writes_feature_tables(spark, sf0001):
    scores = scoring_jobs.score_players(spark, sf0001)
    assert scores.count() == Inputs(spark, sf0001).player_dim.count()
    assert scores.where(F.col("composite_risk_score").isNull()).count() == 0


def test_exports_can_run_again(spark, sf0001):
    from wager_risk.plans import io_jobs

    first = sorted(tuple(r) for r in io_jobs.export_csv(spark, sf0001).collect())
    second = sorted(tuple(r) for r in io_jobs.export_csv(spark, sf0001).collect())
    assert first == second and first
    io_jobs.export_snapshots(spark, sf0001).collect()
    io_jobs.export_snapshots(spark, sf0001).collect()


def test_storage_root_is_the_shared_checkpoint_folder(spark):
    from wager_risk.sources.store import storage_root

    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        # The same folder in every session, not the per-context subfolder.
        assert storage_root(spark) == shared.rstrip("/")
    else:
        assert storage_root(spark)


def test_case_documents_read_back_by_player(spark, sf0001):
    from wager_risk.plans import io_jobs

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r["snapshot"]: r["rows"] for r in io_jobs.export_snapshots(spark, sf0001, out_dir=out).collect()}
    statuses = spark.read.parquet(os.path.join(sf0001, "case_status.parquet"))
    assert written["case_documents"] == statuses.count()
    some = statuses.where(F.col("player_id").isNotNull()).select("player_id").first()["player_id"]
    one = io_jobs.read_case_document(spark, os.path.join(out, "cases"), some)
    assert one.count() == statuses.where(F.col("player_id") == some).count()
    folders = [d for d in os.listdir(os.path.join(out, "cases")) if d.startswith("doc_bucket=")]
    assert 0 < len(folders) <= io_jobs.DOC_BUCKETS
