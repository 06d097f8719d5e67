"""Named jobs that load raw files and publish staging tables, exports and
ad-hoc analyst SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wager_risk.operators import cases, staging
from wager_risk.operators.staging import CLEAN_BET_COLUMNS, MARKERS
from wager_risk.plans.context import Inputs
from wager_risk.plans.scoring_jobs import as_of_or_default
from wager_risk.plans.workflow_jobs import case_files
from wager_risk.sources.sinks import analyst_query as run_analyst_query
from wager_risk.sources.sinks import export_csv as write_csv
from wager_risk.sources.sinks import export_json, load_raw
from wager_risk.sources.store import TableStore, namespace

CLEANERS = {
    "player_accounts": staging.clean_players,
    "bet_transactions": staging.clean_bets,
    "assessments": staging.clean_assessments,
}
STAGING_NAMES = {
    "player_accounts": "stg_player_profiles",
    "bet_transactions": "stg_bet_logs",
    "assessments": "stg_assessment_scores",
}


def ingest_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet", store: TableStore | None = None) -> DataFrame:
    """Load the three raw tables with declared schemas (failing on a missing
    file or column), write the cleaned staging tables as new versions, and
    report raw and clean row counts.

    The rows are counted while they are written, before and after cleaning, so
    each table is read once.
    """
    raw = load_raw(spark, base_dir, tuple(CLEANERS), fmt)
    store = store or TableStore(spark, namespace(spark, base_dir, "staging"))
    counts = []
    for name, df in raw.items():
        read, kept = Observation(), Observation()
        clean = CLEANERS[name](df.observe(read, F.count(F.lit(1)).alias("rows")))
        store.write_version(clean.observe(kept, F.count(F.lit(1)).alias("rows")), STAGING_NAMES[name])
        counts.append((name, read.get["rows"], kept.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, raw_rows long, clean_rows long")


PUBLIC_COLUMNS = {
    "player_accounts": ("player_id", "first_name", "last_name", "email", "age", "state", "risk_cohort"),
    "bet_transactions": CLEAN_BET_COLUMNS,
    "assessments": ("assessment_id", "player_id", "assessment_date", *MARKERS, "assessment_version"),
}


def export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the public columns of accounts, bets and assessments as CSV
    folders with headers (raw values; internal columns left out) and return
    the rows written per table, counted from the files read back."""
    inp = Inputs(spark, base_dir)
    store = TableStore(spark, namespace(spark, base_dir, "export-csv"))
    root = out_dir or store.next_version_path("csv")
    counts = None
    for name, cols in PUBLIC_COLUMNS.items():
        back = write_csv(inp.raw.get(name), f"{root}/{name}", cols)
        one = back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Case documents are spread over a fixed number of hash buckets rather than
# one folder per player, so the folder and file counts do not grow with the
# number of cases.
DOC_BUCKETS = 64


def document_bucket(player: Column, buckets: int = DOC_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(player), F.lit(buckets)).cast("int")


def read_case_document(spark: SparkSession, cases_dir: str, player_id: str, buckets: int = DOC_BUCKETS) -> DataFrame:
    """The exported case documents of one player, or the entries of their case
    file if ``cases_dir`` is the folder of these.  The bucket of a literal id
    folds to a constant, so only that bucket's folder is listed and read."""
    docs = spark.read.json(cases_dir)
    return docs.where((F.col("doc_bucket") == document_bucket(F.lit(player_id), buckets)) & (F.col("player_id") == player_id))


def export_snapshots(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """JSON snapshots of the queue, the reviewed score history (audit trail),
    a workflow summary and the case statuses, plus the case documents (one
    JSON line per case with the player's latest score) and the case files (one
    line per detail, note, prompt, query, timeline entry and trigger result),
    both bucketed by a hash of the player id.  Returns rows written per snapshot."""
    as_of = as_of_or_default(as_of)
    r = Inputs(spark, base_dir).raw
    store = TableStore(spark, namespace(spark, base_dir, "export-json"))
    root = out_dir or store.next_version_path("json")
    queue = r.queue_cases.dropDuplicates(["case_id"])
    audit = r.score_history.where(F.col("analyst_id").isNotNull())
    queued = queue.where(F.col("status") == "QUEUED").select(F.count(F.lit(1))).scalar()
    summary = cases.case_throughput(r.case_status, as_of).withColumn("queued", queued)
    docs = (
        r.case_status.select("case_id", "player_id", "status", "started_at", "submitted_at", "updated_at")
        .join(
            r.score_history.groupBy("player_id").agg(
                F.max(F.struct("score_calculated_at", "risk_category", "composite_risk_score")).alias("latest_score")
            ),
            "player_id",
            "left",
        )
    )
    bucket = document_bucket(F.col("player_id"))
    written = {
        "queue": export_json(queue, f"{root}/queue"),
        "audit_trail": export_json(audit, f"{root}/audit_trail"),
        "summary": export_json(summary, f"{root}/summary"),
        "case_status": export_json(r.case_status, f"{root}/case_status"),
        "case_documents": export_json(
            docs.withColumn("doc_bucket", bucket).repartition(DOC_BUCKETS, "doc_bucket"),
            f"{root}/cases",
            partition_by=["doc_bucket"],
        ),
        "case_files": export_json(
            case_files(spark, base_dir, as_of).withColumn("doc_bucket", bucket).repartition(DOC_BUCKETS, "doc_bucket"),
            f"{root}/case_files",
            partition_by=["doc_bucket"],
        ),
    }
    out = None
    for name, df in written.items():
        one = df.agg(F.lit(name).alias("snapshot"), F.count(F.lit(1)).alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out


DEFAULT_ANALYST_SQL = (
    "SELECT player_id, count(*) AS bets, sum(bet_amount) AS total_stake "
    "FROM stg_bet_logs GROUP BY player_id ORDER BY total_stake DESC, player_id"
)


def analyst_query(
    spark: SparkSession, base_dir: str, sql: str = DEFAULT_ANALYST_SQL, as_of: dt.datetime | None = None, limit: int = 200
) -> DataFrame:
    """Run an analyst's read-only SQL over the staging views and the score
    marts (no personal columns), at most ``limit`` rows."""
    from wager_risk.operators.scoring import intervention_queue

    inp = Inputs(spark, base_dir)
    scores = inp.scores(as_of_or_default(as_of))
    views = {
        "stg_bet_logs": inp.bets,
        "stg_player_profiles": inp.players,
        "stg_assessment_scores": inp.assessments,
        "rg_risk_scores": scores,
        "rg_intervention_queue": intervention_queue(scores),
    }
    return run_analyst_query(spark, views, sql, limit)


INGEST_RAW_TABLES_SQL = """
SELECT 'player_accounts' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE player_id IS NOT NULL) AS clean_rows
FROM player_accounts
UNION ALL
SELECT 'bet_transactions', count(*), count(*) FILTER (WHERE bet_timestamp IS NOT NULL AND bet_amount > 0)
FROM bet_transactions
UNION ALL
SELECT 'assessments', count(*), count(*) FILTER (WHERE assessment_id IS NOT NULL AND player_id IS NOT NULL)
FROM assessments
"""


# Every input row is written and read back, so the counts equal the inputs'.
EXPORT_CSV_SQL = """
SELECT 'player_accounts' AS table_name, count(*) AS rows FROM player_accounts
UNION ALL SELECT 'bet_transactions', count(*) FROM bet_transactions
UNION ALL SELECT 'assessments', count(*) FROM assessments
"""
