"""Named data-quality and population-statistics jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_risk.config import COMPONENTS, DRIVER_CODES
from wager_risk.operators import evidence, features, population, quality, records
from wager_risk.plans.context import Inputs
from wager_risk.plans.scoring_jobs import as_of_or_default
from wager_risk.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from wager_risk.sources.store import TableStore, namespace, write_versions
from wager_risk.sources.tables import table_path


def check_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL required columns and repeated keys in the raw bet, account and
    assessment tables."""
    r = Inputs(spark, base_dir).raw
    return quality.standard_key_checks(r.bet_transactions, r.player_accounts, r.assessments)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned values outside the accepted sport, outcome, state and category lists."""
    inp = Inputs(spark, base_dir)
    return quality.standard_accepted_values(inp.bets, inp.players, inp.raw.score_history)


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages, stakes and assessment markers outside their allowed ranges."""
    inp = Inputs(spark, base_dir)
    return quality.standard_ranges(inp.bets, inp.players, inp.assessments)


def check_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bets and assessments naming a player without an account."""
    inp = Inputs(spark, base_dir)
    return quality.standard_relationships(inp.bets, inp.assessments, inp.players)


def check_score_invariants(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Score and feature invariants of a scoring run, one row per violation."""
    as_of = as_of_or_default(as_of)
    inp = Inputs(spark, base_dir)
    loss, drift, assess = inp.loss_chasing(as_of), inp.market_drift(as_of), inp.assessment_composite(as_of)
    from wager_risk.operators.scoring import risk_scores

    scores = risk_scores(inp.player_dim, loss, drift, assess, as_of)
    return quality.check_score_invariants(scores, loss, drift, assess)


DECLARED_COLUMNS = {
    "player_accounts": REQUIRED_COLUMNS["player_accounts"],
    "bet_transactions": REQUIRED_COLUMNS["bet_transactions"],
    "assessments": REQUIRED_COLUMNS["assessments"],
}


def enforce_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, extra and mistyped columns of each raw table against its
    declared schema (file footers only; no data is read)."""
    from pyspark.sql import types as T

    tables = {}
    for name, cols in DECLARED_COLUMNS.items():
        declared = T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name in cols])
        actual = spark.read.parquet(table_path(base_dir, name)).schema
        tables[name] = (actual, declared)
    return quality.enforce_contract(spark, tables)


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken format, length and value rules of the workflow log records."""
    r = Inputs(spark, base_dir).raw
    out = records.validate_records(r.analyst_notes, "analyst_notes")
    for name, df in (("nudge_log", r.nudge_log), ("query_log", r.query_log), ("case_events", r.case_events)):
        out = out.unionByName(records.validate_records(df, name))
    return out


def _latest_clean_assessment(inp: Inputs) -> DataFrame:
    return features.latest_assessment(inp.assessments)


def check_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of markers with whole-history behaviour vs targets."""
    inp = Inputs(spark, base_dir)
    return population.check_correlations(_latest_clean_assessment(inp), evidence.player_bet_metrics(inp.bets, inp.run))


def check_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of assessment markers and stake escalation vs expected values."""
    inp = Inputs(spark, base_dir)
    return population.check_correlation_matrix(_latest_clean_assessment(inp), evidence.player_bet_metrics(inp.bets, inp.run))


SIGNALS = {"COMPOSITE": "composite_risk_score"} | dict(zip(DRIVER_CODES, COMPONENTS))


def evaluate_risk_scores(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Area under the ROC curve of the composite and each component for the risky cohorts."""
    inp = Inputs(spark, base_dir)
    return population.separation(inp.scores(as_of_or_default(as_of)), inp.players, SIGNALS, ("HIGH_RISK", "CRITICAL"))


def check_category_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square fit of bets per sport to the expected sport mix."""
    return population.check_category_fit(Inputs(spark, base_dir).bets)


def check_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov normality check of three assessment markers."""
    return population.check_normality(Inputs(spark, base_dir).assessments)


def check_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort and state shares, ages, bet coverage and win rate."""
    inp = Inputs(spark, base_dir)
    return population.check_population(inp.player_dim, inp.bets)


def cohort_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players, bets and shares by cohort, state and sport."""
    inp = Inputs(spark, base_dir)
    return population.cohort_profile(inp.player_dim, inp.bets)


def standardize_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite scores of the history rescaled to mean 50, deviation 15."""
    h = Inputs(spark, base_dir).raw.score_history
    return population.standardize_scores(h, "composite_risk_score", "audit_id")


def impute_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue scores with missing values replaced by the exact median."""
    q = Inputs(spark, base_dir).raw.queue_cases
    return population.impute_medians(q, "composite_risk_score", "case_id")


def approx_stake_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate stake percentiles per sport."""
    return population.approx_stake_quantiles(Inputs(spark, base_dir).bets)


def approx_active_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active players per day and state."""
    return population.approx_active_players(Inputs(spark, base_dir).bets)


# Tables that must not be empty, and the checks of the report with the
# (table, column) pairs each one covers; a check is named "family:table.column".
REPORT_TABLES = ("player_accounts", "bet_transactions", "assessments", "score_history")
REPORT_CHECKS = (
    ("keys", [("bet_transactions", c) for c in ("bet_id", "player_id", "bet_timestamp")]
     + [("player_accounts", "player_id"), ("assessments", "assessment_id"), ("assessments", "player_id")]),
    ("accepted_values", [("bet_transactions", "sport_category"), ("bet_transactions", "outcome"),
                         ("player_accounts", "state_jurisdiction"), ("score_history", "risk_category")]),
    ("range", [("player_accounts", "age"), ("bet_transactions", "bet_amount")]
     + [("assessments", m) for m in ("sensitivity_to_loss", "sensitivity_to_reward", "risk_tolerance", "decision_consistency")]),
    ("relationship", [("bet_transactions", "player_id"), ("assessments", "player_id")]),
)


def quality_report(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per data check with its failure count; the failing rows of
    every check and the report itself are written as table versions."""
    inp = Inputs(spark, base_dir)
    r = inp.raw
    store = store or TableStore(spark, namespace(spark, base_dir, "quality"))
    keys = quality.standard_key_checks(r.bet_transactions, r.player_accounts, r.assessments)
    accepted = quality.standard_accepted_values(inp.bets, inp.players, r.score_history)
    ranges = quality.standard_ranges(inp.bets, inp.players, inp.assessments)
    rel = quality.standard_relationships(inp.bets, inp.assessments, inp.players)
    written = write_versions(
        store,
        {
            "failing_keys": (keys, ()),
            "failing_accepted_values": (accepted, ()),
            "failing_range": (ranges, ()),
            "failing_relationship": (rel, ()),
        },
    )
    stored = {
        "keys": written["failing_keys"],
        "accepted_values": written["failing_accepted_values"],
        "range": written["failing_range"],
        "relationship": written["failing_relationship"],
    }
    expected = [f"row_count:{t}" for t in REPORT_TABLES]
    counted = []
    for t in REPORT_TABLES:
        empty = r.get(t).limit(1).agg(F.count(F.lit(1)).alias("n"))
        counted.append(empty.select(F.lit(f"row_count:{t}").alias("check_name"), (F.col("n") == 0).cast("long").alias("failures")))
    for name, cols in REPORT_CHECKS:
        expected += [f"{name}:{t}.{c}" for t, c in cols]
        df = stored[name]
        column = F.lit("player_id") if name == "relationship" else F.col("column_name")
        counted.append(
            df.groupBy(F.concat(F.lit(f"{name}:"), F.col("table_name"), F.lit("."), column).alias("check_name")).agg(
                F.count(F.lit(1)).alias("failures")
            )
        )
    report = records.quality_report(expected, counted)
    return store.write_version(report, "quality_report")


def _quality_report_sql() -> str:
    names = [f"row_count:{t}" for t in REPORT_TABLES] + [f"{n}:{t}.{c}" for n, cols in REPORT_CHECKS for t, c in cols]
    values = ", ".join(f"('{n}')" for n in names)
    row_counts = "\n  UNION ALL ".join(
        f"SELECT 'row_count:{t}' AS check_name, CASE WHEN (SELECT count(*) FROM {t}) = 0 THEN 1 ELSE 0 END AS failures" for t in REPORT_TABLES
    )
    return f"""
WITH k AS ({quality.CHECK_KEYS_SQL}),
a AS ({quality.CHECK_ACCEPTED_VALUES_SQL}),
r AS ({quality.CHECK_RANGE_SQL}),
rel AS ({quality.CHECK_RELATIONSHIP_SQL}),
names AS (SELECT * FROM (VALUES {values}) t(check_name)),
counts AS (
  {row_counts}
  UNION ALL SELECT 'keys:' || table_name || '.' || column_name, count(*) FROM k GROUP BY 1
  UNION ALL SELECT 'accepted_values:' || table_name || '.' || column_name, count(*) FROM a GROUP BY 1
  UNION ALL SELECT 'range:' || table_name || '.' || column_name, count(*) FROM r GROUP BY 1
  UNION ALL SELECT 'relationship:' || table_name || '.player_id', count(*) FROM rel GROUP BY 1)
SELECT n.check_name, coalesce(sum(c.failures), 0)::BIGINT AS failures, coalesce(sum(c.failures), 0) = 0 AS passed
FROM names n LEFT JOIN counts c USING (check_name)
GROUP BY n.check_name
"""


QUALITY_REPORT_SQL = _quality_report_sql()


# Declared column types as DuckDB names them, and the widenings that read
# without loss (stored type -> declared type).
ENFORCE_CONTRACT_SQL = """
WITH declared(table_name, column_name, dtype) AS (VALUES
  ('player_accounts', 'player_id', 'VARCHAR'), ('player_accounts', 'first_name', 'VARCHAR'),
  ('player_accounts', 'last_name', 'VARCHAR'), ('player_accounts', 'email', 'VARCHAR'),
  ('player_accounts', 'age', 'INTEGER'), ('player_accounts', 'state', 'VARCHAR'),
  ('player_accounts', 'risk_cohort', 'VARCHAR'),
  ('bet_transactions', 'bet_id', 'VARCHAR'), ('bet_transactions', 'player_id', 'VARCHAR'),
  ('bet_transactions', 'bet_timestamp', 'TIMESTAMP'), ('bet_transactions', 'sport_category', 'VARCHAR'),
  ('bet_transactions', 'market_type', 'VARCHAR'), ('bet_transactions', 'bet_amount', 'DOUBLE'),
  ('bet_transactions', 'odds_american', 'BIGINT'), ('bet_transactions', 'outcome', 'VARCHAR'),
  ('assessments', 'assessment_id', 'VARCHAR'), ('assessments', 'player_id', 'VARCHAR'),
  ('assessments', 'assessment_date', 'DATE'), ('assessments', 'sensitivity_to_loss', 'DOUBLE'),
  ('assessments', 'sensitivity_to_reward', 'DOUBLE'), ('assessments', 'risk_tolerance', 'DOUBLE'),
  ('assessments', 'decision_consistency', 'DOUBLE'), ('assessments', 'assessment_version', 'VARCHAR')),
widen(stored, dtype) AS (VALUES
  ('TINYINT', 'SMALLINT'), ('TINYINT', 'INTEGER'), ('TINYINT', 'BIGINT'), ('TINYINT', 'FLOAT'),
  ('TINYINT', 'DOUBLE'), ('TINYINT', 'DECIMAL'), ('SMALLINT', 'INTEGER'), ('SMALLINT', 'BIGINT'),
  ('SMALLINT', 'FLOAT'), ('SMALLINT', 'DOUBLE'), ('SMALLINT', 'DECIMAL'), ('INTEGER', 'BIGINT'),
  ('INTEGER', 'FLOAT'), ('INTEGER', 'DOUBLE'), ('INTEGER', 'DECIMAL'), ('BIGINT', 'DOUBLE'),
  ('BIGINT', 'DECIMAL'), ('FLOAT', 'DOUBLE'), ('DATE', 'TIMESTAMP'), ('DATE', 'TIMESTAMP WITH TIME ZONE'),
  ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE'), ('TIMESTAMP WITH TIME ZONE', 'TIMESTAMP')),
actual AS (SELECT table_name, column_name, split_part(data_type, '(', 1) AS stored FROM information_schema.columns
           WHERE table_name IN ('player_accounts', 'bet_transactions', 'assessments'))
SELECT d.table_name, d.column_name, 'missing' AS problem FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM actual a WHERE a.table_name = d.table_name AND lower(a.column_name) = lower(d.column_name))
UNION ALL
SELECT d.table_name, d.column_name, 'type' FROM declared d
JOIN actual a ON a.table_name = d.table_name AND lower(a.column_name) = lower(d.column_name)
WHERE a.stored <> d.dtype AND NOT EXISTS (SELECT 1 FROM widen w WHERE w.stored = a.stored AND w.dtype = d.dtype)
UNION ALL
SELECT a.table_name, a.column_name, 'extra' FROM actual a
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.table_name = a.table_name AND lower(d.column_name) = lower(a.column_name))
"""
