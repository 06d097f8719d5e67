"""Declared schemas of the raw and workflow tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_ACCOUNTS = _struct(
    ("player_id", S),
    ("first_name", S),
    ("last_name", S),
    ("email", S),
    ("age", T.IntegerType()),
    ("state", S),
    ("risk_cohort", S),
    ("account_created_date", T.DateType()),
    ("self_excluded", T.BooleanType()),
    ("self_exclusion_history", S),
    ("account_status", S),
    ("updated_at", TS),
)

BET_TRANSACTIONS = _struct(
    ("bet_id", S),
    ("player_id", S),
    ("bet_timestamp", TS),
    ("sport_category", S),
    ("market_type", S),
    ("bet_amount", T.DoubleType()),
    ("odds_american", T.LongType()),
    ("outcome", S),
    ("loaded_at", TS),
)

ASSESSMENTS = _struct(
    ("assessment_id", S),
    ("player_id", S),
    ("assessment_date", T.DateType()),
    ("sensitivity_to_loss", T.DoubleType()),
    ("sensitivity_to_reward", T.DoubleType()),
    ("risk_tolerance", T.DoubleType()),
    ("decision_consistency", T.DoubleType()),
    ("assessment_version", S),
)

SCORE_HISTORY = _struct(
    ("audit_id", S),
    ("player_id", S),
    ("risk_category", S),
    ("composite_risk_score", T.DoubleType()),
    ("score_calculated_at", TS),
    ("state_jurisdiction", S),
    ("analyst_id", S),
    ("analyst_action", S),
    ("analyst_notes", S),
    ("customer_notification_sent", T.BooleanType()),
    ("intervention_type", S),
    ("review_duration_seconds", T.IntegerType()),
    ("created_at", TS),
)

QUEUE_CASES = _struct(
    ("case_id", S),
    ("player_id", S),
    ("risk_category", S),
    ("composite_risk_score", T.DoubleType()),
    ("assigned_at", TS),
    ("batch_id", S),
    ("status", S),
)

CASE_STATUS = _struct(
    ("case_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("status", S),
    ("started_at", TS),
    ("submitted_at", TS),
    ("updated_at", TS),
)

CASE_EVENTS = _struct(
    ("event_id", S),
    ("case_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("action", S),
    ("event_at", TS),
)

ANALYST_NOTES = _struct(
    ("log_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("analyst_action", S),
    ("analyst_notes", S),
    ("created_at", TS),
)

PROMPT_LOG = _struct(
    ("log_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("prompt_text", S),
    ("response_text", S),
    ("created_at", TS),
    ("route_type", S),
    ("tool_used", S),
)

QUERY_LOG = _struct(
    ("log_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("prompt_text", S),
    ("draft_sql", S),
    ("final_sql", S),
    ("purpose", S),
    ("result_summary", S),
    ("result_columns", S),
    ("result_rows", S),
    ("row_count", T.IntegerType()),
    ("duration_ms", T.IntegerType()),
    ("created_at", TS),
)

NUDGE_LOG = _struct(
    ("log_id", S),
    ("player_id", S),
    ("analyst_id", S),
    ("draft_nudge", S),
    ("final_nudge", S),
    ("validation_status", S),
    ("validation_violations", S),
    ("created_at", TS),
)

CASE_REVIEWS = _struct(("doc_path", S), ("body", S))

TRIGGER_LOG = _struct(
    ("player_id", S),
    ("state", S),
    ("rule", S),
    ("triggered", T.BooleanType()),
    ("reason", S),
    ("sql_text", S),
    ("row_count", T.IntegerType()),
    ("created_at", TS),
)

DRAFT_NOTES = _struct(
    ("player_id", S),
    ("analyst_id", S),
    ("draft_notes", S),
    ("draft_action", S),
    ("updated_at", TS),
)

RISK_EXPLANATIONS = _struct(
    ("explanation_id", S),
    ("player_id", S),
    ("composite_risk_score", T.DoubleType()),
    ("risk_category", S),
    ("total_bets_7d", T.LongType()),
    ("total_wagered_7d", T.DoubleType()),
    ("loss_chase_score", T.DoubleType()),
    ("bet_escalation_score", T.DoubleType()),
    ("market_drift_score", T.DoubleType()),
    ("temporal_risk_score", T.DoubleType()),
    ("assessment_risk_score", T.DoubleType()),
    ("state_jurisdiction", S),
    ("risk_verdict", S),
    ("explanation", S),
    ("key_evidence", T.ArrayType(S)),
    ("recommended_action", S),
    ("draft_customer_nudge", S),
    ("regulatory_notes", S),
    ("created_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "player_accounts": PLAYER_ACCOUNTS,
    "bet_transactions": BET_TRANSACTIONS,
    "assessments": ASSESSMENTS,
    "score_history": SCORE_HISTORY,
    "queue_cases": QUEUE_CASES,
    "case_status": CASE_STATUS,
    "case_events": CASE_EVENTS,
    "analyst_notes": ANALYST_NOTES,
    "prompt_log": PROMPT_LOG,
    "query_log": QUERY_LOG,
    "nudge_log": NUDGE_LOG,
    "case_reviews": CASE_REVIEWS,
    "risk_explanations": RISK_EXPLANATIONS,
}

# Columns every raw input must carry for the cleaning step to run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "player_accounts": ("player_id", "first_name", "last_name", "email", "age", "state", "risk_cohort"),
    "bet_transactions": (
        "bet_id",
        "player_id",
        "bet_timestamp",
        "sport_category",
        "market_type",
        "bet_amount",
        "odds_american",
        "outcome",
    ),
    "assessments": (
        "assessment_id",
        "player_id",
        "assessment_date",
        "sensitivity_to_loss",
        "sensitivity_to_reward",
        "risk_tolerance",
        "decision_consistency",
        "assessment_version",
    ),
}
