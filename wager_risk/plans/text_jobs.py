"""Named jobs over the workflow logs and review documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wager_risk.operators import logs
from wager_risk.sources.tables import Tables


def redact_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyst notes and prompts with e-mail addresses and field names masked."""
    t = Tables(spark, base_dir)
    return logs.redact_logs(t.analyst_notes, t.prompt_log)


def validate_nudges(spark: SparkSession, base_dir: str, extra_resource_pattern: str | None = None) -> DataFrame:
    """Tone-rule check of every drafted player message."""
    return logs.validate_nudges(Tables(spark, base_dir).nudge_log, extra_resource_pattern)


def route_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword routing of every analyst prompt."""
    return logs.route_prompts(Tables(spark, base_dir).prompt_log)


def audit_query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read-only policy audit of every logged evidence query."""
    return logs.audit_query_log(Tables(spark, base_dir).query_log)


def decode_log_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lists from the JSON text of the query and nudge logs."""
    t = Tables(spark, base_dir)
    return logs.decode_log_payloads(t.query_log, t.nudge_log)


def summarize_query_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result summary (filled when missing) and ten-row preview per query."""
    return logs.summarize_query_results(Tables(spark, base_dir).query_log)


def parse_case_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structured fields of every case review document."""
    return logs.parse_case_reviews(Tables(spark, base_dir).case_reviews)
