"""Record-level validation of the workflow logs and the data-quality report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Player ids: PLR_, 4 to 6 digits, _, a two-letter state.
PLAYER_ID_PATTERN = r"^PLR_\d{4,6}_[A-Z]{2}$"


def _len_rule(col: str, lo: int, hi: int, required: bool = True) -> tuple[str, Column]:
    n = F.length(F.col(col))
    bad = (n < lo) | (n > hi)
    if required:
        bad = F.col(col).isNull() | bad
    return f"{col}_length_{lo}_{hi}", bad


def _rules_for(table: str) -> list[tuple[str, Column]]:
    pid = ("player_id_format", F.col("player_id").isNull() | ~F.col("player_id").rlike(PLAYER_ID_PATTERN))
    analyst = _len_rule("analyst_id", 3, 100)
    if table == "analyst_notes":
        return [pid, analyst, _len_rule("analyst_action", 3, 200), _len_rule("analyst_notes", 10, 2000)]
    if table == "nudge_log":
        return [
            pid,
            analyst,
            _len_rule("draft_nudge", 5, 2000),
            _len_rule("final_nudge", 5, 2000, required=False),
            ("validation_status_value", F.col("validation_status").isNotNull() & ~F.col("validation_status").isin("VALID", "INVALID")),
        ]
    if table == "prompt_log":
        return [pid, analyst, _len_rule("prompt_text", 8, 3000)]
    if table == "query_log":
        return [
            pid,
            analyst,
            _len_rule("prompt_text", 10, 2000, required=False),
            _len_rule("draft_sql", 10, 8000, required=False),
            _len_rule("final_sql", 10, 8000),
            _len_rule("purpose", 5, 500, required=False),
            _len_rule("result_summary", 5, 1000, required=False),
            ("row_count_non_negative", F.col("row_count") < 0),
            ("duration_ms_non_negative", F.col("duration_ms") < 0),
        ]
    if table == "case_events":
        return [
            pid,
            analyst,
            ("case_id_matches_player", F.col("case_id") != F.concat(F.lit("CASE-"), F.col("player_id"))),
            ("action_value", ~F.lower(F.trim(F.col("action"))).isin("start", "submit")),
        ]
    raise ValueError(f"no record rules for {table}")


ID_COLUMN = {"analyst_notes": "log_id", "nudge_log": "log_id", "query_log": "log_id", "case_events": "event_id"}


def broken_rules(table: str) -> Column:
    """Names of the rules that a record of ``table`` breaks."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in _rules_for(table)]))


def validate_records(df: DataFrame, table: str) -> DataFrame:
    """One row per (record, broken rule): id formats, text lengths, bounds and
    enumerations of a workflow log.  The rules of a row are evaluated
    together into one array and exploded, so the table is scanned once."""
    broken = df.select(
        F.col(ID_COLUMN[table]).alias("record_id"), F.explode(broken_rules(table)).alias("rule")
    )
    return broken.select(F.lit(table).alias("table_name"), "record_id", "rule")


def quality_report(check_names: Sequence[str], counts: Sequence[DataFrame]) -> DataFrame:
    """One row per named check with its number of failing rows and a pass
    flag, in the given order.

    ``counts`` are small DataFrames of ``(check_name, failures)``, each one
    grouped count over a table of failing rows, so every failing-row table
    is scanned once however many checks it serves.
    """
    spark = counts[0].sparkSession
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    totals = union.groupBy("check_name").agg(F.sum("failures").alias("failures"))
    names = spark.createDataFrame([(n, i) for i, n in enumerate(check_names)], "check_name string, _pos int")
    return (
        F.broadcast(names)
        .join(totals, "check_name", "left")
        .select("check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"), "_pos")
        .withColumn("passed", F.col("failures") == 0)
        .orderBy("_pos")
        .drop("_pos")
    )
