"""Add newly submitted notes, nudges, prompts and evidence queries to their logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_risk.functions.text import redact_pii
from wager_risk.operators.logs import result_summary
from wager_risk.operators.records import broken_rules
from wager_risk.sources.store import TableStore, append_rows

#: Name of each log in the combined listing, and its main text.
LOGS = {
    "analyst_notes": ("notes", "analyst_notes"),
    "nudge_log": ("nudges", "final_nudge"),
    "prompt_log": ("prompts", "prompt_text"),
    "query_log": ("queries", "final_sql"),
}


def _completed(accepted: DataFrame, table: str) -> DataFrame:
    """Accepted rows as they are stored: prompts redacted, gaps of queries filled."""
    if table == "prompt_log":
        return accepted.withColumn("prompt_text", redact_pii(F.trim("prompt_text")))
    if table == "query_log":
        return accepted.withColumns(
            {
                "prompt_text": F.coalesce("prompt_text", "purpose"),
                "draft_sql": F.coalesce("draft_sql", "final_sql"),
                "result_summary": result_summary(),
            }
        )
    return accepted


def _add_new(store: TableStore, rows: DataFrame, name: str, known: DataFrame | None) -> None:
    """Append the rows whose ``log_id`` isn't known yet, each once; write nothing when there are none."""
    new = rows.dropDuplicates(["log_id"])
    if known is not None:
        new = new.join(known.select("log_id"), "log_id", "left_anti")
    if not new.isEmpty():
        store.append_log(new, name)


def append_submissions(stored: DataFrame, submissions: DataFrame, table: str, store: TableStore) -> DataFrame:
    """The log ``table`` after ``submissions``.

    Submissions are checked as delivered.  Those that break a rule go to the
    quarantine log, with the names of the rules; the others are appended.
    Each counts once, however often it is delivered and in whichever run.
    Stored rows are neither checked nor changed, and have NULL in columns that
    were added since.
    """
    checked = submissions.withColumn("problems", broken_rules(table))
    rejected = checked.where(F.size("problems") > 0)
    accepted = checked.where(F.size("problems") == 0).drop("problems")
    _add_new(store, rejected, f"rejected_{table}", store.read_log(f"rejected_{table}"))
    _add_new(store, _completed(accepted, table), table, append_rows(stored, store.read_log(table)))
    return append_rows(stored, store.read_log(table))


def append_workflow_logs(logs: dict[str, tuple[DataFrame, DataFrame]], store: TableStore) -> DataFrame:
    """Append to several logs, given as (stored rows, submissions) by table, and list all their rows."""
    listings = [
        append_submissions(stored, submissions, table, store).select(
            F.lit(LOGS[table][0]).alias("log_name"), "log_id", "player_id", "analyst_id", F.col(LOGS[table][1]).alias("text"), "created_at"
        )
        for table, (stored, submissions) in logs.items()
    ]
    return reduce(DataFrame.unionByName, listings)
