"""What an operator tells its analysts to do about a case.

The texts are an operator's own, so jobs take a ``CasePolicy``; the default only
names the next step.  Entries apply in the order in which they are listed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entry:
    """A text for all cases, or for those of one category, one state or both."""

    text: str
    category: str | None = None
    state: str | None = None
    #: Only where the state's trigger has fired for the player.
    if_triggered: bool = False


@dataclass(frozen=True)
class CasePolicy:
    recommendations: tuple[Entry, ...]
    options: tuple[Entry, ...]
    notes: tuple[Entry, ...]
    #: The note of a case to which no entry of ``notes`` applies.
    other_note: str = "No state trigger applies"


DEFAULT_POLICY = CasePolicy(
    recommendations=(
        Entry("Review now", category="CRITICAL"),
        Entry("Review", category="HIGH"),
        Entry("Watch", category="MEDIUM"),
        Entry("No step needed", category="LOW"),
        *(Entry(f"Check the {state} trigger", state=state) for state in ("MA", "NJ", "PA")),
    ),
    options=(
        Entry("Contact"),
        Entry("Close"),
        Entry("Escalate", category="CRITICAL"),
        Entry("Escalate", category="HIGH"),
        *(Entry(f"Report under the {state} rule", state=state, if_triggered=True) for state in ("MA", "NJ", "PA")),
    ),
    notes=tuple(Entry(f"{state} trigger applies", state=state) for state in ("MA", "NJ", "PA")),
)


def applicable(entries: Iterable[Entry], category: Column, state: Column, fired: Column | None = None) -> Column:
    """Array of the texts that apply to a case, each once; ``fired`` lists the states whose trigger fired."""
    texts = []
    for entry in entries:
        applies = F.lit(True)
        if entry.category is not None:
            applies &= category.eqNullSafe(entry.category)
        if entry.state is not None and not entry.if_triggered:
            applies &= state.eqNullSafe(entry.state)
        if entry.if_triggered:
            applies &= F.coalesce(F.array_contains(fired, entry.state), F.lit(False)) if fired is not None else F.lit(False)
        texts.append(F.when(applies, F.lit(entry.text)))
    return F.array_distinct(F.array_compact(F.array(*texts))) if texts else F.array().cast("array<string>")
