"""Weights, thresholds and rule constants shared by the operators.

The values are the published scoring model; they live in frozen dataclasses
so a caller can run a what-if with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Scoring runs are anchored to an explicit instant; operators never read a clock.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)

# Component names in their fixed order: loss chase, bet escalation,
# market drift, temporal risk, assessment.
COMPONENTS = (
    "loss_chase_score",
    "bet_escalation_score",
    "market_drift_score",
    "temporal_risk_score",
    "assessment_risk_score",
)

# Driver codes of the components, in the same order.
DRIVER_CODES = ("LOSS_CHASE", "BET_ESCALATION", "MARKET_DRIFT", "TEMPORAL_RISK", "ASSESSMENT")

# Human labels of the components, in the same order.
COMPONENT_LABELS = ("Loss chase", "Bet escalation", "Market drift", "Temporal risk", "Assessment")

CATEGORIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


@dataclass(frozen=True)
class Ramp:
    """Linear ramp: 0 at or below ``lo`` (and for NULL), 1 at or above ``hi``."""

    lo: float
    hi: float


@dataclass(frozen=True)
class ScoringConfig:
    # Ramps of the behavioural components.
    loss_chase: Ramp = Ramp(0.40, 0.75)
    bet_escalation: Ramp = Ramp(1.2, 2.0)
    horizontal_drift: Ramp = Ramp(1.5, 3.0)
    vertical_drift: Ramp = Ramp(0.30, 0.60)
    temporal: Ramp = Ramp(0.20, 0.50)
    # Market drift blends three ramps with 0.33 each (not a third).
    drift_blend: tuple[float, float, float] = (0.33, 0.33, 0.33)
    # Composite weights for the five components, in component order.
    weights: tuple[float, float, float, float, float] = (0.30, 0.25, 0.15, 0.10, 0.20)
    # Category thresholds on the composite (quantised to 9 places first).
    critical: float = 0.80
    high: float = 0.60
    medium: float = 0.40
    # Escalation ratio given when bets follow a win but none follow a loss.
    undefined_escalation: float = 10.0
    escalation_cap: float = 10.0
    # Look-back windows in days.
    loss_window_days: int = 7
    recent_days: int = 7
    baseline_days: int = 90
    assessment_days: int = 90
    # Hours of day counted as abnormal by the drift model (inclusive).
    abnormal_hours: tuple[int, int] = (2, 5)


@dataclass(frozen=True)
class AssessmentWeights:
    """Assessment risk score = weighted markers / 100; consistency is inverted."""

    loss: float = 0.40
    reward: float = 0.25
    tolerance: float = 0.25
    inconsistency: float = 0.10
    neutral_marker: float = 50.0


# Market tier by upper-cased sport; anything else (NULL included) is 0.5.
MARKET_TIERS: dict[str, float] = {
    "NFL": 1.0,
    "NBA": 1.0,
    "MLB": 1.0,
    "NHL": 1.0,
    "SOCCER_EPL": 1.0,
    "NCAA_BASKETBALL": 0.7,
    "NCAA_FOOTBALL": 0.7,
    "TABLE_TENNIS": 0.2,
    "KOREAN_BASEBALL": 0.2,
    "ESPORTS": 0.2,
    "DARTS": 0.2,
}
DEFAULT_TIER = 0.5

# Signal weights used to rank the strongest signals of a case, in tie order.
SIGNAL_WEIGHTS: tuple[tuple[str, str, float], ...] = (
    ("LOSS_CHASE", "loss_chase_score", 1.15),
    ("BET_ESCALATION", "bet_escalation_score", 1.1),
    ("TEMPORAL_RISK", "temporal_risk_score", 1.0),
    ("ASSESSMENT", "assessment_risk_score", 1.0),
    ("MARKET_DRIFT", "market_drift_score", 0.95),
)

# Accepted enumerations of the staged tables.
ACCEPTED_SPORTS = ("NFL", "NBA", "MLB", "NHL", "SOCCER", "MMA", "TENNIS", "TABLE_TENNIS")
ACCEPTED_OUTCOMES = ("win", "loss")
ACCEPTED_STATES = ("MA", "NJ", "PA")

# Expected population mix of the account base and of the bet stream.
EXPECTED_SPORT_SHARES: dict[str, float] = {
    "NFL": 0.40,
    "NBA": 0.25,
    "MLB": 0.15,
    "NHL": 0.08,
    "SOCCER": 0.06,
    "MMA": 0.03,
    "TENNIS": 0.02,
    "TABLE_TENNIS": 0.01,
}
EXPECTED_COHORT_SHARES: dict[str, float] = {
    "LOW_RISK": 0.90,
    "MEDIUM_RISK": 0.08,
    "HIGH_RISK": 0.015,
    "CRITICAL": 0.005,
}
COHORT_WIN_RATES: dict[str, float] = {
    "LOW_RISK": 0.47,
    "MEDIUM_RISK": 0.45,
    "HIGH_RISK": 0.35,
    "CRITICAL": 0.30,
}
EXPECTED_STATE_SHARES: dict[str, float] = {"MA": 0.40, "NJ": 0.35, "PA": 0.25}


@dataclass(frozen=True)
class QueuePolicy:
    """Analyst-queue refill policy."""

    refill_below: int = 20
    target_size: int = 50
    quotas: tuple[tuple[str, int], ...] = (("CRITICAL", 6), ("HIGH", 12), ("MEDIUM", 20), ("LOW", 5))
    view_limit: int = 200


@dataclass(frozen=True)
class TriggerPolicy:
    abnormal_stake_multiple: float = 10.0
    abnormal_mean_days: int = 90
    abnormal_max_days: int = 30
    repeat_flag_days: int = 30
    repeat_flag_min: int = 3
    reversal_months: int = 6
    reversal_min: int = 3


@dataclass(frozen=True)
class FindingRules:
    """Thresholds of the corroboration and false-positive/negative flags."""

    late_night_min_bets: int = 8
    late_night_share: float = 0.35
    late_night_lift: float = 0.18
    escalation_score: float = 0.7
    escalation_ratio: float = 1.1
    high_model: float = 0.8
    low_behavior: float = 0.55
    high_behavior: float = 0.7
    low_sample_bets: int = 25
    moderate_model: float = 0.6
    assessment_high: float = 0.75
    assessment_low: float = 0.45


@dataclass(frozen=True)
class RunSettings:
    """Execution knobs that do not change results."""

    # Width of the time segments used to split the bet sequence of a very
    # active player so that it does not land in a single window task.
    segment_seconds: int = 6 * 3600
    extra: dict = field(default_factory=dict)
