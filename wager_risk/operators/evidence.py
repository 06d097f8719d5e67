"""Case evidence: behaviour metrics, stake patterns, chase states, findings,
decisions and deterministic case notes.

Metrics for all players come from one conditional aggregate over the bets
(one scan, one shuffle), instead of a query per player.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_risk.config import CATEGORIES, FindingRules, RunSettings
from wager_risk.functions.columns import hour_between, in_window, market_tier, safe_ratio, ts_lit
from wager_risk.functions.sequence import sums_after, with_previous, with_run_length
from wager_risk.operators.features import assessment_score
from wager_risk.operators.scoring import top_signals_column
from wager_risk.operators.staging import MARKERS


def _stake() -> Column:
    return F.col("bet_amount")


def _count(cond: Column) -> tuple[str, Column]:
    return "sum", F.when(cond, 1).otherwise(0)


def _after_outcome(bets: DataFrame, totals: dict[str, tuple[str, Column]], run: RunSettings) -> DataFrame:
    """Per player, number and mean stake of the bets after a loss and after a win, and ``totals``."""
    return sums_after(
        bets, "player_id", "bet_timestamp", "bet_id", "outcome", ["loss", "win"], "bet_amount", totals, run.segment_seconds
    )


def behavior_metrics(
    bets: DataFrame,
    player_ids: DataFrame,
    as_of: dt.datetime,
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Per player: bet counts and stakes at 7, 30 and 90 days, 30- and 90-day
    mean stake, 30-day largest stake, night share (hours 0-5) at 30 and 90
    days, and the 90-day stake escalation ratio after losses versus wins.
    Undefined values are 0."""
    b = bets.where(in_window("bet_timestamp", as_of, 90)).select(
        "player_id", "bet_id", "bet_timestamp", "bet_amount", "outcome"
    )
    in7 = F.col("bet_timestamp") >= ts_lit(as_of - dt.timedelta(days=7))
    in30 = F.col("bet_timestamp") >= ts_lit(as_of - dt.timedelta(days=30))
    night = hour_between("bet_timestamp", 0, 5)
    totals = {
        "bets_7d": _count(in7),
        "bets_30d": _count(in30),
        "bets_90d": _count(F.lit(True)),
        "stake_7d": ("sum", F.when(in7, _stake())),
        "stake_30d": ("sum", F.when(in30, _stake())),
        "stake_90d": ("sum", _stake()),
        "max_stake_30d": ("max", F.when(in30, _stake())),
        "night_30d": _count(in30 & night),
        "night_90d": _count(night),
    }
    agg = _after_outcome(b, totals, run)
    joined = player_ids.select("player_id").join(agg, "player_id", "left")
    z = F.lit(0.0)
    return joined.select(
        "player_id",
        F.coalesce(F.col("bets_7d"), F.lit(0)).cast("long").alias("bets_7d"),
        F.coalesce(F.col("bets_30d"), F.lit(0)).cast("long").alias("bets_30d"),
        F.coalesce(F.col("bets_90d"), F.lit(0)).cast("long").alias("bets_90d"),
        F.coalesce(F.col("stake_7d").cast("double"), z).alias("stake_7d"),
        F.coalesce(F.col("stake_30d").cast("double"), z).alias("stake_30d"),
        F.coalesce(F.col("stake_90d").cast("double"), z).alias("stake_90d"),
        safe_ratio(F.col("stake_30d").cast("double"), F.col("bets_30d")).alias("avg_stake_30d"),
        safe_ratio(F.col("stake_90d").cast("double"), F.col("bets_90d")).alias("avg_stake_90d"),
        F.coalesce(F.col("max_stake_30d").cast("double"), z).alias("max_stake_30d"),
        safe_ratio(F.col("night_30d"), F.col("bets_30d")).alias("night_share_30d"),
        safe_ratio(F.col("night_90d"), F.col("bets_90d")).alias("night_share_90d"),
        safe_ratio(F.col("mean_after_loss"), F.col("mean_after_win")).alias("escalation_ratio_90d"),
    )


def recent_activity(
    bets: DataFrame,
    player_ids: DataFrame,
    as_of: dt.datetime | None = None,
    days: int = 7,
) -> DataFrame:
    """Per player: count, total, mean and largest stake of the last ``days``
    days (closed at both ends).  Without ``as_of`` the anchor is the latest
    bet in the table, computed as a one-row aggregate and broadcast."""
    if as_of is not None:
        b = bets.where(in_window("bet_timestamp", as_of, days))
    else:
        anchor = bets.select(F.max("bet_timestamp")).scalar()
        b = bets.where((F.col("bet_timestamp") <= anchor) & (F.col("bet_timestamp") >= anchor - F.make_dt_interval(F.lit(days))))
    agg = b.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("bet_count"),
        F.sum("bet_amount").cast("double").alias("total_stake"),
        F.max("bet_amount").cast("double").alias("max_stake"),
    )
    joined = player_ids.select("player_id").join(agg, "player_id", "left")
    return joined.select(
        "player_id",
        F.coalesce(F.col("bet_count"), F.lit(0)).cast("long").alias("bet_count"),
        F.coalesce(F.col("total_stake"), F.lit(0.0)).alias("total_stake"),
        F.try_divide(F.col("total_stake"), F.col("bet_count").cast("double")).alias("avg_stake"),
        "max_stake",
    )


def late_night_activity(bets: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per player with any: number and mean stake of bets in hours 0-5 of the
    last ``days`` days."""
    b = bets.where(in_window("bet_timestamp", as_of, days) & hour_between("bet_timestamp", 0, 5))
    return b.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("night_bets"),
        (F.sum("bet_amount").cast("double") / F.count(F.lit(1))).alias("avg_night_stake"),
    )


def stake_after_outcome(bets: DataFrame, run: RunSettings = RunSettings()) -> DataFrame:
    """Whole-history mean stake after a loss and after a win, and their ratio
    to two places (NULL when undefined)."""
    agg = _after_outcome(bets, {}, run).withColumnsRenamed({"mean_after_loss": "avg_after_loss", "mean_after_win": "avg_after_win"})
    ratio = F.when(F.col("avg_after_win") != 0, F.round(F.col("avg_after_loss") / F.col("avg_after_win"), 2))
    return agg.select("player_id", "avg_after_loss", "avg_after_win", ratio.alias("stake_ratio"))


def player_bet_metrics(bets: DataFrame, run: RunSettings = RunSettings()) -> DataFrame:
    """Whole-history chase share, escalation ratio, mean market tier and
    night share (hours 2-5) per player, as used to validate the population."""
    totals = {
        "bets": _count(F.lit(True)),
        "tiers": ("sum", market_tier("sport_category")),
        "night": _count(hour_between("bet_timestamp", 2, 5)),
    }
    agg = _after_outcome(bets, totals, run)
    escalation = F.when(
        F.col("mean_after_loss").isNull() | F.col("mean_after_win").isNull(), F.lit(1.0)
    ).otherwise(F.col("mean_after_loss") / F.greatest(F.col("mean_after_win"), F.lit(0.01)))
    return agg.select(
        "player_id",
        "bets",
        (F.col("count_after_loss") / F.greatest(F.col("bets") - 1, F.lit(1))).cast("double").alias("after_loss_share"),
        escalation.alias("escalation_ratio"),
        (F.col("tiers") / F.col("bets")).alias("avg_market_tier"),
        (F.col("night").cast("double") / F.col("bets")).alias("night_share"),
    )


def chase_states(bets: DataFrame, run: RunSettings = RunSettings()) -> DataFrame:
    """Label every bet by the run of losses immediately before it: 0 NORMAL,
    1 CHASING, 2+ ESCALATING.  Any outcome other than exactly ``loss``
    (NULL, push, mis-cased text) ends a run."""
    b = bets.select("bet_id", "player_id", "bet_timestamp", (F.col("outcome") == "loss").alias("_loss"))
    seq = with_run_length(
        b, "player_id", "bet_timestamp", "bet_id", "_loss", run.segment_seconds, "prior_losses",
    )
    state = (
        F.when(F.col("prior_losses") == 0, "NORMAL")
        .when(F.col("prior_losses") == 1, "CHASING")
        .otherwise("ESCALATING")
    )
    return seq.select("bet_id", "player_id", "bet_timestamp", "prior_losses", state.alias("chase_state"))


def assessment_rating(assessments: DataFrame) -> DataFrame:
    """Weighted marker score of every complete assessment, rated
    HIGH_RISK (>= 0.80), MODERATE_RISK (>= 0.60) or LOW_RISK."""
    complete = assessments.where(F.col(MARKERS[0]).isNotNull())
    for m in MARKERS[1:]:
        complete = complete.where(F.col(m).isNotNull())
    # Exact decimal arithmetic, so a score that is exactly half-way rounds up.
    d = [F.col(m).cast("decimal(5,2)") for m in MARKERS]
    w = [F.lit(Decimal(x)) for x in ("0.40", "0.25", "0.25", "0.10")]
    exact = (w[0] * d[0] + w[1] * d[1] + w[2] * d[2] + w[3] * (F.lit(Decimal("100")) - d[3])) / F.lit(Decimal("100"))
    score = F.round(exact, 4).cast("double")
    rated = complete.select("assessment_id", "player_id", score.alias("score"))
    return rated.withColumn(
        "rating",
        F.when(F.col("score") >= 0.80, "HIGH_RISK").when(F.col("score") >= 0.60, "MODERATE_RISK").otherwise("LOW_RISK"),
    )


# -- findings and decisions ---------------------------------------------------

def _behavior() -> Column:
    return (
        F.col("loss_chase_score") + F.col("bet_escalation_score") + F.col("market_drift_score") + F.col("temporal_risk_score")
    ) / 4.0


def _finding_flags(rules: FindingRules) -> list[Column]:
    """Flags of a row with scores, metrics and ``behavior``."""
    r = rules
    return [
        (
            (F.col("bets_30d") >= r.late_night_min_bets)
            & (F.col("night_share_30d") >= r.late_night_share)
            & (F.col("night_share_30d") >= F.col("night_share_90d") + r.late_night_lift)
        ).alias("unusual_late_night"),
        ((F.col("bet_escalation_score") >= r.escalation_score) & (F.col("escalation_ratio_90d") < r.escalation_ratio)).alias(
            "escalation_not_confirmed"
        ),
        ((F.col("composite_risk_score") >= r.high_model) & (F.col("behavior") < r.low_behavior)).alias(
            "high_model_low_behavior"
        ),
        (F.col("bets_90d") < r.low_sample_bets).alias("low_sample"),
        ((F.col("composite_risk_score") < r.moderate_model) & (F.col("behavior") >= r.high_behavior)).alias(
            "moderate_model_high_behavior"
        ),
        ((F.col("assessment_risk_score") >= r.assessment_high) & (F.col("behavior") < r.low_behavior)).alias(
            "assessment_high_behavior_low"
        ),
        ((F.col("assessment_risk_score") < r.assessment_low) & (F.col("behavior") >= r.high_behavior)).alias(
            "assessment_low_behavior_high"
        ),
    ]


def case_findings(scores: DataFrame, metrics: DataFrame, rules: FindingRules = FindingRules()) -> DataFrame:
    """Corroboration, false-positive and false-negative flags per scored player.

    ``behavior`` is the mean of the four behavioural components; the flags
    compare it with the model composite and the assessment, and check the
    late-night and escalation signals against the player's own baseline.
    """
    j = scores.join(metrics, "player_id", "inner").withColumn("behavior", _behavior())
    return j.select("player_id", "behavior", *_finding_flags(rules))


# Message to the player by leading signal: one fact the player can check, one
# tool that fits it, and where to get help.
_WHERE_TO_TURN = " It's up to you. The Responsible Gaming Center has the settings, and people to talk to if you'd like support."
NUDGE_TEMPLATES = {
    "LOSS_CHASE": "Your last bets followed losses more often than before. A daily loss cap ends a bad day early." + _WHERE_TO_TURN,
    "TEMPORAL_RISK": "More of your bets now fall between midnight and morning. Betting hours can be switched off for the night." + _WHERE_TO_TURN,
    "ASSESSMENT": "Your questionnaire answers changed since last time. A budget set in advance makes each choice simpler." + _WHERE_TO_TURN,
    "GENERIC": "Your betting this month differs from earlier months. Your activity statement shows where." + _WHERE_TO_TURN,
}


def _decision() -> list[Column]:
    """Decision, days to the next look and strongest signal of a row with scores."""
    cat = F.col("risk_category")
    return [
        F.when(cat.isin("CRITICAL", "HIGH"), "ESCALATE").otherwise("APPROVE").alias("decision"),
        F.when(cat == "CRITICAL", 7).when(cat == "HIGH", 10).otherwise(14).alias("follow_up_days"),
        top_signals_column()[0].alias("lead_signal"),
    ]


def case_decisions(scores: DataFrame, *extra: Column) -> DataFrame:
    """Proposed decision, follow-up interval and nudge template per scored
    player: ESCALATE for CRITICAL or HIGH (follow up in 7 or 10 days), else
    APPROVE (14 days); the template follows the strongest weighted signal.
    ``extra`` columns of the scores are added at the end."""
    lead = top_signals_column()[0]
    template = (
        F.when(lead == "LOSS_CHASE", "LOSS_CHASE")
        .when(lead == "TEMPORAL_RISK", "TEMPORAL_RISK")
        .when(lead == "ASSESSMENT", "ASSESSMENT")
        .otherwise("GENERIC")
    )
    texts = F.create_map(*[x for k, v in NUDGE_TEMPLATES.items() for x in (F.lit(k), F.lit(v))])
    return scores.select(
        "player_id",
        "risk_category",
        "composite_risk_score",
        *_decision(),
        template.alias("nudge_template"),
        texts[template].alias("nudge_text"),
        *extra,
    )


def _fmt(c: Column) -> Column:
    return F.format_number(c, 2)


def _fmt0(c: Column) -> Column:
    return F.format_number(c, 0)


def corroboration_checks(candidates: DataFrame, metrics: DataFrame) -> DataFrame:
    """Two state-specific checks per case candidate (one row per check).

    MA: abnormal stake (30-day max over 10x the 90-day mean) and a late-night
    rise of at least 0.18 over baseline.  NJ: current category HIGH or
    CRITICAL, and escalation ratio >= 1.25.  PA and others: CRITICAL with
    escalation >= 1.3, and escalation >= 1.25.
    """
    j = candidates.select("player_id", "state_jurisdiction", "risk_category").join(metrics, "player_id", "inner")
    esc = F.col("escalation_ratio_90d")
    night_lift = F.col("night_share_30d") - F.col("night_share_90d")
    abnormal = (F.col("avg_stake_90d") > 0) & (F.col("max_stake_30d") > F.col("avg_stake_90d") * 10)
    high = F.col("risk_category").isin("HIGH", "CRITICAL")
    st = F.col("state_jurisdiction")

    def check(name: Column, hit: Column, reason: Column) -> Column:
        return F.struct(name.alias("check_name"), F.coalesce(hit, F.lit(False)).alias("triggered"), reason.alias("reason"))

    ma = F.array(
        check(
            F.lit("Regulatory Trigger Check - MA"),
            abnormal,
            F.concat(F.lit("30-day max stake "), _fmt(F.col("max_stake_30d")), F.lit(" vs 90-day mean "), _fmt(F.col("avg_stake_90d"))),
        ),
        check(
            F.lit("Temporal Corroboration - MA"),
            night_lift >= 0.18,
            F.concat(F.lit("night share 30d "), _fmt(F.col("night_share_30d")), F.lit(" vs 90d "), _fmt(F.col("night_share_90d"))),
        ),
    )
    nj = F.array(
        check(F.lit("Regulatory Trigger Check - NJ"), high, F.concat(F.lit("current category "), F.coalesce(F.col("risk_category"), F.lit("NONE")))),
        check(F.lit("Escalation Corroboration - NJ"), esc >= 1.25, F.concat(F.lit("escalation ratio "), _fmt(esc))),
    )
    other = F.array(
        check(
            F.concat(F.lit("Regulatory Trigger Check - "), F.coalesce(st, F.lit("UNKNOWN"))),
            (F.col("risk_category") == "CRITICAL") & (esc >= 1.3),
            F.concat(F.lit("critical with escalation ratio "), _fmt(esc)),
        ),
        check(
            F.concat(F.lit("Escalation Corroboration - "), F.coalesce(st, F.lit("UNKNOWN"))),
            esc >= 1.25,
            F.concat(F.lit("escalation ratio "), _fmt(esc)),
        ),
    )
    checks = F.when(st == "MA", ma).when(st == "NJ", nj).otherwise(other)
    return j.select("player_id", "state_jurisdiction", F.inline(checks))


def case_narratives(
    scores: DataFrame, metrics: DataFrame, assessment: DataFrame, rules: FindingRules = FindingRules()
) -> DataFrame:
    """A deterministic analyst note per case: summary, evidence, false-positive
    and false-negative checks, rationale, follow-up and assessment context.

    Findings and decision follow from a player's own scores and metrics, so
    they are columns of the one joined row.
    """
    j = (
        scores.join(metrics, "player_id", "inner")
        .join(assessment.select("player_id", *MARKERS), "player_id", "left")
        .withColumn("behavior", _behavior())
        .select("*", *_finding_flags(rules), *_decision())
    )
    n2, n0 = _fmt, _fmt0
    signals = F.array_join(top_signals_column(), ", ")
    summary = F.concat(
        F.col("risk_category"), F.lit(" case for "), F.col("player_id"), F.lit(": leading signals "), signals,
        F.lit("; composite "), n2(F.col("composite_risk_score")), F.lit("."),
    )
    evidence = F.concat(
        F.lit("Activity: "), F.col("bets_7d").cast("string"), F.lit(" bets totalling "), n0(F.col("stake_7d")),
        F.lit(" in 7 days, "), F.col("bets_90d").cast("string"), F.lit(" bets in 90 days. Stake after losses is "),
        n2(F.col("escalation_ratio_90d")), F.lit("x the stake after wins; mean stake "), n0(F.col("avg_stake_30d")),
        F.lit(" over 30 days against "), n0(F.col("avg_stake_90d")), F.lit(" over 90 days."),
    )
    fp = F.array_compact(
        F.array(
            F.when(~F.col("unusual_late_night"), F.lit("Night share: no rise against the past 90 days.")),
            F.when(F.col("escalation_not_confirmed"), F.lit("Escalation: average stakes after a loss and after a win are close.")),
            F.when(F.col("high_model_low_behavior"), F.lit("Score: only few of the raw indicators exceed their limits.")),
            F.when(F.col("low_sample"), F.lit("Sample: too few bets for stable ratios.")),
        )
    )
    fn = F.array_compact(
        F.array(
            F.when(F.col("moderate_model_high_behavior"), F.lit("Score: lower than the raw indicators suggest.")),
            F.when(F.col("assessment_high_behavior_low"), F.lit("Questionnaire: points higher than the bets do.")),
            F.when(F.col("assessment_low_behavior_high"), F.lit("Questionnaire: points lower than the bets do.")),
        )
    )
    none_fp = F.lit("Nothing suggests that the score is too high.")
    none_fn = F.lit("Nothing suggests that the score is too low.")
    rationale = F.concat(
        F.lit("Decision "), F.col("decision"), F.lit(" led by "), F.col("lead_signal"), F.lit(" (strongest signal).")
    )
    follow = F.concat(F.lit("Next look in "), F.col("follow_up_days").cast("string"), F.lit(" days."))
    ctx = F.concat(
        F.lit("Assessment markers: loss "), F.coalesce(n0(F.col(MARKERS[0])), F.lit("n/a")),
        F.lit(", reward "), F.coalesce(n0(F.col(MARKERS[1])), F.lit("n/a")),
        F.lit(", tolerance "), F.coalesce(n0(F.col(MARKERS[2])), F.lit("n/a")),
        F.lit(", consistency "), F.coalesce(n0(F.col(MARKERS[3])), F.lit("n/a")), F.lit("."),
    )
    note = F.concat_ws(
        " ",
        summary,
        F.concat(F.lit("Evidence: "), evidence),
        F.concat(F.lit("False-positive checks: "), F.when(F.size(fp) > 0, F.array_join(fp, " ")).otherwise(none_fp)),
        F.concat(F.lit("False-negative checks: "), F.when(F.size(fn) > 0, F.array_join(fn, " ")).otherwise(none_fn)),
        F.concat(F.lit("Rationale: "), rationale),
        F.concat(F.lit("Follow-up: "), follow),
        ctx,
    )
    return j.select("player_id", "decision", summary.alias("summary"), note.alias("case_note"))


def score_trend(history: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per player in the score history: number of runs, the latest and the
    previous run (time, composite score, category), the score change and its
    direction: RISING or FALLING when the change exceeds ``tolerance``,
    STABLE within it, NEW when the player has a single run.

    Only the two newest runs of a player matter.  Filtering ``row_number()``
    on the literal 2 lets Spark keep at most two rows per player in every map
    task before the shuffle, so a player with a very long history costs no
    more than any other; the run count is a map-side combined aggregate.
    """
    h = history.where(
        F.col("player_id").isNotNull() & F.col("score_calculated_at").isNotNull() & F.col("composite_risk_score").isNotNull()
    ).select("player_id", "audit_id", "score_calculated_at", "composite_risk_score", "risk_category")
    newest = Window.partitionBy("player_id").orderBy(F.col("score_calculated_at").desc(), F.col("audit_id").desc())
    top = h.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= 2)
    run = F.struct("score_calculated_at", "composite_risk_score", "risk_category")
    pair = top.groupBy("player_id").agg(
        F.max(F.when(F.col("_rn") == 1, run)).alias("_l"), F.max(F.when(F.col("_rn") == 2, run)).alias("_p")
    )
    runs = h.groupBy("player_id").agg(F.count(F.lit(1)).alias("runs"))
    change = F.col("_l.composite_risk_score") - F.col("_p.composite_risk_score")
    direction = (
        F.when(F.col("_p").isNull(), "NEW")
        .when(change > tolerance, "RISING")
        .when(change < -tolerance, "FALLING")
        .otherwise("STABLE")
    )
    return pair.join(runs, "player_id", "inner").select(
        "player_id",
        "runs",
        F.col("_l.score_calculated_at").alias("latest_at"),
        F.col("_l.composite_risk_score").alias("latest_score"),
        F.col("_l.risk_category").alias("latest_category"),
        F.col("_p.score_calculated_at").alias("previous_at"),
        F.col("_p.composite_risk_score").alias("previous_score"),
        F.col("_p.risk_category").alias("previous_category"),
        change.alias("score_change"),
        direction.alias("direction"),
    )


def category_transitions(history: DataFrame, run: RunSettings = RunSettings()) -> DataFrame:
    """Moves between risk categories from each scoring run of a player to
    their next one, over the whole score history: one row per (from, to)
    pair with the number of moves and of distinct players making them, and
    whether the move escalates (a higher category).

    The previous run comes from the segmented sequence helper, so a player
    with a very long history is spread over many tasks; the counts combine
    map-side.
    """
    h = history.where(F.col("player_id").isNotNull() & F.col("score_calculated_at").isNotNull()).select(
        "player_id", "audit_id", "score_calculated_at", "risk_category"
    )
    seq = with_previous(
        h, "player_id", "score_calculated_at", "audit_id", ["risk_category"], 7 * 86400,
    )
    moves = seq.where(F.col("has_prev")).select(
        F.col("prev_risk_category").alias("from_category"), F.col("risk_category").alias("to_category"), "player_id"
    )
    counts = moves.groupBy("from_category", "to_category").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("player_id").alias("players")
    )
    def severity(c: Column) -> Column:
        pos = F.array_position(F.array(*[F.lit(x) for x in CATEGORIES]), c)
        return F.when(pos > 0, pos)

    return counts.withColumn("escalation", severity(F.col("to_category")) > severity(F.col("from_category")))


BEHAVIOR_METRICS_SQL = """
WITH p AS (SELECT DISTINCT player_id FROM player_accounts WHERE player_id IS NOT NULL),
b AS (SELECT player_id, bet_id, bet_timestamp, CAST(bet_amount AS DECIMAL(10,2))::DOUBLE AS amt, outcome
      FROM bet_transactions WHERE bet_timestamp IS NOT NULL AND bet_amount > 0
        AND bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY AND bet_timestamp <= TIMESTAMP '2027-01-01'),
l AS (SELECT *, lag(outcome) OVER (PARTITION BY player_id ORDER BY bet_timestamp, bet_id) AS prev,
             bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY AS in7,
             bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 30 DAY AS in30,
             hour(bet_timestamp) BETWEEN 0 AND 5 AS night FROM b),
a AS (SELECT player_id,
             count(*) FILTER (WHERE in7) AS bets_7d, count(*) FILTER (WHERE in30) AS bets_30d, count(*) AS bets_90d,
             coalesce(sum(amt) FILTER (WHERE in7), 0) AS stake_7d, coalesce(sum(amt) FILTER (WHERE in30), 0) AS stake_30d,
             coalesce(sum(amt), 0) AS stake_90d, max(amt) FILTER (WHERE in30) AS max_stake_30d,
             count(*) FILTER (WHERE in30 AND night) AS n30, count(*) FILTER (WHERE night) AS n90,
             avg(amt) FILTER (WHERE prev = 'loss') AS al, avg(amt) FILTER (WHERE prev = 'win') AS aw
      FROM l GROUP BY player_id)
SELECT p.player_id, coalesce(bets_7d, 0) AS bets_7d, coalesce(bets_30d, 0) AS bets_30d, coalesce(bets_90d, 0) AS bets_90d,
       coalesce(stake_7d, 0.0) AS stake_7d, coalesce(stake_30d, 0.0) AS stake_30d, coalesce(stake_90d, 0.0) AS stake_90d,
       CASE WHEN coalesce(bets_30d, 0) = 0 THEN 0.0 ELSE stake_30d / bets_30d END AS avg_stake_30d,
       CASE WHEN coalesce(bets_90d, 0) = 0 THEN 0.0 ELSE stake_90d / bets_90d END AS avg_stake_90d,
       coalesce(max_stake_30d, 0.0) AS max_stake_30d,
       CASE WHEN coalesce(bets_30d, 0) = 0 THEN 0.0 ELSE n30::DOUBLE / bets_30d END AS night_share_30d,
       CASE WHEN coalesce(bets_90d, 0) = 0 THEN 0.0 ELSE n90::DOUBLE / bets_90d END AS night_share_90d,
       CASE WHEN al IS NULL OR aw IS NULL OR aw = 0 THEN 0.0 ELSE al / aw END AS escalation_ratio_90d
FROM p LEFT JOIN a USING (player_id)
"""

RECENT_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT player_id FROM player_accounts WHERE player_id IS NOT NULL),
b AS (SELECT player_id, CAST(bet_amount AS DECIMAL(10,2))::DOUBLE AS amt FROM bet_transactions
      WHERE bet_timestamp IS NOT NULL AND bet_amount > 0
        AND bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY AND bet_timestamp <= TIMESTAMP '2027-01-01'),
a AS (SELECT player_id, count(*) AS n, sum(amt) AS s, avg(amt) AS m, max(amt) AS x FROM b GROUP BY player_id)
SELECT p.player_id, coalesce(n, 0) AS bet_count, coalesce(s, 0.0) AS total_stake, m AS avg_stake, x AS max_stake
FROM p LEFT JOIN a USING (player_id)
"""

LATE_NIGHT_ACTIVITY_SQL = """
SELECT player_id, count(*) AS night_bets, avg(CAST(bet_amount AS DECIMAL(10,2))::DOUBLE) AS avg_night_stake
FROM bet_transactions
WHERE bet_timestamp IS NOT NULL AND bet_amount > 0
  AND bet_timestamp >= TIMESTAMP '2027-01-01' - INTERVAL 30 DAY AND bet_timestamp <= TIMESTAMP '2027-01-01'
  AND hour(bet_timestamp) BETWEEN 0 AND 5
GROUP BY player_id
"""

_LAGGED_BETS = """
WITH b AS (SELECT player_id, bet_id, bet_timestamp, CAST(bet_amount AS DECIMAL(10,2))::DOUBLE AS amt, outcome,
                  upper(trim(sport_category)) AS sport, hour(bet_timestamp) AS h
           FROM bet_transactions WHERE bet_timestamp IS NOT NULL AND bet_amount > 0),
l AS (SELECT *, lag(outcome) OVER (PARTITION BY player_id ORDER BY bet_timestamp, bet_id) AS prev FROM b)
"""

STAKE_AFTER_OUTCOME_SQL = f"""
{_LAGGED_BETS},
a AS (SELECT player_id, avg(amt) FILTER (WHERE prev = 'loss') AS avg_after_loss,
             avg(amt) FILTER (WHERE prev = 'win') AS avg_after_win FROM l GROUP BY player_id)
SELECT player_id, avg_after_loss, avg_after_win,
       CASE WHEN avg_after_win IS NULL OR avg_after_loss IS NULL OR avg_after_win = 0 THEN NULL
            ELSE round(avg_after_loss / avg_after_win, 2) END AS stake_ratio
FROM a
"""

PLAYER_BET_METRICS_SQL = f"""
{_LAGGED_BETS},
a AS (SELECT player_id, count(*) AS bets, count(*) FILTER (WHERE prev = 'loss') AS al_n,
             avg(amt) FILTER (WHERE prev = 'loss') AS al, avg(amt) FILTER (WHERE prev = 'win') AS aw,
             avg(CASE WHEN sport IN ('NFL','NBA','MLB','NHL','SOCCER_EPL') THEN 1.0
                      WHEN sport IN ('NCAA_BASKETBALL','NCAA_FOOTBALL') THEN 0.7
                      WHEN sport IN ('TABLE_TENNIS','KOREAN_BASEBALL','ESPORTS','DARTS') THEN 0.2
                      ELSE 0.5 END) AS avg_market_tier,
             avg(CASE WHEN h BETWEEN 2 AND 5 THEN 1.0 ELSE 0.0 END) AS night_share
      FROM l GROUP BY player_id)
SELECT player_id, bets, al_n::DOUBLE / greatest(bets - 1, 1) AS after_loss_share,
       CASE WHEN al IS NULL OR aw IS NULL THEN 1.0 ELSE al / greatest(aw, 0.01) END AS escalation_ratio,
       avg_market_tier, night_share
FROM a
"""

CHASE_STATES_SQL = """
WITH b AS (SELECT bet_id, player_id, bet_timestamp, outcome FROM bet_transactions
           WHERE bet_timestamp IS NOT NULL AND bet_amount > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY bet_timestamp, bet_id) AS rn,
             coalesce(outcome = 'loss', false) AS is_loss FROM b),
k AS (SELECT *, coalesce(max(CASE WHEN NOT is_loss THEN rn END) OVER (
                 PARTITION BY player_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS brk FROM o)
SELECT bet_id, player_id, bet_timestamp, CAST(rn - 1 - brk AS INTEGER) AS prior_losses,
       CASE WHEN rn - 1 - brk = 0 THEN 'NORMAL' WHEN rn - 1 - brk = 1 THEN 'CHASING' ELSE 'ESCALATING' END AS chase_state
FROM k
"""

ASSESSMENT_RATING_SQL = """
WITH a AS (SELECT assessment_id, player_id,
                  CAST(sensitivity_to_loss AS DECIMAL(5,2)) AS l,
                  CAST(sensitivity_to_reward AS DECIMAL(5,2)) AS r,
                  CAST(risk_tolerance AS DECIMAL(5,2)) AS t,
                  CAST(decision_consistency AS DECIMAL(5,2)) AS c
           FROM assessments WHERE assessment_id IS NOT NULL AND player_id IS NOT NULL),
s AS (SELECT assessment_id, player_id, round((0.40 * l + 0.25 * r + 0.25 * t + 0.10 * (100 - c)) * 0.01, 4)::DOUBLE AS score
      FROM a WHERE l IS NOT NULL AND r IS NOT NULL AND t IS NOT NULL AND c IS NOT NULL)
SELECT assessment_id, player_id, score,
       CASE WHEN score >= 0.80 THEN 'HIGH_RISK' WHEN score >= 0.60 THEN 'MODERATE_RISK' ELSE 'LOW_RISK' END AS rating
FROM s
"""


def _case_findings_sql() -> str:
    from wager_risk.operators.scoring import SCORE_PLAYERS_SQL

    return f"""
WITH s AS ({SCORE_PLAYERS_SQL}),
m AS ({BEHAVIOR_METRICS_SQL}),
j AS (SELECT s.*, m.*, (loss_chase_score + bet_escalation_score + market_drift_score + temporal_risk_score) / 4.0 AS behavior
      FROM s JOIN m USING (player_id))
SELECT player_id, behavior,
       bets_30d >= 8 AND night_share_30d >= 0.35 AND night_share_30d >= night_share_90d + 0.18 AS unusual_late_night,
       bet_escalation_score >= 0.7 AND escalation_ratio_90d < 1.1 AS escalation_not_confirmed,
       composite_risk_score >= 0.8 AND behavior < 0.55 AS high_model_low_behavior,
       bets_90d < 25 AS low_sample,
       composite_risk_score < 0.6 AND behavior >= 0.7 AS moderate_model_high_behavior,
       assessment_risk_score >= 0.75 AND behavior < 0.55 AS assessment_high_behavior_low,
       assessment_risk_score < 0.45 AND behavior >= 0.7 AS assessment_low_behavior_high
FROM j
"""


CASE_FINDINGS_SQL = _case_findings_sql()

SCORE_TREND_SQL = """
WITH h AS (SELECT player_id, audit_id, score_calculated_at, composite_risk_score, risk_category FROM score_history
           WHERE player_id IS NOT NULL AND score_calculated_at IS NOT NULL AND composite_risk_score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY score_calculated_at DESC, audit_id DESC) AS rn,
             count(*) OVER (PARTITION BY player_id) AS runs FROM h)
SELECT l.player_id, l.runs, l.score_calculated_at AS latest_at, l.composite_risk_score AS latest_score,
       l.risk_category AS latest_category, p.score_calculated_at AS previous_at,
       p.composite_risk_score AS previous_score, p.risk_category AS previous_category,
       l.composite_risk_score - p.composite_risk_score AS score_change,
       CASE WHEN p.player_id IS NULL THEN 'NEW'
            WHEN l.composite_risk_score - p.composite_risk_score > 0.05 THEN 'RISING'
            WHEN l.composite_risk_score - p.composite_risk_score < -0.05 THEN 'FALLING'
            ELSE 'STABLE' END AS direction
FROM r l LEFT JOIN r p ON p.player_id = l.player_id AND p.rn = 2
WHERE l.rn = 1
"""

CATEGORY_TRANSITIONS_SQL = """
WITH h AS (SELECT player_id, risk_category,
                  lag(risk_category) OVER (PARTITION BY player_id ORDER BY score_calculated_at, audit_id) AS prev,
                  row_number() OVER (PARTITION BY player_id ORDER BY score_calculated_at, audit_id) AS rn
           FROM score_history WHERE player_id IS NOT NULL AND score_calculated_at IS NOT NULL),
m AS (SELECT prev AS from_category, risk_category AS to_category, player_id FROM h WHERE rn > 1),
r AS (SELECT * FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3), ('CRITICAL', 4)) t(c, k))
SELECT from_category, to_category, count(*) AS moves, count(DISTINCT player_id) AS players,
       (SELECT k FROM r WHERE c = to_category) > (SELECT k FROM r WHERE c = from_category) AS escalation
FROM m GROUP BY from_category, to_category
"""
