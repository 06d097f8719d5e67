"""Checks of stored risk explanations: malformed fields, verdicts that contradict
the score, and messages unfit for players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wager_risk.config import ACCEPTED_STATES, CATEGORIES, COMPONENTS, ScoringConfig
from wager_risk.functions.columns import risk_category

#: Words and phrases that a message must not hold, as whole words.
UNFIT_WORDS = (
    "irresponsible", "reckless", "stupid", "foolish", "addicted", "addict", "problem gambler", "must", "required", "mandatory",
    "have to", "report to authorities", "notify police", "diagnose", "treatment", "disorder",
)
#: A message names the place to turn to, offers a choice, and offers support.
PLACE = ("responsible gaming center",)
CHOICES = ("you can", "option to", "available", "choose to")
SUPPORT = ("help", "support", "ensure", "safely")


def _holds_any(text: Column, phrases: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for phrase in phrases:
        found |= text.contains(phrase)
    return found


def unfit_message(message: Column) -> Column:
    """Whether a message to a player breaks a tone rule, whatever its case; NULL for no message."""
    text = F.lower(message)
    beside = r"[\p{L}\p{N}_]"
    words = text.rlike(rf"(?<!{beside})({'|'.join(UNFIT_WORDS)})(?!{beside})")
    return words | text.rlike(r"\$[0-9]{4}") | ~_holds_any(text, PLACE) | ~_holds_any(text, CHOICES) | ~_holds_any(text, SUPPORT)


def audit_explanations(explanations: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """One row per explanation and rule that it breaks, however often its row is repeated."""
    composite, verdict = F.col("composite_risk_score"), F.col("risk_verdict")

    def outside(name: str) -> Column:
        return ~F.col(name).between(0, 1)

    out_of_range = composite.isNull()
    for name in ("composite_risk_score", *COMPONENTS):
        out_of_range |= F.coalesce(outside(name), F.lit(False))
    for name in ("total_bets_7d", "total_wagered_7d"):
        out_of_range |= F.coalesce(F.col(name) < 0, F.lit(False))
    required = ("explanation", "key_evidence", "recommended_action", "draft_customer_nudge")
    missing = F.coalesce(F.exists("key_evidence", lambda entry: entry.isNull()), F.lit(False))
    for name in required:
        missing |= F.col(name).isNull()
    rules = {
        "PLAYER_ID": ~F.col("player_id").rlike(r"^PLR_[0-9]{4,6}_[A-Z]{2}\z"),
        "RANGE": out_of_range,
        "VALUE": verdict.isNull()
        | ~verdict.isin(*CATEGORIES)
        | F.coalesce(~F.col("risk_category").isin(*CATEGORIES), F.lit(False))
        | F.coalesce(~F.col("state_jurisdiction").isin(*ACCEPTED_STATES), F.lit(False)),
        "MISSING": missing,
        "VERDICT": verdict.isin(*CATEGORIES) & composite.between(0, 1) & (verdict != risk_category(composite, cfg)),
        "MESSAGE": unfit_message(F.col("draft_customer_nudge")),
    }
    broken = F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in rules.items())))
    return explanations.select("explanation_id", F.explode(broken).alias("rule")).distinct()


AUDIT_EXPLANATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM risk_explanations),
m AS (SELECT *, lower(draft_customer_nudge) AS t, risk_verdict IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') AS allowed,
             round(composite_risk_score, 9) AS c FROM e)
SELECT explanation_id, 'PLAYER_ID' AS rule FROM m WHERE NOT regexp_full_match(player_id, 'PLR_[0-9]{{4,6}}_[A-Z]{{2}}')
UNION SELECT explanation_id, 'RANGE' FROM m
 WHERE composite_risk_score IS NULL OR total_bets_7d < 0 OR total_wagered_7d < 0
    OR {' OR '.join(f'{c} < 0 OR {c} > 1' for c in ('composite_risk_score', *COMPONENTS))}
UNION SELECT explanation_id, 'VALUE' FROM m
 WHERE allowed IS NOT TRUE OR risk_category NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL') OR state_jurisdiction NOT IN ('MA', 'NJ', 'PA')
UNION SELECT explanation_id, 'MISSING' FROM m
 WHERE explanation IS NULL OR key_evidence IS NULL OR recommended_action IS NULL OR draft_customer_nudge IS NULL
    OR len(list_filter(key_evidence, lambda x: x IS NULL)) > 0
UNION SELECT explanation_id, 'VERDICT' FROM m
 WHERE allowed AND composite_risk_score BETWEEN 0 AND 1
   AND risk_verdict <> CASE WHEN c >= 0.8 THEN 'CRITICAL' WHEN c >= 0.6 THEN 'HIGH' WHEN c >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END
UNION SELECT explanation_id, 'MESSAGE' FROM m
 WHERE regexp_matches(t, '(^|[^\\p{{L}}\\p{{N}}_])({'|'.join(UNFIT_WORDS)})($|[^\\p{{L}}\\p{{N}}_])') OR regexp_matches(t, '\\$[0-9]{{4}}')
    OR t NOT LIKE '%responsible gaming center%'
    OR NOT ({' OR '.join(f"t LIKE '%{p}%'" for p in CHOICES)})
    OR NOT ({' OR '.join(f"t LIKE '%{p}%'" for p in SUPPORT)})
"""
