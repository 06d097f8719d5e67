"""wager_risk: responsible-gaming risk analytics on Apache Spark.

From tables of player accounts, bets and behavioural assessments the library
computes loss-chasing, stake-escalation, market-drift and late-night
indicators, combines them into explainable risk scores, and produces analyst
queues, jurisdiction trigger checks, case files, audit trails and data-quality
reports.  Every operator is a function from DataFrames to a DataFrame over the
whole player population; nothing is collected to the Spark driver.

Layout:

* ``sources``   - declared schemas, table readers, versioned table store, sinks
* ``functions`` - Column helpers (ramps, tiers, rounding, text rules, statistics)
* ``operators`` - the analytics operators, grouped by domain
* ``plans``     - named jobs that read a folder of tables and run an operator
* ``streaming`` - Structured Streaming ingestion and micro-batch rescoring
"""

from wager_risk.config import DEFAULT_AS_OF, ScoringConfig

__all__ = ["DEFAULT_AS_OF", "ScoringConfig"]
