"""Every queued player is exported."""

from __future__ import annotations

from wager_risk.operators import cases


def test_all_queued_players_are_exported(spark):
    queued = [(f"CASE-{i}", f"{i}", "QUEUED", f"2026-12-01 00:{i % 60:02d}:00") for i in range(250)]
    table = spark.createDataFrame([*queued, ("CASE-x", "x", "SUBMITTED", None)], "case_id string, player_id string, status string, assigned_at string")
    none = table.limit(0).select("player_id")
    assert {r.player_id for r in cases.export_population(none, none, table).collect()} == {str(i) for i in range(250)}
    assert cases.export_population(none, none, table, cap=220).count() == 220
