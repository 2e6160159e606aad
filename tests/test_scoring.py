"""Score, level and alert rules on hand-made metric pairs, and scoring of a history."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.operators import scoring

PREV = (100, 100, 100, 100, Decimal("1000.00"))
SCHEMA = ("case int, google_contacts bigint, meta_contacts bigint, group_contacts bigint, sales bigint, "
          "revenue decimal(12,2), goal_met boolean, "
          "prev struct<google_contacts:bigint,meta_contacts:bigint,group_contacts:bigint,sales:bigint,"
          "revenue:decimal(12,2)>")

# (current metrics, previous metrics, expected score, expected level)
CASES = [
    ((50, 50, 50, 50, Decimal("500")), None, 0.0, "verde"),
    ((50, 50, 50, 50, Decimal("500")), (0, 0, 0, 0, Decimal("0")), 0.0, "verde"),
    ((90, 90, 90, 90, Decimal("900")), PREV, 0.0, "verde"),
    ((89, 89, 89, 89, Decimal("890")), PREV, 48.0, "amarelo"),
    ((75, 75, 75, 80, Decimal("800")), PREV, 48.0, "amarelo"),
    ((74, 74, 74, 79, Decimal("790")), PREV, 100.0, "vermelho"),
    ((89, 100, 89, 100, Decimal("1000")), PREV, 19.0, "verde"),
    ((100, 74, 100, 100, Decimal("1000")), PREV, 20.0, "amarelo"),
    ((74, 100, 100, 79, Decimal("1000")), PREV, 50.0, "vermelho"),
    ((100, 100, 100, 100, Decimal("900.18")), (100, 100, 100, 100, Decimal("1000.20")), 7.0, "verde"),
    ((11, 100, 100, 100, Decimal("1000")), (16, 100, 100, 100, Decimal("1000")), 25.0, "amarelo"),
]


def _frame(spark, cases, goal=None):
    rows = [(i, *cur, goal, prev) for i, (cur, prev, _, _) in enumerate(cases)]
    return spark.createDataFrame(rows, SCHEMA)


def test_score_and_level_vectors(spark):
    out = {r["case"]: r for r in scoring.score_against_previous(_frame(spark, CASES), "prev").collect()}
    for i, (_, _, score, level) in enumerate(CASES):
        assert out[i]["score"] == score, i
        assert out[i]["level"] == level, i


def test_alert_texts_round_the_absolute_change(spark):
    out = {r["case"]: r for r in scoring.score_against_previous(_frame(spark, CASES), "prev").collect()}
    assert out[10]["alerts"] == ["Google caiu 31.2%"]
    assert out[5]["alerts"] == ["Google caiu 26.0%", "Facebook caiu 26.0%", "Grupos caiu 26.0%",
                                "Vendas cairam 21.0%", "Receita caiu 21.0%"]
    assert out[3]["alerts"] == []


def test_changes_are_rounded_half_up(spark):
    cases = [((801, 100, 100, 100, Decimal("1000")), (800, 100, 100, 100, Decimal("1000")), 0.0, "verde")]
    row = scoring.score_against_previous(_frame(spark, cases), "prev").first()
    assert row["google_change"] == pytest.approx(0.13)


def test_missed_goal_forces_red(spark):
    cases = [CASES[2], CASES[5]]
    scored = scoring.apply_goal_override(scoring.score_against_previous(_frame(spark, cases, goal=False), "prev"))
    rows = {r["case"]: r for r in scored.collect()}
    assert (rows[0]["score"], rows[0]["level"]) == (50.0, "vermelho")
    assert rows[0]["alerts"] == ["Meta semanal nao atingida"]
    assert (rows[1]["score"], rows[1]["level"]) == (100.0, "vermelho")
    kept = scoring.apply_goal_override(scoring.score_against_previous(_frame(spark, cases, goal=None), "prev"))
    assert {r["case"]: r["level"] for r in kept.collect()} == {0: "verde", 1: "vermelho"}


def test_history_equals_plain_lag(spark, sf001):
    """The bucketed previous-row pass equals one window per store over the whole history."""
    from pyspark.sql import Window

    from storepulse.sources.tables import scan_table

    snaps = scan_table(spark, sf001, "snapshots")
    ours = scoring.attach_previous_snapshot(snaps).select("snapshot_id", F.col("prev.sales").alias("p"))
    w = Window.partitionBy("store_id").orderBy("collected_at", "snapshot_id")
    plain = snaps.select("snapshot_id", F.lag("sales").over(w).alias("p"))
    assert ours.exceptAll(plain).count() == 0
    assert plain.exceptAll(ours).count() == 0


def test_latest_scores_equal_history_scores(spark, sf001):
    from storepulse.functions.calendar import ts_lit
    from storepulse.operators.latest import latest_snapshot
    from storepulse.sources.tables import scan_table

    snaps = scan_table(spark, sf001, "snapshots")
    as_of = ts_lit("2027-01-04 00:00:00")
    full = scoring.score_history(snaps).join(latest_snapshot(snaps, as_of).select("snapshot_id"), "snapshot_id")
    fast = scoring.score_latest(snaps, as_of)
    cols = ["snapshot_id", "score", "level", "alerts", "sales_change"]
    assert full.select(cols).exceptAll(fast.select(cols)).count() == 0
    assert fast.count() == full.count()
