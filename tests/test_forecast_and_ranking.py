"""The weekly forecast against repeating the newest week, and the ranking before and after a run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storepulse.plans import history, ingest
from storepulse.sources.tables import scan_table


@pytest.mark.parametrize("as_of", ["2026-12-27", "2026-08-02"])
def test_forecast_beats_repeating_the_newest_week(spark, data_dir, as_of):
    location = os.path.join(data_dir, "sf0.1")
    snapshots = scan_table(spark, location, "snapshots")
    time, at = F.struct("collected_at", "snapshot_id"), F.lit(as_of).cast("timestamp")
    newest = snapshots.where(F.col("collected_at") < at).groupBy("store_id").agg(
        F.max_by("sales", time).alias("old_sales"), F.max_by("revenue", time).alias("old_revenue"))
    true = snapshots.where((F.col("collected_at") >= at) & (F.col("collected_at") < at + F.expr("INTERVAL 7 DAYS"))).groupBy(
        "store_id").agg(F.min_by("sales", time).alias("sales"), F.min_by("revenue", time).alias("revenue"))
    rows = history.goal_forecast(spark, location, as_of).join(newest, "store_id").join(true, "store_id")
    error = lambda guess, metric: F.sum(F.abs(F.col(guess) - F.col(metric))).cast("double")
    found = rows.agg(*[(error(f"{m}_forecast", m) / error(f"old_{m}", m)).alias(m) for m in ("sales", "revenue")]).first()
    assert found["sales"] < 0.9 and found["revenue"] < 0.9


def test_later_snapshots_leave_a_forecast_alone(spark, sf001, workdir):
    snapshots = scan_table(spark, sf001, "snapshots").where("collected_at < '2026-08-02'")
    snapshots.write.parquet(f"{workdir}/snapshots.parquet")
    scan_table(spark, sf001, "stores").write.parquet(f"{workdir}/stores.parquet")
    whole, cut = (history.goal_forecast(spark, place, "2026-08-02").collect() for place in (sf001, workdir))
    near = lambda rows: sorted((r["store_id"], round(r["sales_forecast"], 6), round(r["revenue_forecast"], 4), r["below_goal"])
                               for r in rows)
    assert near(whole) == near(cut) and {r["below_goal"] for r in whole} == {None, True, False}


def test_ranking_before_and_after_a_run(spark, sf001):
    """Scores by store in plain Python, from the jobs that return all scores."""
    new = [(r["store_id"], r["collected_at"], r["snapshot_id"], r["score"], r["level"], True)
           for r in ingest.weekly_ingest(spark, sf001).collect()]
    scores = {r["snapshot_id"]: (r["score"], r["level"]) for r in history.scored_history(spark, sf001).collect()}
    stored = [(r["store_id"], r["collected_at"], r["snapshot_id"], *scores[r["snapshot_id"]], False)
              for r in scan_table(spark, sf001, "snapshots").select("store_id", "collected_at", "snapshot_id").collect()]
    active = {r["store_id"]: r["store_name"] for r in scan_table(spark, sf001, "stores").where("active").collect()}

    def ranked(rows):
        newest = {row[0]: row for row in sorted(rows, key=lambda row: row[1:3]) if row[0] in active}
        return {store: (*row, 1 + sum(other[3] > row[3] for other in newest.values())) for store, row in newest.items()}

    before, after = ranked(stored), ranked(stored + new)
    expected = {(store, active[store], row[1], row[5], row[3], row[4], row[6],
                 *((before[store][3], before[store][4], before[store][6]) if store in before else (None, None, None)))
                for store, row in after.items()}
    rows = ingest.monday_ranking(spark, sf001).collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def test_briefings_after_a_run(spark, data_dir):
    """Each manager's lists in plain Python, from the rows and lines of the same run."""
    location = os.path.join(data_dir, "sf0.01")
    run = {}
    for row in ingest.weekly_ingest(spark, location).where("collected_at >= '2027-01-03'").orderBy("collected_at", "snapshot_id").collect():
        run[row["store_id"]] = row
    lines = {(r["store_id"], r["collected_at"]): r["line"] for r in ingest.alert_digest(spark, location).collect()}
    managers = {r["manager_id"]: r["email"] for r in scan_table(spark, location, "managers").where("active").collect()}
    expected = {}
    stores = [s for s in scan_table(spark, location, "stores").where("active").collect() if s["manager_id"] in managers]
    for store in stores:
        briefing = expected.setdefault(store["manager_id"], {"levels": [], "lines": [], "uncollected": []})
        row = run.get(store["store_id"])
        if row is not None:
            briefing["levels"].append(row["level"])
            if row["level"] != "verde":
                briefing["lines"].append((-row["score"], store["store_name"], store["store_id"], lines[row["store_id"], row["collected_at"]]))
        elif store["secret"] is not None:
            briefing["uncollected"].append(store["store_name"])
    found = {tuple(r[:5]) + (tuple(r["lines"]), tuple(r["uncollected"])) for r in ingest.manager_briefings(spark, location).collect()}
    assert found == {(manager, managers[manager], len(b["levels"]), b["levels"].count("vermelho"), b["levels"].count("amarelo"),
                      tuple(line[3] for line in sorted(b["lines"])), tuple(sorted(b["uncollected"]))) for manager, b in expected.items()}
    assert any(b["uncollected"] for b in expected.values()) and any(b["lines"] for b in expected.values())
