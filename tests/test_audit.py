"""False alarms and slow declines against plain Python versions over stored snapshots."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from storepulse.plans import history
from storepulse.sources.tables import scan_table

METRICS = ("google_contacts", "meta_contacts", "group_contacts", "contacts", "sales", "revenue")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_false_alarms(spark, data_dir, workdir, size):
    location = os.path.join(data_dir, size)
    rows = scan_table(spark, location, "snapshots").dropDuplicates(["snapshot_id"])
    # Some made-up failed reads, also several in a row.
    zeros = [f"CASE WHEN snapshot_id % 17 < 2 THEN 0 ELSE {m} END AS {m}" for m in METRICS]
    rows.selectExpr(*[c for c in rows.columns if c not in METRICS], *zeros).write.parquet(f"{workdir}/all/snapshots.parquet")
    stored = scan_table(spark, f"{workdir}/all", "snapshots")
    stored.where(" OR ".join(f"coalesce({m}, 0) <> 0" for m in METRICS)).write.parquet(f"{workdir}/read/snapshots.parquet")
    scores, clean = ({r["snapshot_id"]: (r["score"], r["level"]) for r in history.scored_history(spark, f"{workdir}/{part}").collect()}
                     for part in ("all", "read"))
    expected = {(i, "missed alarm" if i in clean else "false alarm", score, level, *clean.get(i, (None, None)))
                for i, (score, level) in scores.items() if (clean[i][1] != level if i in clean else level != "verde")}
    found = history.false_alarms(spark, f"{workdir}/all").drop("store_id", "collected_at").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 0
    assert all(row["clean_score"] >= row["score"] for row in found if row["clean_score"] is not None)


def test_slow_decline(spark, sf001):
    as_of, span = datetime(2027, 1, 4), timedelta(days=56)
    active = {r["store_id"] for r in scan_table(spark, sf001, "stores").where("active").collect()}
    spans = defaultdict(lambda: ([], []))
    for row in scan_table(spark, sf001, "snapshots").select("store_id", "collected_at", "sales", "revenue").collect():
        if row["store_id"] in active and as_of - 2 * span <= row["collected_at"] <= as_of:
            spans[row["store_id"]][row["collected_at"] >= as_of - span].append((Fraction(row["sales"]), Fraction(row["revenue"])))
    expected = {}
    for store, (before, now) in spans.items():
        if before and now:
            means = [(sum(r[m] for r in before) / len(before), sum(r[m] for r in now) / len(now)) for m in (0, 1)]
            if any(old > 0 and new < old * Fraction(9, 10) for old, new in means):
                expected[store] = [pytest.approx(float(value)) for pair in means for value in pair]
    found = {r["store_id"]: list(r)[1:5] for r in history.slow_decline(spark, sf001, "2027-01-04").collect()}
    assert found == expected and expected
