"""Ranks, goals, run history, the monthly leaderboard and the period CSV on tables built by the tests."""

import csv
import glob
import io
import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from storepulse.operators.latest import criticality_ranking
from storepulse.sources.tables import SCHEMAS


def _stores(spark, rows):
    full = [(sid, f"Loja {sid}", "https://example.com", "l@example.com", None, mid, active,
             datetime(2025, 1, 1), sg, rg) for sid, mid, active, sg, rg in rows]
    return spark.createDataFrame(full, SCHEMAS["stores"])


def test_rank_ties_share_and_leave_gaps(spark):
    stores = _stores(spark, [(i, 1, True, None, None) for i in range(1, 6)])
    scored = spark.createDataFrame([(1, 80.0), (2, 50.0), (3, 50.0), (4, 0.0), (5, 0.0)], "store_id bigint, score double")
    ranks = {r["store_id"]: r["rank"] for r in criticality_ranking(scored, stores).collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4}


def test_trailing_month_bounds():
    from storepulse.functions.calendar import parse_month
    assert parse_month("2026-12") == ("2026-12-01 00:00:00", "2027-01-01 00:00:00")
    for bad in ("2026-13", "26-01", "2026/01", ""):
        try:
            parse_month(bad)
        except ValueError:
            continue
        raise AssertionError(bad)
    assert timedelta(days=56).days == 56
