"""Channel reconciliation and per-capture family sums on hand-made captures."""

from decimal import Decimal

from storepulse.operators.captures import backfill_totals, pivot_channel_families
from storepulse.operators.reconcile import reconcile_channels

SCHEMA = ("store_name string, collected_at timestamp, sales bigint, revenue decimal(12,2), "
          "contact_channels array<struct<label:string,contacts:bigint>>, "
          "sales_channels array<struct<label:string,sales:bigint,revenue:decimal(12,2)>>")


def _capture(spark, contacts, sales, totals=(0, Decimal("0"))):
    from datetime import datetime
    return spark.createDataFrame([("Loja A", datetime(2027, 1, 3, 22), totals[0], totals[1], contacts, sales)],
                                 SCHEMA)


CONTACTS = [("Google Ads", 40), ("Facebook", 30), ("SITE", 5), ("Indicação", 3)]
SALES = [("google ads", 10, Decimal("500")), ("Facebook Ads", 6, Decimal("300")), ("Site", 1, Decimal("20")),
         ("App", 2, Decimal("50"))]


def _rows(df):
    return sorted((r["channel"], r["contacts"], r["sales"], float(r["revenue"])) for r in df.collect())


def test_exact_token_and_sales_only_rows(spark):
    out = _rows(reconcile_channels(_capture(spark, CONTACTS, SALES)))
    assert out == sorted([("Google Ads", 40, 10, 500.0), ("Facebook", 30, 6, 300.0), ("SITE", 5, 1, 20.0),
                          ("Indicação", 3, 0, 0.0), ("Facebook Ads", 0, 6, 300.0), ("App", 0, 2, 50.0)])


def test_single_count_gives_each_sales_entry_once(spark):
    out = _rows(reconcile_channels(_capture(spark, CONTACTS, SALES), single_count=True))
    assert ("Facebook Ads", 0, 6, 300.0) not in out
    assert sum(r[2] for r in out) == sum(s[1] for s in SALES)


def test_repeated_sales_keys_keep_last_figures(spark):
    sales = [("Site", 1, Decimal("10")), (" site ", 4, Decimal("40"))]
    out = _rows(reconcile_channels(_capture(spark, [("Site", 9)], sales)))
    assert out == [("Site", 9, 4, 40.0)]


def test_token_match_runs_one_way_and_needs_four_letters(spark):
    sales = [("Ads", 3, Decimal("30")), ("Meta Ads", 5, Decimal("50"))]
    out = _rows(reconcile_channels(_capture(spark, [("Campanha Meta", 7)], sales)))
    assert ("Campanha Meta", 7, 5, 50.0) in out


def test_backfill_and_family_sums(spark):
    df = _capture(spark, [("Google Ads", 4), ("google maps", 6), ("Cometa", 2), ("Site", 9)], SALES)
    row = backfill_totals(df).first()
    assert (row["sales"], row["revenue"]) == (19, Decimal("870.00"))
    fam = pivot_channel_families(df).first()
    assert (fam["google"], fam["meta"], fam["groups"]) == (10, 2, 0)
    kept = backfill_totals(_capture(spark, [], SALES, totals=(5, Decimal("1.00")))).first()
    assert (kept["sales"], kept["revenue"]) == (5, Decimal("1.00"))
