"""Dimension jobs on small hand-made tables: registry merge, constraint checks, secret protection."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from statement_compare import duck_connection
from storepulse.operators.dimensions import protect_column, reveal_column
from storepulse.plans import duckdb_statement
from storepulse.plans.dimensions import constraint_check, registry_merge
from storepulse.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 4, 22, 0)


def _write(spark, loc, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(loc, f"{table}.parquet"))


def _store(sid, name, secret=None, base_url="", manager=1, active=True):
    return (sid, name, base_url, f"s{sid}@example.com", secret, manager, active, T0, None, None)


def test_registry_merge_applies_entries_in_file_order(spark, workdir):
    loc = os.path.join(workdir, "tables")
    _write(spark, loc, "stores", [_store(1, "Alpha"), _store(2, "Beta", secret="kept"), _store(3, "Beta")])
    # Made-up registry entries and secrets, in file order.
    _write(spark, loc, "registry_entries", [
        (None, "  Alpha ", "", "https://alpha.example.com", "a@example.com", "s-alpha", None),
        (None, "Gamma", None, "https://gamma.example.com", "g@example.com", "", True),
        (None, "Gamma", None, None, "g@example.com", "s-gamma", True),
        (None, "Gamma", None, None, "g@example.com", "s-other", True),
        (None, "Beta", "https://beta.example.com", None, "b@example.com", "s-beta", None),
        (None, "   ", None, None, None, "x", True),
        (None, None, None, None, None, "x", None),
        (None, "Delta", None, None, None, "s-delta", False),
        (None, "alpha", None, None, None, "s-lower", True),
    ])
    out = os.path.join(workdir, "merged")
    counts = {r["action"]: r["entries"] for r in registry_merge(spark, loc, out).collect()}
    # Alpha fills its missing secret; the first Gamma inserts without a secret and the first
    # later Gamma with one fills it; Beta (lowest id) already has one; 'alpha' is a new name.
    assert counts == {"inserted": 2, "updated": 2, "ignored": 2, "skipped": 2}
    merged = {r["store_name"]: r for r in spark.read.parquet(out).collect()}
    assert merged["Alpha"]["secret"] == "s-alpha"
    assert merged["Alpha"]["base_url"] == "https://alpha.example.com"
    assert merged["Gamma"]["secret"] == "s-gamma" and merged["Gamma"]["active"]
    assert merged["Gamma"]["manager_id"] is None and merged["Gamma"]["sales_goal"] is None
    assert merged["Gamma"]["store_id"] > 3 and merged["alpha"]["store_id"] > 3
    assert merged["Gamma"]["store_id"] != merged["alpha"]["store_id"]
    assert "Delta" not in merged
    assert sum(1 for r in spark.read.parquet(out).collect() if r["store_name"] == "Beta") == 2


def test_constraint_check_reports_each_violation(spark, workdir):
    loc = os.path.join(workdir, "tables")
    _write(spark, loc, "managers", [
        (1, "Ana", "ana@example.com", True, True, T0),
        (2, "Bia", "ana@example.com", False, True, T0),
        (2, "X" * 121, "x@example.com", False, None, T0),
    ])
    _write(spark, loc, "stores", [_store(10, "Loja", manager=1), _store(11, "Loja", manager=9),
                                  (12, "Sem dono", "", "e@example.com", None, None, True, T0, -1, Decimal("0"))])
    day = dt.date(2026, 1, 4)
    _write(spark, loc, "snapshots", [
        (100, 10, T0, day, day, 1, 1, 1, 3, 1, Decimal("10.00"), True),
        (101, 77, T0, day, day, 1, 1, 1, 3, -1, Decimal("10.00"), None),
    ])
    _write(spark, loc, "snapshot_channels", [
        (100, "Google", 1, 1, Decimal("1.00")),
        (100, "Google", 2, 0, Decimal("0.00")),
        (555, "Meta", 1, None, None),
    ])
    got = {(r["table_name"], r["rule"], r["column_name"], r["row_key"]) for r in constraint_check(spark, loc).collect()}
    stated = set(duck_connection(loc).execute(duckdb_statement("constraint_check")).fetchall())
    assert got == stated
    assert got == {
        ("managers", "primary_key", "manager_id", "2"),
        ("managers", "unique", "email", "ana@example.com"),
        ("managers", "length", "manager_name", "2"),
        ("stores", "foreign_key", "manager_id", "11"),
        ("stores", "non_negative", "sales_goal", "12"),
        ("snapshots", "foreign_key", "store_id", "101"),
        ("snapshots", "non_negative", "sales", "101"),
        ("snapshot_channels", "primary_key", "snapshot_id,channel", "100|Google"),
        ("snapshot_channels", "foreign_key", "snapshot_id", "555|Meta"),
    }


def test_secrets_round_trip_and_fail_softly(spark):
    # Made-up secrets for the test.
    df = spark.createDataFrame([(1, "s3cret"), (2, None), (3, ""), (4, "ção ✓")], "id long, secret string")
    sealed = protect_column(df, "secret", "0123456789abcdef", "enc")
    rows = {r["id"]: r for r in reveal_column(sealed, "enc", "0123456789abcdef", "plain").collect()}
    assert rows[1]["plain"] == "s3cret" and rows[4]["plain"] == "ção ✓"
    assert rows[2]["enc"] is None and rows[3]["enc"] is None and rows[2]["plain"] is None
    assert rows[1]["enc"] != "s3cret"
    wrong = {r["id"]: r["plain"] for r in reveal_column(sealed, "enc", "fedcba9876543210", "plain").collect()}
    assert wrong[1] == "" and wrong[2] is None
    corrupt = sealed.withColumn("enc", F.lit("not base64 at all"))
    assert {r["plain"] for r in reveal_column(corrupt, "enc", "0123456789abcdef", "plain").collect()} == {""}


def test_constraint_check_reads_levels_where_files_have_them(spark, sf001, workdir):
    for table in ("managers", "stores", "snapshots", "snapshot_channels"):
        frame = spark.read.parquet(f"{sf001}/{table}.parquet")
        if table == "snapshots":  # made-up levels, one of them wrong
            frame = frame.selectExpr("*", "CASE snapshot_id WHEN 5 THEN 'roxo' WHEN 6 THEN 'verde' END AS level")
        frame.write.parquet(f"{workdir}/{table}.parquet")
    found = constraint_check(spark, workdir).where("rule = 'domain'").collect()
    assert [(r["table_name"], r["column_name"], r["row_key"]) for r in found] == [("snapshots", "level", "5")]
