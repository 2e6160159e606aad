"""Entity maintenance: inserts with fresh ids, partial patches, soft deletes, and saved pages."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote

from pyspark.sql import functions as F

from storepulse.functions.calendar import ts_lit
from storepulse.operators.dimensions import (deactivate_entities, insert_managers, insert_stores, patch_managers,
                                             patch_stores)
from storepulse.sources.tables import SCHEMAS, scan_pages

T0 = dt.datetime(2026, 1, 4, 22, 0)


def _managers(spark):
    return spark.createDataFrame([
        (1, "Ana", "ana@example.com", True, True, T0),
        (2, "Bia", "bia@example.com", False, False, T0),
        (7, "Caio", "caio@example.com", False, True, T0),
    ], SCHEMAS["managers"])


def _stores(spark):
    return spark.createDataFrame([
        (10, "Loja A", "https://a.example.com", "a@example.com", "s1", 1, True, T0, 5, None),
        (11, "Loja B", "https://b.example.com", "b@example.com", None, 7, True, T0, None, None),
    ], SCHEMAS["stores"])


def test_insert_managers_rejects_known_and_repeated_emails(spark):
    new = spark.createDataFrame([
        ("Duda", "duda@example.com", True),
        ("Bia again", "bia@example.com", False),
        ("Eva", "eva@example.com", False),
        ("Eva twin", "eva@example.com", False),
    ], "manager_name string, email string, is_admin boolean")
    dim, rejected = insert_managers(_managers(spark), new, ts_lit("2027-01-04 00:00:00"))
    rows = {r["email"]: r for r in dim.collect()}
    assert len(rows) == 5
    assert rows["duda@example.com"]["is_admin"] is False and rows["duda@example.com"]["active"] is True
    assert rows["eva@example.com"]["manager_name"] == "Eva"
    assert sorted(r["manager_id"] for r in dim.collect()) == [1, 2, 7, 8, 9]
    assert {(r["manager_name"], r["reason"]) for r in rejected.collect()} == {
        ("Bia again", "already present"), ("Eva twin", "repeated")}


def test_insert_stores_takes_defaults_and_new_ids(spark):
    # Made-up store rows and secret for the test.
    new = spark.createDataFrame([("Loja C", "https://c.example.com", "c@example.com", "s3", 7),
                                 ("Loja A", "https://a2.example.com", "a2@example.com", "s4", None)],
                                "store_name string, base_url string, email string, secret string, manager_id long")
    dim, rejected = insert_stores(_stores(spark), new, ts_lit("2027-01-04 00:00:00"))
    added = {r["store_name"] + r["base_url"]: r for r in dim.where(F.col("store_id") > 11).collect()}
    assert len(added) == 2 and rejected.count() == 0
    c = added["Loja Chttps://c.example.com"]
    assert c["active"] is True and c["sales_goal"] is None and c["manager_id"] == 7
    assert {r["store_id"] for r in added.values()} == {12, 13}


def test_patches_keep_last_non_null_and_reject_unknown(spark):
    patches = spark.createDataFrame([
        (7, 1, "Caio S", None), (7, 2, None, "caio.s@example.com"), (7, 3, None, None), (99, 1, "Ghost", None),
    ], "manager_id long, seq int, manager_name string, email string")
    dim, rejected = patch_managers(_managers(spark), patches)
    caio = dim.where(F.col("manager_id") == 7).first()
    assert (caio["manager_name"], caio["email"]) == ("Caio S", "caio.s@example.com")
    assert [(r["manager_id"], r["reason"]) for r in rejected.collect()] == [(99, "unknown id")]
    store_patches = spark.createDataFrame([(10, 1, ""), (10, 2, None)], "store_id long, seq int, secret string")
    for f in ["store_name", "base_url", "email", "manager_id", "active", "sales_goal", "revenue_goal"]:
        store_patches = store_patches.withColumn(f, F.lit(None).cast(dict(
            (x.name, x.dataType) for x in SCHEMAS["stores"].fields)[f]))
    stores, _ = patch_stores(_stores(spark), store_patches)
    assert stores.where(F.col("store_id") == 10).first()["secret"] == "s1"


def test_soft_delete_keeps_rows_and_refuses_own_row(spark):
    requests = spark.createDataFrame([(7, 1), (1, 1), (42, 1)], "manager_id long, actor_id long")
    dim, rejected = deactivate_entities(_managers(spark), requests, "manager_id", actor="actor_id")
    flags = {r["manager_id"]: r["active"] for r in dim.collect()}
    assert flags == {1: True, 2: False, 7: False}
    assert {(r["manager_id"], r["reason"]) for r in rejected.collect()} == {(1, "own row"), (42, "unknown id")}
    stores, _ = deactivate_entities(_stores(spark), spark.createDataFrame([(11,)], "store_id long"), "store_id")
    b = stores.where(F.col("store_id") == 11).first()
    assert b["active"] is False and b["manager_id"] == 7


def test_saved_pages_read_back_whole(spark, workdir):
    pages = [("Loja 1", "2027-01-03 22:00:00", "<html>\n<b>R$ 1.234,56</b>\n</html>\n"),
             ("123", "2027-01-03 23:10:05", "<p>Vendas realizadas</p><span>12</span>")]
    for name, ts, html in pages:
        folder = os.path.join(workdir, "pages", f"store_name={quote(name)}", f"collected_at={quote(ts)}")
        os.makedirs(folder)
        with open(os.path.join(folder, "page.html"), "w", encoding="utf-8") as fh:
            fh.write(html)
    got = {(r["store_name"], r["collected_at"].isoformat(sep=" "), r["html"])
           for r in scan_pages(spark, os.path.join(workdir, "pages")).collect()}
    assert got == set(pages)


def test_saved_pages_are_read_without_a_partition_per_folder(spark, workdir):
    folder = os.path.join(workdir, "pages", "store_name=Loja 1", "collected_at=2027-01-03 22%3A00%3A00")
    os.makedirs(folder)
    for name, html in [("a.html", "<p>1</p>"), ("b.html", "")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(html)
    pages = scan_pages(spark, os.path.join(workdir, "pages"))
    scans = [line for line in pages._jdf.queryExecution().analyzed().toString().splitlines() if "Relation [" in line]
    assert scans and not any("collected_at" in line for line in scans)
    assert sorted((r["store_name"], r["html"]) for r in pages.collect()) == [("Loja 1", ""), ("Loja 1", "<p>1</p>")]
