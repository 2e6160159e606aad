"""Requests for managers and stores, and collection gaps, against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storepulse.plans import history, requests


def rows(spark, location, name):
    return spark.read.parquet(f"{location}/{name}.parquet").collect()


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_new_managers(spark, location, workdir):
    managers = rows(spark, location, "managers")
    taken, ids, expected = {m["email"] for m in managers}, {m["manager_id"] for m in managers}, {}
    for c in sorted((c for c in rows(spark, location, "manager_changes") if c["action"] == "add"), key=lambda c: c["change_id"]):
        missing = c["manager_name"] is None or c["email"] is None
        expected[c["change_id"]] = "missing value" if missing else "email exists" if c["email"] in taken else None
        if expected[c["change_id"]] is None:
            taken.add(c["email"])
    found = requests.insert_managers(spark, location, f"{workdir}/out").collect()
    assert {r["change_id"]: r["reason"] for r in found} == expected
    new = [r["manager_id"] for r in found if r["reason"] is None]
    assert len(set(new)) == len(new) and min(new, default=10**9) > max(ids)
    assert all((r["is_admin"], r["active"]) == ((False, True) if r["reason"] is None else (None, None)) for r in found)
    assert spark.read.parquet(f"{workdir}/out/managers").count() == len(managers) + len(new)


def test_new_stores(spark, location, workdir):
    known = {m["manager_id"] for m in rows(spark, location, "managers")}
    asked = {r["request_id"]: r for r in rows(spark, location, "new_stores")}
    found = requests.insert_stores(spark, location, f"{workdir}/out", key="a key").collect()
    assert len(found) == len(asked)
    for r in found:
        owner = asked[r["request_id"]]["manager_id"]
        assert r["manager_id"] == owner and r["reason"] == (None if owner is None or owner in known else "unknown manager")
    written = {r["store_id"]: r for r in spark.read.parquet(f"{workdir}/out/stores").collect()}
    plain = {r["secret"] for r in asked.values() if r["secret"]}
    new = [r["store_id"] for r in found if r["reason"] is None]
    assert new and not any(written[i]["secret"] in plain or written[i]["sales_goal"] for i in new)


def test_deactivation(spark, location, workdir):
    off = {("manager", c["manager_id"]) for c in rows(spark, location, "manager_changes")
           if c["action"] == "deactivate" and c["manager_id"] != c["acting_manager_id"]}
    off |= {("store", p["store_id"]) for p in rows(spark, location, "store_patches") if p["active"] is False}
    expected = {("manager", m["manager_id"]): (m["active"], None) for m in rows(spark, location, "managers")}
    expected |= {("store", s["store_id"]): (s["active"], s["manager_id"]) for s in rows(spark, location, "stores")}
    expected = {k: (False if k in off else active, owner) for k, (active, owner) in expected.items()}
    found = requests.deactivate_entities(spark, location, f"{workdir}/out").collect()
    assert {(r["entity"], r["entity_id"]): (r["active"], r["owner_id"]) for r in found} == expected


def test_collection_gaps(spark, location):
    sunday = dt.datetime(2000, 1, 2, 22)
    week = lambda at: (at - sunday).days // 7
    weeks = {}
    for s in rows(spark, location, "snapshots"):
        weeks.setdefault(s["store_id"], set()).add(week(s["collected_at"]))
    last, expected = max(max(w) for w in weeks.values()), set()
    for store in {s["store_id"] for s in rows(spark, location, "stores") if s["active"]} & set(weeks):
        missed = [w for w in range(min(weeks[store]), last + 1) if w not in weeks[store]]
        for w in missed:
            if w - 1 not in missed:
                end = next(e for e in range(w, last + 2) if e + 1 not in missed)
                expected.add((store, *((sunday + dt.timedelta(weeks=x)).date() for x in (w, end)), end - w + 1, end == last))
    assert {tuple(r) for r in history.collection_gaps(spark, location).collect()} == expected
