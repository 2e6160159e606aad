"""Streams against their batch jobs: in one go, in several batches, and with captures that come late."""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from storepulse.plans import ingest, streams
from storepulse.sources.tables import SCHEMAS, scan_table
from storepulse.streaming.ingest import captures_stream
from storepulse.streaming.scoring import with_arrived

RESULT = ["store_id", "collected_at", "score", "level", "alerts"]


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def land(frame, folder):
    """One more file in a landing folder, later than all files before it."""
    frame.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_streamed_scores_equal_the_weekly_ingest(spark, data_dir, size):
    location = os.path.join(data_dir, size)
    assert same(streams.score_stream(spark, location), ingest.weekly_ingest(spark, location).select(*RESULT))


def test_scores_of_several_batches_and_runs_equal_the_weekly_ingest(spark, sf001, workdir):
    captures = scan_table(spark, sf001, "captures")
    edges = captures.select(F.percentile_approx(F.unix_micros("collected_at"), [0.3, 0.6])).first()[0]
    landing, work = f"{workdir}/landing", f"{workdir}/work"
    at = F.unix_micros("collected_at")
    land(captures.where(at <= edges[0]), landing)
    land(captures.where((at > edges[0]) & (at <= edges[1])), landing)
    first = streams.score_stream(spark, sf001, work, landing, max_files_per_trigger=1).count()
    land(captures.where(at > edges[1]), landing)
    land(captures, landing)  # everything lands once more
    scores = streams.score_stream(spark, sf001, work, landing, max_files_per_trigger=1)
    assert 0 < first < scores.count()
    assert same(scores, ingest.weekly_ingest(spark, sf001).select(*RESULT))


def made_up_tables(spark, folder):
    """One made-up store with two stored snapshots."""
    stores = [(1, "Loja Um", "u", "e", "s", 1, True, None, None, None)]
    spark.createDataFrame(stores, SCHEMAS["stores"]).write.parquet(f"{folder}/stores.parquet")
    snapshot = "struct({}L AS snapshot_id, 1L AS store_id, timestamp'{}' AS collected_at, {}L AS google_contacts)"
    rows = spark.sql(f"SELECT inline(array({snapshot.format(1, '2026-01-01', 100)}, {snapshot.format(2, '2026-03-01', 50)}))")
    rows.write.parquet(f"{folder}/snapshots.parquet")


def capture(spark, day, contacts):
    row = spark.sql(f"SELECT 'Loja Um' AS store_name, timestamp'{day}' AS collected_at, {contacts}L AS google_contacts")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["captures"] if f.name not in row.columns]
    return row.select("*", *missing).select(*SCHEMAS["captures"].fieldNames())


def test_late_captures(spark, workdir):
    made_up_tables(spark, workdir)
    landing = f"{workdir}/landing"
    land(capture(spark, "2026-02-01", 60), landing)   # after the first snapshot: 100 -> 60
    land(capture(spark, "2026-04-01", 40), landing)   # after the second one: 50 -> 40
    land(capture(spark, "2026-02-15", 30), landing)   # behind a newer capture: 40 -> 30
    land(capture(spark, "2026-05-01", 36), landing)   # the late one left the state alone: 40 -> 36
    land(capture(spark, "2026-02-15", 5), landing)    # landed before
    rows = streams.score_stream(spark, workdir, f"{workdir}/work", landing, max_files_per_trigger=1).orderBy("collected_at").collect()
    assert [(r["collected_at"].month, r["score"]) for r in rows] == [(2, 25.0), (2, 12.0), (4, 12.0), (5, 0.0)]


def test_captures_without_a_time_and_repeated_captures(spark, workdir):
    made_up_tables(spark, workdir)
    landing = f"{workdir}/landing"
    without_time = capture(spark, "2026-04-08", 70).withColumn("collected_at", F.lit(None).cast("timestamp"))
    land(capture(spark, "2026-04-01", 40).union(capture(spark, "2026-04-01", 40)).union(without_time), landing)  # 50 -> 40
    land(without_time.union(capture(spark, "2026-05-01", 30)), landing)  # the one without a time isn't the newest: 40 -> 30
    rows = streams.score_stream(spark, workdir, f"{workdir}/work", landing, max_files_per_trigger=1)
    assert [(r["collected_at"].month, r["score"]) for r in rows.where("collected_at IS NOT NULL").orderBy("collected_at").collect()] == [
        (4, 12.0), (5, 12.0)]


def test_python_gets_each_capture_as_one_column(spark, sf001):
    """Every column is converted for each store on its own, which costs more than all else where stores have few captures."""
    captures = captures_stream(spark, f"{sf001}/captures.parquet")
    plan = with_arrived(captures, scan_table(spark, sf001, "stores"))._jdf.queryExecution().analyzed()
    step = next(line for line in plan.toString().splitlines() if "FlatMapGroupsInPandasWithState" in line)
    assert re.search(r"\[store_id#\w+, capture#\w+, arrived#\w+\]", step)
