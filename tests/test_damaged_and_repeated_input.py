"""Captures keep their totals, odd input harms no other row, and reruns and repeats add nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storepulse import session
from storepulse.operators import scoring
from storepulse.operators.dimensions import protect_column, reveal_column
from storepulse.operators.markup import discover_arrays, page_badges
from storepulse.plans import dimensions, history, ingest, streams


def test_long_numbers_and_deep_nesting_pass_through():
    # The page and the payload are made up for this test.
    page = f"<div><b>{'7' * 44}</b><span>invoice</span></div><div><b>12</b><span>sales</span></div>"
    assert [(b["value"], b["label"]) for b in page_badges(page)] == [(None, "invoice"), (12, "sales")]
    assert discover_arrays("[" * 200_000) == [] and discover_arrays("[" * 50_000 + "]" * 50_000) == []


def test_any_key_reads_secrets_back_and_stays_out_of_plans(spark, sf001):
    frame = spark.createDataFrame([("hunter2",)], "secret string")  # made up for this test
    sealed = protect_column(frame, "secret", "my key", "sealed")
    assert reveal_column(sealed, "sealed", "my key", "plain").first()["plain"] == "hunter2"
    plan = sealed._jdf.queryExecution().toString()
    assert "my key" not in plan and "bXkga2V5" not in plan
    stores = dimensions.encrypt_store_secrets(spark, sf001)
    key = dimensions.secret_key(spark)  # the one made for the stores, as none was given
    plain = reveal_column(stores, "secret_enc", key, "plain").join(spark.read.parquet(f"{sf001}/stores.parquet"), "store_id")
    assert plain.where("secret <> '' AND NOT secret <=> plain").count() == 0


def test_a_rerun_leaves_the_run_summaries_as_they_are(spark, sf001, workdir):
    warehouse = os.path.join(workdir, "history")
    assert ingest.weekly_ingest(spark, sf001, warehouse).count() > 0
    once = spark.read.parquet(f"{warehouse}/runs").count()
    assert ingest.weekly_ingest(spark, sf001, warehouse).count() == 0
    assert spark.read.parquet(f"{warehouse}/runs").count() == once > 0


def test_a_scored_stream_has_one_row_per_capture(spark, data_dir):
    rows = streams.score_stream(spark, os.path.join(data_dir, "sf0.1"))
    assert rows.groupBy("store_id", "collected_at").count().where("count > 1").count() == 0


def test_newest_rows_are_scored_from_one_scan(spark, sf001):
    snapshots = spark.read.parquet(f"{sf001}/snapshots.parquet")
    plan = scoring.score_latest(snapshots, F.lit("2027-01-04").cast("timestamp"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "yarn"
        getConf = staticmethod(lambda: {})
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())


def test_partition_settings_can_be_raised():
    raised = session.partition_settings(100 * 2 ** 40, max_partitions=200_000)
    assert set(v for k, v in raised.items() if "artition" in k and "Bytes" not in k and "Threshold" not in k) == {"200000"}


def test_channel_conversion_trend(spark, workdir):
    at = lambda day: dt.datetime(2026, 3, day, 22)
    spark.createDataFrame([(1, 7, at(1)), (2, 8, at(2)), (3, 7, at(8))], "snapshot_id long, store_id long, collected_at timestamp") \
        .write.parquet(f"{workdir}/snapshots.parquet")
    spark.createDataFrame([(1, "Google Ads", 10, 5), (2, "google ", 10, None), (3, "GOOGLE", 30, 3), (3, "Rádio", 0, 2), (9, "Google", 5, 5)],
                          "snapshot_id long, channel string, contacts long, sales long").write.parquet(f"{workdir}/snapshot_channels.parquet")
    rows = {(str(r["week_start"]), r["contacts"]): (r["sales"], r["conversion"]) for r in history.channel_conversion_trend(spark, workdir).collect()}
    assert rows == {("2026-02-23", 10): (5, 50.0), ("2026-03-02", 40): (3, 7.5), ("2026-03-02", 0): (2, None)}


def channel_history_tables(spark, folder):
    at = lambda day: dt.datetime(2026, 3, day, 22)
    spark.createDataFrame([(1, 7, at(2)), (2, 7, at(3)), (3, None, at(3)), (4, 8, at(2)), (4, 8, at(2))],
                          "snapshot_id long, store_id long, collected_at timestamp").write.parquet(f"{folder}/snapshots.parquet")
    spark.createDataFrame([(1, "Google Ads", 10, 5, "9999999999.99"), (1, "google maps", 1, None, None), (2, "GOOGLE", 4, 3, "9999999999.99"),
                           (2, None, 3, 1, "0.01"), (2, None, 3, 1, "0.01"), (3, "Rádio", None, 2, "-1.50"), (4, "Site", 6, 0, "2.25"),
                           (9, "Google", 5, 5, "5.00"), (None, "Google", 5, 5, "5.00")],
                          "snapshot_id long, channel string, contacts long, sales long, revenue string") \
        .withColumn("revenue", F.col("revenue").cast("decimal(12,2)")).write.parquet(f"{folder}/snapshot_channels.parquet")


def test_store_channel_history_of_odd_rows(spark, workdir):
    """Unnamed channels, missing values, repeated rows and rows without a snapshot."""
    channel_history_tables(spark, workdir)
    rows = history.store_channel_history(spark, workdir)
    assert {str(r["week_start"]) for r in rows.collect()} == {"2026-03-02"}
    assert {(r["store_id"], r["family"]): (r["contacts"], r["sales"], str(r["revenue"]), r["snapshots"]) for r in rows.collect()} == {
        (7, "Google"): (15, 8, "19999999999.98", 2), (7, None): (6, 2, "0.02", 1), (None, "Rádio"): (None, 2, "-1.50", 1),
        (8, "Site"): (12, 0, "4.50", 2)}
    assert dict(rows.dtypes)["revenue"] == "decimal(22,2)"


def test_store_channel_history_moves_channel_rows_once_for_the_join(spark, workdir):
    channel_history_tables(spark, workdir)
    broadcast_below = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.store_channel_history(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
    assert plan.count("Exchange hashpartitioning(snapshot_id") == 2  # the channel rows and the snapshots
    assert plan.count("Exchange") == 3
