"""The weekly ingest and its streaming form on small tables built here (store names are made up)."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.plans.ingest import weekly_ingest
from storepulse.sources.history import History
from storepulse.sources.tables import SCHEMAS, scan_table
from storepulse.streaming.ingest import ingest_incremental

RUN = datetime(2027, 1, 3, 22, 0)


def _capture(name, at, google, sales, revenue, error=None, sold=None):
    sold = sold if sold is not None else (sales, revenue)
    return (name, at, (at - timedelta(days=7)).date(), at.date(), google, 0, 0, google, sales, Decimal(revenue),
            [("Google Ads", google)], [("google ads", sold[0], Decimal(sold[1]))], error)


def _build(spark, root):
    stores = [(1, "Loja Um", "https://example.com/1", "1@example.com", "s", 1, True, datetime(2025, 1, 1), 5, None),
              (2, "Loja Dois", "https://example.com/2", "2@example.com", "s", 1, True, datetime(2025, 1, 1), None,
               None),
              (3, "Loja Um", "https://example.com/3", "3@example.com", "s", 1, False, datetime(2025, 1, 1), None,
               None)]
    snaps = [(10, 1, RUN - timedelta(days=7), date(2026, 12, 20), date(2026, 12, 27), 100, 10, 10, 120, 10,
              Decimal("1000.00"), True),
             (11, 2, RUN - timedelta(days=7), date(2026, 12, 20), date(2026, 12, 27), 50, 10, 10, 70, 4,
              Decimal("400.00"), True)]
    captures = [
        _capture("Loja Um", RUN, 70, 3, "600.00"),
        _capture("Loja Um", RUN, 70, 3, "600.00"),
        _capture("Loja Um", RUN + timedelta(days=2), 50, 0, "0", sold=(3, "600.00")),
        _capture("Loja Dois", RUN - timedelta(days=7), 50, 4, "400.00"),
        _capture("Loja Dois", RUN + timedelta(hours=1), 20, 4, "500.00"),
        _capture("Loja Tres", RUN, 9, 1, "10.00"),
        _capture("Loja Dois", RUN + timedelta(hours=2), 0, 0, "0", error="Timeout ao carregar painel"),
    ]
    spark.createDataFrame(stores, SCHEMAS["stores"]).write.parquet(os.path.join(root, "stores.parquet"))
    spark.createDataFrame(snaps, SCHEMAS["snapshots"]).write.parquet(os.path.join(root, "snapshots.parquet"))
    spark.createDataFrame([], SCHEMAS["snapshot_channels"]).write.parquet(os.path.join(root, "snapshot_channels.parquet"))
    frame = spark.createDataFrame(captures, SCHEMAS["captures"])
    frame.write.parquet(os.path.join(root, "captures.parquet"))
    return frame


def test_ingest_scores_appends_and_is_idempotent(spark, workdir):
    loc = os.path.join(workdir, "tables")
    _build(spark, loc)
    warehouse = os.path.join(workdir, "warehouse")
    rows = {(r["store_id"], r["collected_at"]): r for r in weekly_ingest(spark, loc, warehouse).collect()}
    assert set(rows) == {(1, RUN), (1, RUN + timedelta(days=2)), (2, RUN + timedelta(hours=1))}
    first = rows[(1, RUN)]
    assert first["google_change"] == -30.0 and first["sales_change"] == -70.0
    assert first["goal_met"] is False and first["level"] == "vermelho"
    assert first["alerts"][-1] == "Meta semanal nao atingida"
    later = rows[(1, RUN + timedelta(days=2))]
    assert later["sales"] == 3 and later["revenue"] == Decimal("600.00")
    assert later["google_change"] == round((50 - 70) / 70 * 100, 2)
    assert min(r["snapshot_id"] for r in rows.values()) > 11
    assert len({r["snapshot_id"] for r in rows.values()}) == 3
    history = History(spark, loc, warehouse)
    assert history.channels().where(F.col("snapshot_id") > 11).count() == 3
    again = weekly_ingest(spark, loc, warehouse)
    assert again.count() == 0
    assert history.appended_snapshots().count() == 3
    rejects = spark.read.parquet(os.path.join(warehouse, "rejects"))
    assert [r["error"] for r in rejects.collect()] == ["Timeout ao carregar painel"]
    unknown = spark.read.parquet(os.path.join(warehouse, "unknown"))
    assert [r["store_name"] for r in unknown.collect()] == ["Loja Tres"]


def test_stream_with_restarts_equals_batch(spark, workdir):
    loc = os.path.join(workdir, "tables")
    captures = _build(spark, loc)
    landing = os.path.join(workdir, "landing")
    parts = [captures.where(F.col("collected_at") <= RUN), captures.where(F.col("collected_at") > RUN)]
    parts[1].write.parquet(os.path.join(landing, "b"))
    history = History(spark, loc, os.path.join(workdir, "stream-warehouse"))
    stores = scan_table(spark, loc, "stores")
    checkpoint = os.path.join(workdir, "checkpoint")
    ingest_incremental(spark, landing, stores, history, checkpoint)
    parts[0].write.parquet(os.path.join(landing, "a"))
    ingest_incremental(spark, landing, stores, history, checkpoint)
    ingest_incremental(spark, landing, stores, history, checkpoint)
    streamed = history.appended_snapshots()
    batch = weekly_ingest(spark, loc, os.path.join(workdir, "batch-warehouse"))
    keys = ["store_id", "collected_at", "sales", "revenue", "goal_met"]
    assert streamed.count() == batch.count() == 3
    assert streamed.select(keys).exceptAll(batch.select(keys)).count() == 0


def test_rerun_after_a_crash_between_writes_shows_no_orphans(spark, workdir):
    loc = os.path.join(workdir, "tables")
    _build(spark, loc)
    warehouse = os.path.join(workdir, "warehouse")
    # A run that died after writing its channel rows: the ids the rerun will assign, another run id.
    orphans = spark.createDataFrame([(12, "Google Ads", 70, 3, Decimal("600.00"), "crashed-run", RUN.date())],
                                    "snapshot_id long, channel string, contacts long, sales long, "
                                    "revenue decimal(12,2), run_id string, period_start date")
    orphans.write.partitionBy("period_start").parquet(os.path.join(warehouse, "snapshot_channels"))
    rows = weekly_ingest(spark, loc, warehouse)
    assert rows.count() == 3 and 12 in {r["snapshot_id"] for r in rows.collect()}
    channels = History(spark, loc, warehouse).channels().where(F.col("snapshot_id") > 11)
    assert channels.count() == 3
    assert channels.groupBy("snapshot_id", "channel").count().where("count > 1").count() == 0
