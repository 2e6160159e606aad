"""Streaming jobs: incremental ingest with restarts, stateful scoring and monthly points.

Each job reads its landed table as a file stream, runs with an ``availableNow``
trigger and a checkpoint under the shared checkpoint root, and returns what its
sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.context import Tables
from storepulse.session import checkpoint_root, new_work_dir
from storepulse.sources.history import History
from storepulse.sources.tables import table_path
from storepulse.streaming.ingest import captures_stream, ingest_incremental, table_stream
from storepulse.streaming.points import manager_months, start_counting
from storepulse.streaming.scoring import read_scores, start_scoring


def ingest_stream_restart(spark: SparkSession, location: str, work: str | None = None,
                          restarts: int = 1) -> DataFrame:
    """Ingest the landed captures as a stream, stopping and restarting it, and return the history it wrote.

    A restart resumes after the last committed batch, so the rows equal one batch
    ingest of the whole landing, with nothing lost or doubled.
    """
    checkpoint_root(spark)
    work = work or new_work_dir(spark, "ingest-stream")
    t = Tables(spark, location)
    history = History(spark, location, f"{work}/warehouse")
    for _ in range(1 + restarts):
        ingest_incremental(spark, table_path(location, "captures"), t.stores, history, f"{work}/checkpoint")
    return history.appended_snapshots().select("store_id", "collected_at", "sales", "revenue", "contacts", "score",
                                               "level", "goal_met")


def score_stream(spark: SparkSession, location: str, work: str | None = None, landing: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score captures as they land, each against the store's row before it, stored or streamed.

    Captures land at ``landing``, by default the captures table. A call with the ``work`` folder of an earlier one goes on
    where that one stopped; all scores of the folder are returned.
    """
    checkpoint_root(spark)
    work = work or new_work_dir(spark, "score-stream")
    t = Tables(spark, location)
    captures = captures_stream(spark, landing or table_path(location, "captures"), max_files_per_trigger)
    start_scoring(captures, t.stores, t.snapshots, f"{work}/scores", f"{work}/checkpoint").awaitTermination()
    return read_scores(t.stores, f"{work}/scores")


def monthly_points_stream(spark: SparkSession, location: str, work: str | None = None, landing: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Manager points per month from snapshots read as a stream, by default from the stored history.

    A call with the ``work`` folder of an earlier one goes on where that one stopped.
    """
    checkpoint_root(spark)
    work = work or new_work_dir(spark, "points-stream")
    t = Tables(spark, location)
    snapshots = table_stream(spark, landing or table_path(location, "snapshots"), "snapshots", max_files_per_trigger)
    start_counting(snapshots, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return manager_months(f"{work}/counts", t.stores, t.managers)


def stream_equals_batch_keys(stream_rows: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Rows present in one result and not the other, on the ingest key (empty when they agree)."""
    keys = ["store_id", "collected_at"]
    return (stream_rows.select(*keys).exceptAll(batch_rows.select(*keys))
            .unionByName(batch_rows.select(*keys).exceptAll(stream_rows.select(*keys))))

