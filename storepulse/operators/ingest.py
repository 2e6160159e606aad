"""The weekly ingest: landed captures to new scored snapshots and their channel rows.

Steps: set failed captures aside, resolve store names (unknown ones are
reported), count identical copies once, drop captures already stored, back-fill
zero totals from the sales channels, freeze the goal flag, score each new row
against the store's latest earlier row among stored and new rows, give new ids
above the stored ones, and reconcile the channel rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators import captures as cap
from storepulse.operators import scoring
from storepulse.operators.reconcile import reconcile_channels
from storepulse.functions.sequence import dense_ids

SNAPSHOT_METRICS = ("google_contacts", "meta_contacts", "group_contacts", "contacts", "sales", "revenue")
INGEST_COLUMNS = ("store_id", "collected_at", "period_start", "period_end", *SNAPSHOT_METRICS,
                  *scoring.CHANGE_NAMES, "score", "level", "goal_met", "alerts", "snapshot_id")


@dataclass
class IngestResult:
    snapshots: DataFrame      # new scored snapshots, one per (store_id, collected_at)
    channels: DataFrame       # reconciled channel rows of the new snapshots
    rejects: DataFrame        # failed captures with their error
    unknown: DataFrame        # good captures naming no store
    summary: DataFrame        # per run date: total, succeeded, failed, failed stores


def landed_batch(captures: DataFrame, stores: DataFrame) -> DataFrame:
    """Good captures with their store and the figures they landed with, identical copies once."""
    good, _ = cap.split_failed_captures(captures)
    resolved = cap.resolve_stores(good.dropDuplicates(), stores)
    return resolved.dropDuplicates(["store_id", "collected_at"])


def resolved_batch(captures: DataFrame, stores: DataFrame) -> DataFrame:
    """The landed batch with zero totals back-filled and the goal flag frozen."""
    return cap.backfill_totals(landed_batch(captures, stores)).withColumn("goal_met", cap.goal_met_at_ingest())


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose (store, collection time) is not stored yet.

    Only the history between the batch's earliest and latest capture is read. It
    is reduced to the keys the batch holds (a semi-join whose
    build side is the batch: adaptive execution broadcasts it when its measured
    size is under the broadcast threshold, and runtime bloom filters prune the
    history scan), so a weekly run does not shuffle every stored key.
    """
    keys = ["store_id", "collected_at"]
    batch_keys = batch.select(*keys).distinct()
    span = batch.select(F.struct(F.min("collected_at").alias("first"), F.max("collected_at").alias("last"))).scalar()
    near = stored.select(*keys).where(F.col("collected_at").between(span["first"], span["last"]))
    already = near.join(batch_keys, keys, "left_semi")
    return batch.join(already, keys, "left_anti")


def previous_of_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each batch row with the store's newest row strictly before it, among stored snapshots and the batch.

    ``prev`` holds that row's collection time and five metrics, or is NULL. Of the stored rows before a store's earliest
    capture in the batch only the newest counts, so one old capture brings in no other store's history.
    """
    cols = ["store_id", "collected_at", *scoring.METRIC_NAMES]
    stored_rows = stored.select(*cols, F.col("snapshot_id").alias("_tie"), F.lit(0).alias("_src"))
    batch_rows = batch.select(*cols, F.lit(None).cast("bigint").alias("_tie"), F.lit(1).alias("_src"))
    # One candidate per (store, time): a stored row before a batch row, then the greatest id.
    # Rows before the batch's earliest capture of all are aggregated without a join; the others meet their store's start.
    start = batch.select(F.min("collected_at")).scalar()
    starts = batch.groupBy("store_id").agg(F.min("collected_at").alias("_start"))
    recent = stored_rows.where(F.col("collected_at") >= start).join(starts, "store_id")
    tail = batch_rows.unionByName(recent.where(F.col("collected_at") >= F.col("_start")).drop("_start"))
    older = stored_rows.where(F.col("collected_at") < start).unionByName(
        recent.where(F.col("collected_at") < F.col("_start")).drop("_start"))
    head = (older
            .groupBy("store_id")
            .agg(F.max(F.struct("collected_at", F.col("_tie"), *scoring.METRIC_NAMES)).alias("_r"))
            .select("store_id", "_r.collected_at", *[F.col(f"_r.{m}").alias(m) for m in scoring.METRIC_NAMES],
                    F.col("_r._tie").alias("_tie"), F.lit(0).alias("_src")))
    cand = (tail.unionByName(head)
            .groupBy("store_id", "collected_at")
            .agg(F.min(F.struct(F.col("_src"), (-F.coalesce(F.col("_tie"), F.lit(0))).alias("_neg"),
                                *scoring.METRIC_NAMES)).alias("_c"))
            .select("store_id", "collected_at", *[F.col(f"_c.{m}").alias(m) for m in scoring.METRIC_NAMES]))
    from storepulse.functions.sequence import previous_row

    with_prev = previous_row(cand, ["store_id"], ["collected_at"], ["collected_at", *scoring.METRIC_NAMES], out="prev")
    return batch.join(with_prev.select("store_id", "collected_at", "prev"), ["store_id", "collected_at"], "left")


def ingest(captures: DataFrame, stores: DataFrame, stored: DataFrame, stored_channels_ids: DataFrame | None = None,
           single_count: bool = False, fresh: DataFrame | None = None) -> IngestResult:
    """Score the landed captures against the stored history and build the rows to append.

    ``fresh`` may carry the new rows already found (``new_rows`` of the resolved
    batch), so a caller that materialises them once reuses them here.
    """
    if fresh is None:
        fresh = new_rows(resolved_batch(captures, stores), stored)
    with_prev = previous_of_batch(fresh, stored)
    scored = scoring.apply_goal_override(scoring.score_against_previous(with_prev, "prev"), "goal_met")
    base = F.coalesce(stored.select(F.max("snapshot_id")).scalar(), F.lit(0).cast("bigint"))
    with_ids = dense_ids(scored, ["collected_at", "store_id"], base, "snapshot_id")
    snapshots = with_ids.select(*INGEST_COLUMNS, "store_name")

    ids = snapshots.select("store_name", "collected_at", "snapshot_id", "period_start")
    chan = reconcile_channels(fresh.select("store_name", "collected_at", "contact_channels", "sales_channels"),
                              single_count)
    channels = chan.join(ids, ["store_name", "collected_at"]).select(
        "snapshot_id", "channel", "contacts", "sales", "revenue", "period_start")

    good, failed = cap.split_failed_captures(captures)
    rejects = failed.select("store_name", "collected_at", "error")
    unknown = cap.unknown_stores(good, stores).select("store_name", "collected_at")
    return IngestResult(snapshots, channels, rejects, unknown, cap.run_summary(captures))
