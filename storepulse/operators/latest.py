"""Newest snapshot per store, and the criticality ranking built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.sequence import number_newest_first


def latest_snapshot(snapshots: DataFrame, as_of: Column) -> DataFrame:
    """One row per store: its snapshot with the greatest collected_at <= ``as_of``,
    ties broken by the greatest snapshot_id.

    Written as a max over a struct led by the ordering columns, so it is a
    map-side combined aggregate and a store with many rows costs no more than
    any other.
    """
    rest = [c for c in snapshots.columns if c not in ("store_id", "collected_at", "snapshot_id")]
    newest = (snapshots.where(F.col("collected_at") <= as_of)
              .groupBy("store_id")
              .agg(F.max(F.struct("collected_at", "snapshot_id", *rest)).alias("_row")))
    return newest.select("store_id", "_row.*")


def active_stores(stores: DataFrame) -> DataFrame:
    return stores.where(F.col("active"))


def criticality_ranking(scored_latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Active stores by the score of their newest snapshot; 1 is the worst.

    rank = 1 + number of ranked stores with a strictly higher score, so ties share
    a rank and leave gaps. A global ``rank()`` would move every store to one task;
    scores take few distinct values (sums of fixed points), so the ranks are
    computed on a per-score histogram and broadcast back.
    """
    ranked = scored_latest.join(active_stores(stores).select("store_id", "store_name"), "store_id")
    histogram = ranked.groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("score", (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0)))
                             .cast("int").alias("rank"))
    return ranked.join(F.broadcast(ranks), "score")


def ranking_change(before: DataFrame, new: DataFrame, stores: DataFrame) -> DataFrame:
    """The criticality ranking that new snapshots give, beside the one before them.

    Both inputs hold one scored row per store at most: its newest stored snapshot, and its newest new one. The later of
    the two counts; stored rows keep their score whatever lands late.
    """
    columns = ["store_id", "collected_at", "snapshot_id", "score", "level"]
    rows = before.select(*columns, F.lit(False).alias("is_new")).unionByName(new.select(*columns, F.lit(True).alias("is_new")))
    newest = rows.groupBy("store_id").agg(F.max(F.struct("collected_at", "snapshot_id", "score", "level", "is_new")).alias("_"))
    after = criticality_ranking(newest.select("store_id", "_.*"), stores)
    earlier = criticality_ranking(before, stores).select(
        "store_id", *[F.col(c).alias(f"{c}_before") for c in ("score", "level", "rank")])
    return after.join(earlier, "store_id", "left").select(
        "store_id", "store_name", "collected_at", "is_new", "score", "level", "rank", "score_before", "level_before", "rank_before")


def trailing_window(snapshots: DataFrame, as_of: Column, start: Column) -> DataFrame:
    """Snapshots with ``start <= collected_at <= as_of``."""
    return snapshots.where((F.col("collected_at") >= start) & (F.col("collected_at") <= as_of))


def store_trend(scored: DataFrame, stores: DataFrame, as_of: Column, start: Column,
                store_id: int | None = None) -> DataFrame:
    """Active stores' snapshots of the trailing window, ``week_no`` 1 = newest."""
    rows = trailing_window(scored, as_of, start)
    if store_id is not None:
        rows = rows.where(F.col("store_id") == F.lit(store_id))
    rows = rows.join(active_stores(stores).select("store_id"), "store_id", "left_semi")
    return number_newest_first(rows, ["store_id"], ["collected_at", "snapshot_id"], "week_no")
