"""Manager points per calendar month, built up from snapshots read as a stream.

The stream counts per store and month with Spark's own aggregation; reading the counts adds up each manager's stores. A
manager with very many snapshots is therefore never one task, and a store that changes hands takes its points along, as
in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.calendar import month_label
from storepulse.operators.managers import active_managers
from storepulse.sources.history import read_or_empty

COUNTS = "store_id long, month string, points long, snapshots long, batch long"


def store_months(snapshots: DataFrame) -> DataFrame:
    """Per store and month: snapshots that met their goal, and all snapshots."""
    return snapshots.groupBy("store_id", month_label("collected_at").alias("month")).agg(
        F.count_if(F.coalesce("goal_met", F.lit(False))).alias("points"), F.count(F.lit(1)).alias("snapshots"))


def start_counting(snapshots: DataFrame, counts: str, checkpoint: str) -> StreamingQuery:
    """Add the running counts that each batch of the stream changes to the Parquet folder ``counts``."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(counts)

    return (store_months(snapshots).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def manager_months(counts: str, stores: DataFrame, managers: DataFrame) -> DataFrame:
    """Points, snapshots and stores per active manager and month, from the newest count of each store and month.

    A batch that is repeated after a crash writes the same counts again, which changes nothing.
    """
    newest = read_or_empty(stores.sparkSession, COUNTS, counts).groupBy("store_id", "month").agg(
        F.max(F.struct("batch", "points", "snapshots")).alias("_"))
    owners = stores.where("active").select("store_id", "manager_id").join(active_managers(managers).select("manager_id"), "manager_id")
    return newest.join(owners, "store_id").groupBy("manager_id", "month").agg(
        F.sum("_.points").alias("points"), F.sum("_.snapshots").alias("snapshots"), F.count(F.lit(1)).alias("stores"))
