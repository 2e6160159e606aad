"""The append-only snapshot history: a read-only base plus parts appended by ingest runs.

Layout of a warehouse folder::

    <warehouse>/snapshots/period_start=<date>/part-*.parquet
    <warehouse>/snapshot_channels/period_start=<date>/part-*.parquet
    <warehouse>/rejects/run=<id>/...        failed captures with their error
    <warehouse>/unknown/run=<id>/...        captures naming no store
    <warehouse>/runs/run=<id>/...           run summaries

Channel rows are written before their snapshots, and readers reach channel rows
only through snapshots, matching on the snapshot id and the id of the run that
wrote both. A run that dies between the two writes leaves channel rows no
snapshot of its run points to; the rerun anti-joins on the snapshot key, may
assign the same snapshot ids, and writes again under its own run id, so the
orphaned rows stay invisible.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.tables import SCHEMAS, scan_table

SCORED_FIELDS = [
    T.StructField("google_change", T.DoubleType()),
    T.StructField("meta_change", T.DoubleType()),
    T.StructField("group_change", T.DoubleType()),
    T.StructField("sales_change", T.DoubleType()),
    T.StructField("revenue_change", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("alerts", T.ArrayType(T.StringType())),
]

RUN_FIELD = T.StructField("run_id", T.StringType())

# Snapshots as appended by an ingest run: the stored columns, the frozen score and the run.
APPENDED_SNAPSHOTS = T.StructType(list(SCHEMAS["snapshots"].fields) + SCORED_FIELDS + [RUN_FIELD])
APPENDED_CHANNELS = T.StructType(list(SCHEMAS["snapshot_channels"].fields) + [
    RUN_FIELD, T.StructField("period_start", T.DateType())])


def read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """The Parquet data under ``path`` with ``schema``; empty when nothing was written there yet.

    Only committed files are visible: writers publish files on job commit, and
    readers skip the writers' hidden staging folders.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class History:
    """Stored snapshots and channel rows: the base tables at ``base`` and the parts under ``warehouse``."""

    def __init__(self, spark: SparkSession, base: str | None, warehouse: str):
        self.spark = spark
        self.base = base
        self.warehouse = warehouse.rstrip("/")

    @property
    def snapshots_path(self) -> str:
        return f"{self.warehouse}/snapshots"

    @property
    def channels_path(self) -> str:
        return f"{self.warehouse}/snapshot_channels"

    def appended_snapshots(self) -> DataFrame:
        return read_or_empty(self.spark, APPENDED_SNAPSHOTS, self.snapshots_path)

    def appended_channels(self) -> DataFrame:
        return read_or_empty(self.spark, APPENDED_CHANNELS, self.channels_path)

    def snapshots(self) -> DataFrame:
        """Every stored snapshot with the stored-table columns."""
        cols = SCHEMAS["snapshots"].fieldNames()
        appended = self.appended_snapshots().select(*cols)
        if self.base is None:
            return appended
        return scan_table(self.spark, self.base, "snapshots").unionByName(appended)

    def channels(self) -> DataFrame:
        """Channel rows of visible snapshots only."""
        cols = SCHEMAS["snapshot_channels"].fieldNames()
        appended = (self.appended_channels()
                    .join(self.appended_snapshots().select("snapshot_id", "run_id"), ["snapshot_id", "run_id"],
                          "left_semi")
                    .select(*cols))
        if self.base is None:
            return appended
        return scan_table(self.spark, self.base, "snapshot_channels").unionByName(appended)

    def append(self, snapshots: DataFrame, channels: DataFrame, run_id: str) -> None:
        """Append one run: channel rows first, then the snapshots that make them visible."""
        run = F.lit(run_id).alias("run_id")
        channels.select(*[run if c == "run_id" else F.col(c) for c in APPENDED_CHANNELS.fieldNames()]) \
            .write.mode("append").partitionBy("period_start").parquet(self.channels_path)
        snapshots.select(*[run if c == "run_id" else F.col(c) for c in APPENDED_SNAPSHOTS.fieldNames()]) \
            .write.mode("append").partitionBy("period_start").parquet(self.snapshots_path)

    def write_side(self, name: str, run_id: str, df: DataFrame, keys: list[str] | None = None) -> str:
        """Write a side output of a run (rejects, unknown stores, summary) to its own folder.

        With ``keys``, rows an earlier run already wrote are left out, so a rerun
        quarantines nothing twice.
        """
        root = f"{self.warehouse}/{name}"
        if keys:
            earlier = read_or_empty(self.spark, T.StructType([df.schema[k] for k in keys]), root)
            df = df.join(earlier.select(*keys), keys, "left_anti")
        path = f"{root}/run={run_id}"
        df.write.mode("errorifexists").parquet(path)
        return path
