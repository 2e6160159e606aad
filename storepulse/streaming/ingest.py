"""Incremental ingest: captures read as a stream and appended to the history batch by batch.

Each micro-batch runs the same ingest as the weekly job against the history as
it stands, so previous snapshots may come from earlier batches. The checkpoint
records which landed files were committed; a batch replayed after a crash finds
its snapshots already stored (the ingest anti-joins on store and collection
time) and adds nothing, so every landed capture is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.ingest import run_ingest
from storepulse.sources.history import History
from storepulse.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream with its schema.

    ``path`` is a landing folder, where every new file at any depth is new input
    (runs usually land in dated subfolders), or a single file, which is streamed
    from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.option("recursiveFileLookup", "true").parquet(path)


def captures_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed capture files read as a stream with the captures schema."""
    return table_stream(spark, landing, "captures", max_files_per_trigger)


def ingest_incremental(spark: SparkSession, landing: str, stores: DataFrame, history: History, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Score and append whatever landed since the last committed batch, then stop.

    Runs with an ``availableNow`` trigger, so a scheduler can start it after each
    weekly run; a restart resumes after the last committed batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        run_ingest(spark, batch, stores, history)

    query = (captures_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
