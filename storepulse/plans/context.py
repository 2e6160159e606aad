"""What every job starts from: the tables at a location and the reporting instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from storepulse.functions.calendar import ts_lit
from storepulse.session import apply_job_conf, as_of_value
from storepulse.sources.tables import scan_table


class Tables:
    """Typed, lazily read tables of one location (``<location>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, location: str):
        apply_job_conf(spark)
        self.spark = spark
        self.location = location

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return scan_table(self.spark, self.location, table)


def as_of_col(spark: SparkSession, as_of: str | None = None) -> Column:
    """The reporting instant as a timestamp literal (argument, session setting or default)."""
    return ts_lit(as_of_value(spark, as_of))
