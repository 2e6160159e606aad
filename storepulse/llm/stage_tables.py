"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storepulse.session import new_work_dir


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once and read it back.

    What follows starts from files that every executor can reach, so neither a lost
    executor nor a second use repeats the work before it.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
