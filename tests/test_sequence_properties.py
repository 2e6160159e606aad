"""The skew-safe ordered helpers equal their plain window definitions on generated histories.

Histories have one hot store holding most rows, spread over many time buckets,
repeated timestamps broken by id, and stores with a single row.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.functions.sequence import dense_ids, number_newest_first, previous_row, time_bucket

START = dt.datetime(2025, 1, 5, 22, 0)

history = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]),            # store 1 is hot
              st.integers(min_value=0, max_value=700),          # day offset: about 8 buckets
              st.sampled_from([0, 0, 3600]),                    # repeated timestamps are common
              st.integers(min_value=0, max_value=1000)),        # a metric
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(i + 1, s, START + dt.timedelta(days=d, seconds=sec), v) for i, (s, d, sec, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, store long, at timestamp, v long")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=history)
def test_previous_row_equals_lag(spark, rows):
    df = _frame(spark, rows)
    got = {r["id"]: (r["prev"]["v"] if r["prev"] else None)
           for r in previous_row(df, ["store"], ["at", "id"], ["v"], bucket=time_bucket("at", 7))
           .collect()}
    w = Window.partitionBy("store").orderBy("at", "id")
    want = {r["id"]: r["p"] for r in df.select("id", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=history)
def test_newest_first_numbering_equals_row_number(spark, rows):
    df = _frame(spark, rows)
    got = {r["id"]: r["n"] for r in number_newest_first(df, ["store"], ["at", "id"], "n", bucket=time_bucket("at", 7)).collect()}
    w = Window.partitionBy("store").orderBy(F.col("at").desc(), F.col("id").desc())
    want = {r["id"]: r["n"] for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=history, base=st.integers(min_value=0, max_value=10**9))
def test_dense_ids_are_unique_dense_and_stable(spark, rows, base):
    df = _frame(spark, rows)
    first = {r["id"]: r["new"] for r in dense_ids(df, ["at", "id"], F.lit(base).cast("bigint"), "new").collect()}
    again = {r["id"]: r["new"] for r in dense_ids(df.repartition(3), ["at", "id"], F.lit(base).cast("bigint"),
                                                  "new").collect()}
    assert sorted(first.values()) == list(range(base + 1, base + len(rows) + 1))
    assert first == again
