"""Ordered work per key that stays parallel when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
store holding a third of the history would be sorted by a single task. These
helpers split each key's rows into time buckets: the window runs per
(key, bucket), and only a per-bucket summary (one row per key and bucket,
bounded by the time span, not by the row count) is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT

_BUCKET = "_time_bucket"


def time_bucket(ts: Column | str, days: int = DEFAULT.bucket_days) -> Column:
    """Bucket number of a timestamp: whole ``days``-wide slices of the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(days * 86_400_000_000))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                 out: str = "prev", bucket: Column | None = None) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the row just before each row.

    Rows are ordered by ``order`` within ``keys``; ``order`` must be unique per key
    and its first column is what ``bucket`` is computed from (a time bucket of it
    by default). The first row of a key gets NULL.
    """
    bucket = time_bucket(order[0]) if bucket is None else bucket
    packed = F.struct(*[F.col(v) for v in values])
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    staged = df.withColumn(_BUCKET, bucket).withColumn(out, F.lag(packed).over(inner))

    # Last row of every (key, bucket); its successor bucket inherits it.
    last = staged.groupBy(*keys, _BUCKET).agg(
        F.max(F.struct(*[F.col(o) for o in order], packed.alias("_v"))).alias("_last"))
    carry = (last
             .withColumn("_carry", F.lag(F.col("_last._v")).over(Window.partitionBy(*keys).orderBy(_BUCKET)))
             .select(*keys, _BUCKET, "_carry"))
    return (staged.join(carry, [*keys, _BUCKET], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_carry", _BUCKET))


def greatest_before(df: DataFrame, keys: Sequence[str], number: str, value: Column, out: str, width: int = 1_000_000) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a smaller ``number``, NULL when there is none.

    A key's rows are ordered per ``width`` numbers; each slice inherits the greatest value of the slices before it.
    """
    staged = df.withColumn(_BUCKET, F.floor(F.col(number) / width)).withColumn("_value", value)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (staged.groupBy(*keys, _BUCKET).agg(F.max("_value").alias("_greatest"))
             .select(*keys, _BUCKET, F.max("_greatest").over(earlier).alias("_carry")))
    return (staged.withColumn(out, F.max("_value").over(inner)).join(carry, [*keys, _BUCKET], "left")
            .withColumn(out, F.greatest(out, "_carry")).drop("_carry", "_value", _BUCKET))


def number_newest_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                        bucket: Column | None = None) -> DataFrame:
    """Add ``out`` = 1 for the newest row of each key, counting by ``order`` descending.

    The same as ``row_number().over(partitionBy(keys).orderBy(desc(order)))``, but a
    key's rows are numbered per time bucket and offset by the sizes of newer buckets.
    """
    bucket = time_bucket(order[0]) if bucket is None else bucket
    staged = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(o).desc() for o in order])
    staged = staged.withColumn("_n_in_bucket", F.row_number().over(inner))
    sizes = staged.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    newer = (Window.partitionBy(*keys).orderBy(F.col(_BUCKET).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(newer), F.lit(0))).drop("_size")
    return (staged.join(offsets, [*keys, _BUCKET], "left")
            .withColumn(out, (F.col("_offset") + F.col("_n_in_bucket")).cast("int"))
            .drop("_offset", "_n_in_bucket", _BUCKET))


def dense_ids(df: DataFrame, order: Sequence[str], base: Column, out: str, spread: int | None = None) -> DataFrame:
    """Add ``out`` = ``base`` + 1, 2, 3 ... : unique, dense, deterministic ids.

    Rows are hashed on ``order`` into ``spread`` groups (as many as shuffle partitions, at least 1024); each group numbers its rows
    and is offset by the sizes of the groups before it. The offset table has at
    most ``spread`` rows, so it is broadcast.
    """
    spread = spread or max(1024, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    group = F.pmod(F.xxhash64(*[F.col(o) for o in order]), F.lit(spread))
    staged = df.withColumn("_id_group", group)
    staged = staged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_id_group").orderBy(*order)))
    sizes = staged.groupBy("_id_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_id_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (staged.join(F.broadcast(offsets), "_id_group")
            .withColumn(out, (base + F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_id_group", "_n", "_offset"))
