"""Typed readers for the stored tables and the landed raw inputs.

Every table is read with an explicit schema, so a file with an extra or a
missing column still yields the declared shape, filters reach the Parquet
scan and only the projected columns are read.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

KEY_FIELDS = [
    T.StructField("store_name", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
]

CONTACT_ENTRY = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("contacts", T.LongType()),
])
SALES_ENTRY = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("sales", T.LongType()),
    T.StructField("revenue", MONEY),
])

SCHEMAS: dict[str, T.StructType] = {
    "managers": T.StructType([
        T.StructField("manager_id", T.LongType()),
        T.StructField("manager_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("is_admin", T.BooleanType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("secret", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("sales_goal", T.LongType()),
        T.StructField("revenue_goal", MONEY),
    ]),
    "registry_entries": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_base", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("senha", T.StringType()),
        T.StructField("ativa", T.BooleanType()),
    ]),
    "store_patches": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("secret", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("sales_goal", T.LongType()),
        T.StructField("revenue_goal", MONEY),
    ]),
    "snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("google_contacts", T.LongType()),
        T.StructField("meta_contacts", T.LongType()),
        T.StructField("group_contacts", T.LongType()),
        T.StructField("contacts", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("goal_met", T.BooleanType()),
    ]),
    "snapshot_channels": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("contacts", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", MONEY),
    ]),
    "captures": T.StructType(KEY_FIELDS + [
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("google_contacts", T.LongType()),
        T.StructField("meta_contacts", T.LongType()),
        T.StructField("group_contacts", T.LongType()),
        T.StructField("contacts", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("contact_channels", T.ArrayType(CONTACT_ENTRY)),
        T.StructField("sales_channels", T.ArrayType(SALES_ENTRY)),
        T.StructField("error", T.StringType()),
    ]),
    "payloads": T.StructType(KEY_FIELDS + [
        T.StructField("seq", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "chart_data": T.StructType(KEY_FIELDS + [
        T.StructField("chart", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "tooltips": T.StructType(KEY_FIELDS + [
        T.StructField("seq", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]),
    "dashboard_pages": T.StructType(KEY_FIELDS + [
        T.StructField("html", T.StringType()),
    ]),
}

# Columns that older schema versions lacked, with the default a newer version gives them.
EVOLVED_DEFAULTS: dict[str, dict[str, object]] = {
    "snapshots": {"goal_met": False, "group_contacts": 0},
    "snapshot_channels": {"sales": 0, "revenue": 0},
    "managers": {"is_admin": False},
}


def table_path(location: str, table: str) -> str:
    """Where a table lives under a location: ``<location>/<table>.parquet``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Typed read of one stored table or landed input."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(location, table))


def scan_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed read of a table kept at an explicit path (a file or a partitioned folder)."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def fill_evolved(df: DataFrame, table: str) -> DataFrame:
    """Give rows written before a column existed the default a later version gives them."""
    defaults = EVOLVED_DEFAULTS.get(table, {})
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return out


def read_evolved(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Typed read that also fills the later schema versions' defaults."""
    return fill_evolved(scan_table(spark, location, table), table)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved dashboard pages as the ``dashboard_pages`` table: one row per file.

    Pages are laid out as ``<path>/store_name=<name>/collected_at=<UTC time>/<file>``, with the signs that Spark escapes in
    partition folders escaped (``%2F`` for a slash). Each file is read whole and unchanged. The keys are taken from each
    file's path where it is read, because making partitions of that many folders takes the driver far longer than reading
    them. Spark's readers leave out files without content, so these are found by comparing its list of files with those it
    reads, and give ''.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one_slash = lambda file: F.regexp_replace(file, "^file:/+", "file:/").alias("file")  # local paths come with one or three
    filled = files.select(one_slash("_metadata.file_path"), F.col("content").cast("string").alias("html"))
    listed = spark.createDataFrame(pa.table({"file": pa.array(files.inputFiles(), pa.string())})).select(one_slash("file"))
    empty = listed.join(filled, "file", "left_anti").withColumn("html", F.lit(""))

    def from_folder(column: str) -> Column:
        text = F.regexp_extract("file", f"/{column}=([^/]*)/", 1)
        for _ in range(2):  # the folder's name is escaped, and so is the path; a plus sign is no space in either
            text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__")).alias(column)

    return filled.unionByName(empty).select(
        from_folder("store_name"), from_folder("collected_at").cast("timestamp").alias("collected_at"), "html")
