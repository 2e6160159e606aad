"""Landed capture records: failures, store resolution, total backfill and channel families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, FamilyRules
from storepulse.functions.channels import channel_family, long_tokens, match_key
from storepulse.sources.tables import MONEY

CAPTURE_KEY = ("store_name", "collected_at")


def is_failed(error: Column | None = None) -> Column:
    """A capture failed when its error is set and not the empty string (white space is an error)."""
    err = F.col("error") if error is None else error
    return err.isNotNull() & (err != F.lit(""))


def split_failed_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, failed) captures; a failed capture is never stored."""
    failed = is_failed()
    return captures.where(~failed), captures.where(failed)


def failure_flags(captures: DataFrame) -> DataFrame:
    """Every capture row with its failed flag and, for failed ones, the error text."""
    failed = is_failed()
    return captures.select("store_name", "collected_at", failed.alias("failed"),
                           F.when(failed, F.col("error")).alias("error"))


def run_summary(captures: DataFrame) -> DataFrame:
    """Per run date (UTC date of collection): total, succeeded, failed, and failed stores' names.

    Identical repeated rows count once; names are distinct, sorted by code point
    and joined with ', '.
    """
    rows = captures.dropDuplicates().withColumn("_failed", is_failed())
    return (rows.groupBy(F.to_date("collected_at").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(~F.col("_failed")).alias("succeeded"),
                 F.count_if(F.col("_failed")).alias("failed"),
                 F.array_join(F.array_sort(F.collect_set(F.when(F.col("_failed"), F.col("store_name")))),
                              ", ").alias("failed_stores")))


def store_by_name(stores: DataFrame) -> DataFrame:
    """One store per exact name: the lowest store_id holding it, with its current goals."""
    return (stores.groupBy("store_name")
            .agg(F.min(F.struct("store_id", "sales_goal", "revenue_goal")).alias("_s"))
            .select("store_name", "_s.store_id", "_s.sales_goal", "_s.revenue_goal"))


def resolve_stores(good: DataFrame, stores: DataFrame) -> DataFrame:
    """Good captures with the store they name exactly (case, accents, spaces count), active or not."""
    return good.join(store_by_name(stores), "store_name")


def unknown_stores(good: DataFrame, stores: DataFrame) -> DataFrame:
    """Good captures whose name matches no registered store."""
    return good.join(stores.select("store_name"), "store_name", "left_anti")


def _channel_sales_sum() -> Column:
    return F.aggregate("sales_channels", F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(e["sales"], F.lit(0).cast("bigint")))


def _channel_revenue_sum() -> Column:
    zero = F.lit(0).cast("decimal(22,2)")
    return F.aggregate("sales_channels", zero,
                       lambda acc, e: (acc + F.coalesce(e["revenue"], F.lit(0).cast(MONEY))).cast("decimal(22,2)"))


def backfill_totals(captures: DataFrame) -> DataFrame:
    """A sales or revenue total of 0 becomes the sum over the sales channels, each on its own.

    Contacts are never changed; an empty list sums to 0.
    """
    return (captures
            .withColumn("sales", F.when(F.col("sales") == 0, _channel_sales_sum()).otherwise(F.col("sales")))
            .withColumn("revenue", F.when(F.col("revenue") == 0, _channel_revenue_sum().cast(MONEY))
                        .otherwise(F.col("revenue"))))


def family_contacts(entries: Column | str, family: str, rules: FamilyRules = DEFAULT.families) -> Column:
    """Sum of contacts of the entries whose label falls in ``family``; 0 when none."""
    arr = F.col(entries) if isinstance(entries, str) else entries
    hits = F.filter(arr, lambda e: channel_family(e["label"], rules) == F.lit(family))
    return F.aggregate(hits, F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(e["contacts"], F.lit(0).cast("bigint")))


def pivot_channel_families(captures: DataFrame, rules: FamilyRules = DEFAULT.families) -> DataFrame:
    """Google, Meta and group contacts of each capture, from its contact channels by family.

    Computed inside each row on its channel array, so there is no shuffle.
    """
    return captures.select("store_name", "collected_at",
                           family_contacts("contact_channels", rules.google, rules).alias("google"),
                           family_contacts("contact_channels", rules.meta, rules).alias("meta"),
                           family_contacts("contact_channels", rules.groups, rules).alias("groups"))


def channel_match_keys(captures: DataFrame) -> DataFrame:
    """Every distinct raw label of the captures with its matching key and long tokens."""
    labels = (captures.select(F.explode(F.concat(F.transform("contact_channels", lambda e: e["label"]),
                                                 F.transform("sales_channels", lambda e: e["label"])))
                              .alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    return labels.select("label", match_key("label").alias("key"),
                         long_tokens(match_key("label")).alias("tokens"))


def goal_met_at_ingest() -> Column:
    """Two-valued goal flag frozen into a new snapshot from the goals at collection.

    False when a positive goal is above its metric; no goal (NULL or 0) counts as met.
    """
    sales_miss = (F.col("sales_goal") > 0) & (F.col("sales") < F.col("sales_goal"))
    revenue_miss = (F.col("revenue_goal") > 0) & (F.col("revenue") < F.col("revenue_goal"))
    return ~(F.coalesce(sales_miss, F.lit(False)) | F.coalesce(revenue_miss, F.lit(False)))
