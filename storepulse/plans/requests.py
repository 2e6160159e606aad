"""Requests to add or deactivate managers and stores, answered row by row.

Each job writes the new dimension under ``out`` (a new folder under the checkpoint
root when not given) and returns what became of the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.sequence import dense_ids
from storepulse.operators.dimensions import protect_column
from storepulse.plans.context import Tables, as_of_col
from storepulse.plans.dimensions import secret_key
from storepulse.session import new_work_dir
from storepulse.sources.tables import table_path


def _answered(requests: DataFrame, reason: Column, dim: DataFrame, key: str, order: str, path: str) -> DataFrame:
    """The requests with ``reason`` and, where that is NULL, a new id above those of ``dim``; written to ``path``."""
    judged = requests.drop(key).withColumn("reason", reason)
    base = F.coalesce(dim.select(F.max(key)).scalar(), F.lit(0).cast("bigint"))
    accepted = dense_ids(judged.where(F.col("reason").isNull()), [order], base, key)
    accepted.unionByName(judged.where(F.col("reason").isNotNull()), allowMissingColumns=True).write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def insert_managers(spark: SparkSession, location: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    """Add the requested managers: active, never admins, and only with an email that no manager has.

    Of several requests for one email the earliest valid one is accepted.
    """
    out = out or new_work_dir(spark, "new-managers")
    managers = Tables(spark, location).managers
    asked = spark.read.parquet(table_path(location, "manager_changes")).where("action = 'add'").select(
        "change_id", "manager_name", "email")
    valid = asked.where("manager_name IS NOT NULL").join(managers.select("email"), "email", "left_anti")
    first = valid.groupBy("email").agg(F.min("change_id").alias("_first"))
    reason = (F.when(F.col("manager_name").isNull() | F.col("email").isNull(), "missing value")
              .when(F.coalesce(F.col("change_id") != F.col("_first"), F.lit(True)), "email exists"))
    rows = _answered(asked.join(first, "email", "left"), reason, managers, "manager_id", "change_id", f"{out}/requests")
    accepted = F.col("reason").isNull()
    rows = rows.withColumns({"is_admin": F.when(accepted, False), "active": F.when(accepted, True)})
    managers.unionByName(rows.where(accepted).withColumn("created_at", as_of_col(spark, as_of)).select(*managers.columns)) \
        .write.parquet(f"{out}/managers")
    return rows.select("change_id", "manager_id", "manager_name", "email", "is_admin", "active", "reason")


def insert_stores(spark: SparkSession, location: str, out: str | None = None, as_of: str | None = None,
                  key: str | None = None) -> DataFrame:
    """Add the requested stores: active, without goals, their secrets encrypted; an owner must exist."""
    out = out or new_work_dir(spark, "new-stores")
    t = Tables(spark, location)
    asked = protect_column(spark.read.parquet(table_path(location, "new_stores")), "secret", secret_key(spark, key), "secret")
    owners = t.managers.select(F.col("manager_id").alias("owner_id"))
    asked = asked.withColumnRenamed("manager_id", "asked_owner").join(owners, F.col("asked_owner") == F.col("owner_id"), "left")
    reason = F.when(F.col("asked_owner").isNotNull() & F.col("owner_id").isNull(), "unknown manager")
    rows = _answered(asked, reason, t.stores, "store_id", "request_id", f"{out}/requests").drop("owner_id")
    rows = rows.withColumnRenamed("asked_owner", "manager_id").withColumn("active", F.when(F.col("reason").isNull(), True))
    added = rows.where(F.col("reason").isNull()).withColumn("created_at", as_of_col(spark, as_of))
    t.stores.unionByName(added.drop("request_id", "reason"), allowMissingColumns=True).select(*t.stores.columns) \
        .write.parquet(f"{out}/stores")
    return rows.select("request_id", "store_id", "store_name", "base_url", "email", "manager_id", "active", "reason")


def deactivate_entities(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Deactivate the named managers and stores; rows and owners stay, and nobody deactivates themselves."""
    out = out or new_work_dir(spark, "deactivated")
    t = Tables(spark, location)
    managers = spark.read.parquet(table_path(location, "manager_changes")).where("action = 'deactivate'").select(
        F.col("manager_id").alias("id"), F.coalesce(F.col("manager_id") == F.col("acting_manager_id"), F.lit(False)).alias("own"))
    stores = t.store_patches.where("NOT active").select(F.col("store_id").alias("id"), F.lit(False).alias("own"))
    results = []
    for entity, dim, asked, owner in (("manager", t.managers, managers, F.lit(None).cast("bigint")),
                                      ("store", t.stores, stores, F.col("manager_id"))):
        key = f"{entity}_id"
        judged = asked.join(dim.select(F.col(key).alias("_known")), F.col("id") == F.col("_known"), "left").withColumn(
            "reason", F.when(F.col("own"), "own id").when(F.col("_known").isNull(), "unknown id"))
        judged.where(F.col("reason").isNotNull()).select(F.lit(entity).alias("entity"), "id", "reason") \
            .write.mode("append").parquet(f"{out}/rejected")
        off = judged.where(F.col("reason").isNull()).select(F.col("id").alias("_off")).distinct()
        active = F.when(F.col("_off").isNotNull(), False).otherwise(F.col("active"))
        new = dim.join(off, F.col(key) == F.col("_off"), "left").withColumn("active", active).select(*dim.columns)
        new.write.parquet(f"{out}/{entity}s")
        results.append(spark.read.schema(dim.schema).parquet(f"{out}/{entity}s").select(
            F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "active", owner.alias("owner_id")))
    return results[0].union(results[1])
