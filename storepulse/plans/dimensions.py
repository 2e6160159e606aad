"""Dimension jobs: registry import, store patches, constraint checks and secret protection."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import dimensions as ops
from storepulse.plans.context import Tables, as_of_col
from storepulse.session import new_work_dir
from storepulse.sources.tables import SCHEMAS, table_path

SECRET_KEY_CONF = "storepulse.secretKey"


def _registry_in_file_order(spark: SparkSession, location: str) -> DataFrame:
    """Registry entries with their file order (file name, then row position in the file)."""
    raw = spark.read.schema(SCHEMAS["registry_entries"]).parquet(table_path(location, "registry_entries"))
    return raw.withColumn("_order", F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


def read_registry(spark: SparkSession, location: str) -> DataFrame:
    """Active entries of the registry file (a missing flag means active), values as read."""
    entries = Tables(spark, location).registry_entries
    return ops.active_registry(entries).select("id", "nome", "url", "url_base", "email")


def registry_merge(spark: SparkSession, location: str, out: str | None = None,
                   as_of: str | None = None) -> DataFrame:
    """Merge the registry file into the store dimension and count each action.

    The merged dimension is written to ``out`` (a new folder under the checkpoint
    root when not given).
    """
    t = Tables(spark, location)
    actions = ops.registry_actions(_registry_in_file_order(spark, location), t.stores).checkpoint(eager=True)
    merged = ops.merged_stores(actions, t.stores, as_of_col(spark, as_of))
    merged.write.mode("errorifexists").parquet(out or new_work_dir(spark, "stores"))
    return ops.registry_counts(actions)


def apply_store_patches(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply ordered partial store updates; write the new dimension and the rejected patches."""
    t = Tables(spark, location)
    stores, rejected = ops.patch_stores(t.stores, t.store_patches)
    out = out or new_work_dir(spark, "store-patches")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    stores.write.mode("errorifexists").parquet(f"{out}/stores")
    return spark.read.schema(SCHEMAS["stores"]).parquet(f"{out}/stores")


def constraint_check(spark: SparkSession, location: str) -> DataFrame:
    """Every violation of the stored tables' declared constraints, one row each.

    Snapshots may carry the ``level`` frozen with their score; in files without that column it reads as NULL and passes.
    """
    t = Tables(spark, location)
    snapshots = spark.read.schema(t.snapshots.schema.add("level", "string")).parquet(table_path(location, "snapshots"))
    return ops.check_constraints({"managers": t.managers, "stores": t.stores, "snapshots": snapshots,
                                  "snapshot_channels": t.snapshot_channels})


def secret_key(spark: SparkSession, key: str | None = None) -> str:
    """The column key: the argument, else the session setting; without either a random one, kept in that setting."""
    key = key or spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(SECRET_KEY_CONF, key)
    return key


def encrypt_store_secrets(spark: SparkSession, location: str, key: str | None = None) -> DataFrame:
    """Store secrets encrypted at rest (AES-GCM, base64); NULL or empty secrets stay NULL."""
    stores = Tables(spark, location).stores
    return ops.protect_column(stores, "secret", secret_key(spark, key), "secret_enc").select("store_id", "secret_enc")
