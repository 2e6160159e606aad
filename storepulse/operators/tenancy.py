"""Row-level tenant scoping: which stores' rows a manager may see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def viewer_id(managers: DataFrame, viewer: int | None) -> Column:
    """The viewer's id; without one, the lowest-id admin."""
    if viewer is not None:
        return F.lit(viewer).cast("bigint")
    return managers.where(F.col("is_admin")).select(F.min("manager_id")).scalar()


def visible_snapshots(snapshots: DataFrame, stores: DataFrame, managers: DataFrame,
                      viewer: int | None, manager_id: int | None = None) -> DataFrame:
    """Snapshots the viewer may see.

    A non-admin sees their own stores' rows whatever manager they ask for. An admin
    sees every row, or one manager's stores' rows when ``manager_id`` is given and
    not 0. Stores without a manager are seen only by an admin asking for all.
    """
    vid = viewer_id(managers, viewer)
    is_admin = F.coalesce(managers.where(F.col("manager_id") == vid).select(F.max("is_admin")).scalar(),
                          F.lit(False))
    owners = stores.select("store_id", F.col("manager_id").alias("_owner"))
    rows = snapshots.join(owners, "store_id", "left")
    if manager_id:
        admin_sees = F.col("_owner") == F.lit(manager_id)
    else:
        admin_sees = F.lit(True)
    keep = F.when(is_admin, admin_sees).otherwise(F.coalesce(F.col("_owner") == vid, F.lit(False)))
    return rows.where(keep).drop("_owner")
