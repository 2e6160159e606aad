"""What weekly scores can't show by themselves: alarms from failed page reads, scores that late snapshots made wrong,
declines too slow for them, and what lies behind a change in sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT
from storepulse.operators.ingest import SNAPSHOT_METRICS
from storepulse.functions.channels import channel_family
from storepulse.functions.sequence import greatest_before, previous_row
from storepulse.operators.scoring import (METRIC_NAMES, apply_goal_override, latest_with_previous, score_against_previous,
                                          score_history)

GREEN = DEFAULT.score.green


def false_alarms(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose level comes from a failed read: from their own, or from the one they are compared with.

    A failed read is stored with zeros in all figures. The clean score compares each other snapshot with the newest one
    before it that was read.
    """
    was_read = F.lit(False)
    for metric in SNAPSHOT_METRICS:
        was_read = was_read | (F.coalesce(F.col(metric), F.lit(0)) != 0)
    scored = score_history(snapshots).select("snapshot_id", "store_id", "collected_at", "score", "level", was_read.alias("was_read"))
    clean = score_history(snapshots.where(was_read)).select(
        "snapshot_id", F.col("score").alias("clean_score"), F.col("level").alias("clean_level"))
    verdict = (F.when(~F.col("was_read") & (F.col("level") != GREEN), "false alarm")
               .when(F.col("was_read") & (F.col("clean_level") != F.col("level")), "missed alarm"))
    return scored.join(clean, "snapshot_id", "left").withColumn("verdict", verdict).where("verdict IS NOT NULL").select(
        "snapshot_id", "store_id", "collected_at", "verdict", "score", "level", "clean_score", "clean_level")


def stale_scores(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose score, fixed when they were inserted, isn't the one that the whole history gives.

    At insertion a snapshot is compared with the newest one of its store that was there, in the order of snapshot ids. One
    loaded late is thereby compared with a later one, and the snapshot after it misses it.
    """
    newest = F.struct("collected_at", "snapshot_id", *METRIC_NAMES)
    paired = greatest_before(previous_row(snapshots, ["store_id"], ["collected_at", "snapshot_id"], ["snapshot_id", *METRIC_NAMES]),
                             ["store_id"], "snapshot_id", newest, out="there")
    frozen = apply_goal_override(score_against_previous(paired, "there")).withColumnsRenamed(
        {"score": "frozen_score", "level": "frozen_level"})
    right = apply_goal_override(score_against_previous(frozen, "prev"))
    return right.where("frozen_score <> score OR frozen_level <> level").select(
        "snapshot_id", "store_id", F.col("there.snapshot_id").alias("compared_with"), F.col("prev.snapshot_id").alias("previous_id"),
        "frozen_score", "frozen_level", "score", "level")


def sales_change_causes(snapshots: DataFrame, channels: DataFrame, as_of: Column) -> DataFrame:
    """Per store and channel family, how much of the newest change in sales came from traffic and how much from conversion.

    Traffic: what the change in contacts gives at the sales per contact of before, or the whole change without contacts before.
    Conversion: the rest. Both are exact decimals and add up to the change. Stores with a single snapshot have no change.
    """
    pair = latest_with_previous(snapshots, as_of, ("snapshot_id",)).where("prev IS NOT NULL")
    moments = pair.select("store_id", F.inline(F.array(
        F.struct(F.col("prev.snapshot_id").alias("snapshot_id"), F.lit(False).alias("is_now")),
        F.struct(F.col("snapshot_id"), F.lit(True).alias("is_now")))))
    total = lambda metric, when: F.coalesce(F.sum(F.when(when, F.col(metric))), F.lit(0))
    is_now = F.col("is_now")
    sums = channels.join(moments, "snapshot_id").groupBy("store_id", channel_family(F.col("channel")).alias("family")).agg(
        *[total(metric, when).alias(f"{metric}_{name}") for metric in ("contacts", "sales")
          for name, when in (("before", ~is_now), ("now", is_now))])
    # Hundredths, rounded half-up away from zero by whole-number division.
    share = """CAST(contacts_now - contacts_before AS decimal(19,0)) * CAST(sales_before AS decimal(18,0))"""
    hundredths = f"sign({share}) * ((abs({share}) * 200 + contacts_before) div (2 * contacts_before))"
    traffic = F.expr(f"""CAST(CASE WHEN contacts_before = 0 THEN sales_now - sales_before
                         ELSE CAST({hundredths} AS decimal(20,0)) * 0.01BD END AS decimal(22,2))""")
    return sums.withColumn("traffic_effect", traffic).withColumn(
        "conversion_effect", (F.col("sales_now") - F.col("sales_before") - F.col("traffic_effect")).cast("decimal(22,2)"))


def slow_decline(snapshots: DataFrame, as_of: Column, days: int = DEFAULT.trend_days) -> DataFrame:
    """Stores whose mean sales or revenue of the last ``days`` is more than a tenth below that of the ``days`` before.

    Sums are compared crosswise as decimals, so a fall of exactly a tenth is none.
    """
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    time = F.col("collected_at")
    is_now = time >= as_of - span
    recent = snapshots.where((time >= as_of - span - span) & (time <= as_of))
    money = lambda metric, when: F.sum(F.when(when, F.coalesce(F.col(metric), F.lit(0)).cast("decimal(18,2)")))
    sums = recent.groupBy("store_id").agg(
        F.count_if(is_now).alias("n_now"), F.count_if(~is_now).alias("n_before"),
        *[money(metric, when).alias(f"{metric}_{name}") for metric in ("sales", "revenue")
          for name, when in (("before", ~is_now), ("now", is_now))])
    fell = lambda metric: (F.col(f"{metric}_before") > 0) & (
        F.col(f"{metric}_now") * F.col("n_before") * 10 < F.col(f"{metric}_before") * F.col("n_now") * 9)
    mean = lambda metric, name: (F.col(f"{metric}_{name}").cast("double") / F.col(f"n_{name}")).alias(f"{metric}_{name}")
    return sums.where((F.col("n_now") > 0) & (F.col("n_before") > 0) & (fell("sales") | fell("revenue"))).select(
        "store_id", *[mean(metric, name) for metric in ("sales", "revenue") for name in ("before", "now")])
