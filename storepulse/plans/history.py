"""Jobs over the stored snapshot history: scoring, newest rows, ranking, trends, calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT
from storepulse.functions.calendar import (day_month, month_label, parse_month, period_text, ts_lit,
                                           week_start)
from storepulse.functions.channels import channel_family
from storepulse.operators import audit
from storepulse.operators import latest as latest_ops
from storepulse.operators import scoring
from storepulse.operators.dashboard import status_label
from storepulse.operators.forecast import expected_week, goal_outlook
from storepulse.plans.context import Tables, as_of_col
from storepulse.session import as_of_value
from storepulse.sources.tables import fill_evolved


def scored_history(spark: SparkSession, location: str) -> DataFrame:
    """Every stored snapshot with its changes, score, level and alerts."""
    t = Tables(spark, location)
    scored = scoring.score_history(t.snapshots)
    return scored.select("snapshot_id", "store_id", *scoring.CHANGE_NAMES, "score", "level", "alerts")


def newest_snapshots(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """The newest snapshot of each store as of the reporting instant."""
    t = Tables(spark, location)
    latest = latest_ops.latest_snapshot(t.snapshots, as_of_col(spark, as_of))
    return latest.select("store_id", "snapshot_id", "collected_at", "period_start", "period_end",
                         "contacts", "sales", "revenue")


def ranked_latest(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Active stores with their newest scored snapshot and criticality rank (all columns kept)."""
    t = Tables(spark, location)
    scored = scoring.score_latest(t.snapshots, as_of_col(spark, as_of))
    return latest_ops.criticality_ranking(scored, t.stores)


def criticality_ranking(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Active stores ranked by the score of their newest snapshot, worst first, ties shared."""
    ranked = ranked_latest(spark, location, as_of)
    return ranked.select("store_id", "store_name", "snapshot_id", "score", "level", "rank")


def store_status(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Status label of every store from the level of its newest snapshot."""
    t = Tables(spark, location)
    scored = scoring.score_latest(t.snapshots, as_of_col(spark, as_of))
    return scored.select("store_id", "level", status_label(F.col("level")).alias("status"))


def store_trend(spark: SparkSession, location: str, as_of: str | None = None,
                store_id: int | None = None, days: int = DEFAULT.trend_days) -> DataFrame:
    """Each active store's snapshots of the trailing ``days``, numbered newest first."""
    t = Tables(spark, location)
    end = as_of_col(spark, as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    snaps = t.snapshots
    if store_id is not None:
        snaps = snaps.where(F.col("store_id") == F.lit(store_id))
    scored = scoring.score_between(snaps, start, end)
    trend = latest_ops.store_trend(scored, t.stores, end, start, store_id)
    return trend.select("store_id", "week_no", "snapshot_id", "period_start", "period_end", "google_contacts",
                        "meta_contacts", "group_contacts", "sales", "revenue", "score", "level")


def calendar_labels(spark: SparkSession, location: str) -> DataFrame:
    """Week, month and display labels of every snapshot's dates."""
    s = Tables(spark, location).snapshots
    return s.select("snapshot_id", week_start("collected_at").alias("week_start"),
                    month_label("collected_at").alias("month"),
                    day_month("period_start").alias("start_label"), day_month("period_end").alias("end_label"),
                    period_text("period_start", "period_end").alias("period_text"))


def store_channel_history(spark: SparkSession, location: str) -> DataFrame:
    """Per store, week and channel family: contacts, sales, revenue and contributing snapshots.

    Channel rows are shuffled once to meet their snapshot, and partial sums once to their store and week. The
    first row of each family of a snapshot is marked in the order that the join needs anyway, so contributing
    snapshots are counted without a distinct aggregate and its memory. A snapshot has one row per channel, so
    none gets large. Revenue is added up in whole cents: exact, and smaller to shuffle than the wide
    decimal that sums of money have.
    """
    t = Tables(spark, location)
    zero = F.lit(0).cast("bigint")
    by_family = Window.partitionBy("snapshot_id").orderBy("family")
    channels = (t.snapshot_channels
                .select("snapshot_id", channel_family(F.col("channel")).alias("family"), "contacts",
                        F.coalesce(F.col("sales"), zero).alias("sales"),
                        F.coalesce((F.col("revenue") * 100).cast("bigint"), zero).alias("cents"))
                .withColumn("first_of_family", F.row_number().over(by_family) == F.rank().over(by_family)))
    snaps = t.snapshots.select("snapshot_id", "store_id", week_start("collected_at").alias("week_start"))
    return (channels.join(snaps, "snapshot_id")
            .groupBy("store_id", "week_start", "family")
            .agg(F.sum("contacts").alias("contacts"), F.sum("sales").alias("sales"),
                 (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("revenue"),
                 F.count_if("first_of_family").alias("snapshots")))


def store_goal_history(spark: SparkSession, location: str) -> DataFrame:
    """Per store and calendar month: snapshots, those that met the goal, and their share in percent."""
    s = Tables(spark, location).snapshots
    counted = s.groupBy("store_id", month_label("collected_at").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(F.coalesce("goal_met", F.lit(False))).alias("goals_met"))
    share = F.round(F.col("goals_met").cast("decimal(20,0)") * 100 / F.col("snapshots"), 1)
    return counted.withColumn("hit_rate", share.cast("double"))


def collection_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Per active store, every stretch of collection weeks without a snapshot since its first one.

    A collection week begins on Sunday at 22:00 UTC, when the weekly run starts; the
    newest snapshot of all tells the last week.
    """
    t = Tables(spark, location)
    first_run, week = 3 * 86_400 + 22 * 3_600, 7 * 86_400  # 1970-01-04 22:00 UTC was such a Sunday
    number = F.floor((F.unix_seconds("collected_at") - first_run) / week)
    last = t.snapshots.select(F.max(number)).scalar()
    weeks = t.snapshots.select("store_id", number.alias("week")).distinct()
    following = F.lead("week").over(Window.partitionBy("store_id").orderBy("week"))  # a store has few weeks
    gaps = (weeks.join(t.stores.where("active").select("store_id"), "store_id", "left_semi")
            .withColumn("next", following).withColumn("end", F.coalesce("next", last + 1)).where("end > week + 1"))
    sunday = lambda n: F.date_add(F.lit("1970-01-04").cast("date"), (n * 7).cast("int"))
    return gaps.select("store_id", sunday(F.col("week") + 1).alias("first_missed"), sunday(F.col("end") - 1).alias("last_missed"),
                       (F.col("end") - F.col("week") - 1).alias("weeks_missed"), F.col("next").isNull().alias("still_open"))


def goal_forecast(spark: SparkSession, location: str, as_of: str = "2026-12-27 00:00:00") -> DataFrame:
    """Sales and revenue each active store will probably have in its next week, and whether that misses a goal."""
    t = Tables(spark, location)
    return goal_outlook(expected_week(t.snapshots, ts_lit(as_of)), t.stores)


def false_alarms(spark: SparkSession, location: str) -> DataFrame:
    """Alerts that failed page reads caused or hid, each with the score it would have without them."""
    return audit.false_alarms(Tables(spark, location).snapshots)


def stale_scores(spark: SparkSession, location: str) -> DataFrame:
    """Scores fixed at insertion that snapshots loaded late made wrong, each with its right score."""
    return audit.stale_scores(Tables(spark, location).snapshots)


def sales_change_causes(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Per active store and channel family: the newest change in sales, split into traffic and conversion."""
    t = Tables(spark, location)
    snapshots = t.snapshots.join(t.stores.where("active").select("store_id"), "store_id", "left_semi")
    return audit.sales_change_causes(snapshots, t.snapshot_channels, as_of_col(spark, as_of))


def slow_decline(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Active stores in lasting decline over 16 weeks, with the level that their newest snapshot shows."""
    t, end = Tables(spark, location), as_of_col(spark, as_of)
    levels = scoring.score_latest(t.snapshots, end).select("store_id", "level")
    active = t.stores.where("active").select("store_id")
    return audit.slow_decline(t.snapshots, end).join(active, "store_id", "left_semi").join(levels, "store_id")


def channel_conversion_trend(spark: SparkSession, location: str) -> DataFrame:
    """Per channel family and week: contacts, sales, and sales in percent of contacts over all stores."""
    t = Tables(spark, location)
    per_snapshot = t.snapshot_channels.groupBy("snapshot_id", channel_family(F.col("channel")).alias("family")).agg(
        F.sum("contacts").alias("contacts"), F.sum(F.coalesce("sales", F.lit(0))).alias("sales"))
    weeks = t.snapshots.select("snapshot_id", week_start("collected_at").alias("week_start"))
    return (per_snapshot.join(weeks, "snapshot_id").groupBy("family", "week_start")
            .agg(F.sum("contacts").alias("contacts"), F.sum("sales").alias("sales"))
            .withColumn("conversion", F.try_divide(F.col("sales").cast("double") * 100, F.col("contacts").cast("double"))))


def evolved_history(spark: SparkSession, location: str) -> DataFrame:
    """Channel rows joined to their snapshots, with the defaults later schema versions give older rows."""
    t = Tables(spark, location)
    snaps = fill_evolved(t.snapshots, "snapshots").select("snapshot_id", "store_id", "collected_at",
                                                          "group_contacts", "goal_met")
    chans = fill_evolved(t.snapshot_channels, "snapshot_channels")
    return chans.join(snaps, "snapshot_id").select("snapshot_id", "store_id", "collected_at", "group_contacts",
                                                   "goal_met", "channel", "contacts", "sales", "revenue")


def period_snapshots(spark: SparkSession, location: str, period_start: str | None = None) -> DataFrame:
    """Snapshots of one business period (the newest stored one by default); empty when none."""
    s = Tables(spark, location).snapshots
    if period_start is None:
        target = s.select(F.max("period_start")).scalar()
    else:
        target = F.lit(period_start).cast("date")
    return s.where(F.col("period_start") == target).select("snapshot_id", "store_id", "period_end")


def month_snapshots(spark: SparkSession, location: str, month: str | None = None,
                    as_of: str | None = None) -> DataFrame:
    """Snapshots collected within one calendar month (UTC), by default the reporting month."""
    month = month if month is not None else as_of_value(spark, as_of)[:7]
    first, nxt = parse_month(month)
    s = Tables(spark, location).snapshots
    return (s.where((F.col("collected_at") >= ts_lit(first)) & (F.col("collected_at") < ts_lit(nxt)))
            .select("snapshot_id", "store_id", "collected_at"))


def scope_to_viewer(spark: SparkSession, location: str, viewer: int | None = None,
                    manager_id: int | None = None) -> DataFrame:
    """Snapshots a viewer may see: a non-admin only their stores'; an admin all, or one manager's.

    Without a viewer, the lowest-id admin is the viewer.
    """
    from storepulse.operators.tenancy import visible_snapshots

    t = Tables(spark, location)
    return visible_snapshots(t.snapshots, t.stores, t.managers, viewer, manager_id).select("snapshot_id", "store_id")
