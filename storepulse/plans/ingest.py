"""Capture and ingest jobs over landed captures, stores and the stored history."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.config import DEFAULT
from storepulse.functions.calendar import period_text, ts_lit
from storepulse.functions.channels import channel_family
from storepulse.operators import captures as cap
from storepulse.operators import ingest as ing
from storepulse.operators import scoring
from storepulse.operators.latest import latest_snapshot, ranking_change
from storepulse.operators.managers import briefings
from storepulse.operators.reconcile import reconcile_channels as reconcile
from storepulse.plans.context import Tables
from storepulse.session import checkpoint_root, new_work_dir
from storepulse.sources.history import History


def split_failed_captures(spark: SparkSession, location: str, rejects: str | None = None) -> DataFrame:
    """Every capture with its failed flag; failed rows are also written to a rejects table."""
    t = Tables(spark, location)
    _, failed = cap.split_failed_captures(t.captures)
    rejects = rejects or new_work_dir(spark, "rejects")
    failed.select("store_name", "collected_at", "error").write.mode("errorifexists").parquet(rejects)
    return cap.failure_flags(t.captures)


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per landed run date: captures total, succeeded, failed and the failed stores' names."""
    return cap.run_summary(Tables(spark, location).captures)


def resolve_stores(spark: SparkSession, location: str) -> DataFrame:
    """Good captures with the id and current goals of the store they name."""
    t = Tables(spark, location)
    good, _ = cap.split_failed_captures(t.captures)
    return cap.resolve_stores(good, t.stores).select("store_name", "collected_at", "store_id", "sales_goal",
                                                     "revenue_goal")


def unknown_stores(spark: SparkSession, location: str) -> DataFrame:
    """Good captures whose store name matches no registered store."""
    t = Tables(spark, location)
    good, _ = cap.split_failed_captures(t.captures)
    return cap.unknown_stores(good, t.stores).select("store_name", "collected_at")


def collectable_stores(spark: SparkSession, location: str) -> DataFrame:
    """Stores the weekly run collects: active and with a stored secret (empty counts)."""
    s = Tables(spark, location).stores
    return s.where(F.col("active") & F.col("secret").isNotNull()).select("store_id", "store_name", "base_url")


def backfill_totals(spark: SparkSession, location: str) -> DataFrame:
    """Captures with zero sales or revenue totals replaced by their sales channels' sums."""
    c = cap.backfill_totals(Tables(spark, location).captures)
    return c.select("store_name", "collected_at", "contacts", "sales", "revenue")


def pivot_channel_families(spark: SparkSession, location: str) -> DataFrame:
    """Google, Meta and group contacts of each capture from its contact channels."""
    return cap.pivot_channel_families(Tables(spark, location).captures)


def classify_channels(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct stored raw channel label with its family and number of rows."""
    ch = Tables(spark, location).snapshot_channels
    counts = ch.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("channel", channel_family(F.col("channel")).alias("family"), "rows")


def channel_match_keys(spark: SparkSession, location: str) -> DataFrame:
    """Matching key and long tokens of every raw label in the landed captures."""
    return cap.channel_match_keys(Tables(spark, location).captures)


def reconcile_channels(spark: SparkSession, location: str, single_count: bool = False) -> DataFrame:
    """Channel rows a snapshot stores, for every valid capture."""
    good, _ = cap.split_failed_captures(Tables(spark, location).captures)
    return reconcile(good, single_count).select("store_name", "collected_at", "channel", "contacts", "sales",
                                                "revenue")


def goal_met_at_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The goal flag each resolved capture would freeze into its snapshot."""
    t = Tables(spark, location)
    good, _ = cap.split_failed_captures(t.captures)
    rows = cap.backfill_totals(cap.resolve_stores(good, t.stores))
    return rows.select("store_name", "collected_at", "store_id", cap.goal_met_at_ingest().alias("goal_met"))


def attach_previous(spark: SparkSession, location: str) -> DataFrame:
    """Each resolved capture with the metrics of the store's newest earlier row (stored or landed)."""
    t = Tables(spark, location)
    batch = ing.landed_batch(t.captures, t.stores)
    rows = ing.previous_of_batch(batch, t.snapshots)
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "store_id", "collected_at", F.col("prev").isNotNull().alias("has_previous"),
        F.coalesce(F.col("prev.google_contacts"), zero).alias("prev_google"),
        F.coalesce(F.col("prev.meta_contacts"), zero).alias("prev_meta"),
        F.coalesce(F.col("prev.group_contacts"), zero).alias("prev_group"),
        F.coalesce(F.col("prev.sales"), zero).alias("prev_sales"),
        F.coalesce(F.col("prev.revenue"), F.lit(0).cast("decimal(12,2)")).alias("prev_revenue"))


def assign_period(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """Each capture's business period checked against its run date (seven days back to it)."""
    c = Tables(spark, location).captures
    run = F.to_date("collected_at")
    start = F.date_sub(run, days)
    ok = F.coalesce((F.col("period_start") == start) & (F.col("period_end") == run), F.lit(False))
    return c.select("store_name", "collected_at", start.alias("expected_start"), run.alias("expected_end"),
                    ok.alias("ok"), period_text(start, run).alias("period_text"))


def run_ingest(spark: SparkSession, captures: DataFrame, stores: DataFrame, history: History,
               single_count: bool = False) -> DataFrame:
    """One ingest run: score new captures, set failures and unknown names aside, append.

    The new rows are checkpointed once, so the ids written with the channel rows
    and with the snapshots are the same. Returns the snapshots this run appended.
    """
    checkpoint_root(spark)
    # The run's new rows are found once against the history and kept: both the
    # scored snapshots and their channel rows are built from them.
    fresh = ing.new_rows(ing.resolved_batch(captures, stores), history.snapshots()).checkpoint(eager=True)
    result = ing.ingest(captures, stores, history.snapshots(), single_count=single_count, fresh=fresh)
    staged = result.snapshots.checkpoint(eager=True)
    ids = staged.select("store_name", "collected_at", "snapshot_id", "period_start")
    chan = reconcile(fresh.select("store_name", "collected_at", "contact_channels", "sales_channels"), single_count)
    channels = chan.join(ids, ["store_name", "collected_at"]).select(
        "snapshot_id", "channel", "contacts", "sales", "revenue", "period_start").checkpoint(eager=True)
    run_id = uuid.uuid4().hex[:12]
    history.write_side("rejects", run_id, result.rejects, ["store_name", "collected_at"])
    history.write_side("unknown", run_id, result.unknown, ["store_name", "collected_at"])
    history.write_side("runs", run_id, result.summary, result.summary.columns)
    history.append(staged, channels, run_id)
    new_ids = staged.select("snapshot_id")
    return history.appended_snapshots().join(new_ids, "snapshot_id", "left_semi")


def weekly_ingest(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Turn the landed captures into scored snapshots appended to the history.

    The base history is read at ``location``; new parts go to ``warehouse`` (a
    new folder under the checkpoint root when not given). Rerunning on the same
    landing and warehouse appends nothing.
    """
    t = Tables(spark, location)
    history = History(spark, location, warehouse or new_work_dir(spark, "warehouse"))
    appended = run_ingest(spark, t.captures, t.stores, history)
    return appended.select(*ing.INGEST_COLUMNS)


def monday_ranking(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Land the weekly run and return the criticality ranking it gives, with each store's score and rank before the run."""
    t = Tables(spark, location)
    history = History(spark, location, warehouse or new_work_dir(spark, "warehouse"))
    appended = run_ingest(spark, t.captures, t.stores, history)
    stored = history.snapshots().join(appended.select("snapshot_id"), "snapshot_id", "left_anti")
    forever = ts_lit("9999-12-31")
    return ranking_change(scoring.score_latest(stored, forever), latest_snapshot(appended, forever), t.stores)


def manager_briefings(spark: SparkSession, location: str, run_date: str = "2027-01-03", warehouse: str | None = None) -> DataFrame:
    """Land the weekly run and brief every manager on it: their stores in alert, and those that it didn't collect."""
    t = Tables(spark, location)
    landed = weekly_ingest(spark, location, warehouse).where(F.col("collected_at") >= ts_lit(run_date))
    return briefings(latest_snapshot(landed, ts_lit("9999-12-31")), t.stores, t.managers, digest_line())


def alert_digest(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """One printable digest line per newly ingested snapshot."""
    t = Tables(spark, location)
    rows = weekly_ingest(spark, location, warehouse)
    names = t.stores.select("store_id", "store_name")
    return rows.join(names, "store_id").select("store_id", "collected_at", digest_line().alias("line"))


def _pad(c: Column, n: int) -> Column:
    """Left-aligned in ``n`` characters; a longer text is kept whole."""
    return F.when(F.length(c) >= n, c).otherwise(F.rpad(c, n, " "))


def digest_line() -> Column:
    """``  [LEVEL   ] name padded to 40 Score:  50.0 | alerts`` (or ``OK`` without alerts)."""
    level = F.upper(F.col("level"))
    name = F.col("store_name")
    alerts = F.when(F.size("alerts") > 0, F.array_join("alerts", " | ")).otherwise(F.lit(DEFAULT.labels.no_alerts))
    return F.concat(F.lit("  ["), _pad(level, 8), F.lit("] "), _pad(name, 40), F.lit(" Score: "),
                    F.format_string("%5.1f", F.col("score")), F.lit(" | "), alerts)
