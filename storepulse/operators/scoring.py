"""Criticality scoring: percent changes against the previous snapshot, points, level, alerts.

The score of a snapshot depends only on its own metrics and the previous
snapshot's raw metrics, never on the previous score, so a whole history is
scored with one "previous row" pass and plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, ScoreRules
from storepulse.functions.sequence import previous_row

# The five scored metrics and the change column each one feeds.
SCORED_METRICS: tuple[tuple[str, str], ...] = (
    ("google_contacts", "google_change"),
    ("meta_contacts", "meta_change"),
    ("group_contacts", "group_change"),
    ("sales", "sales_change"),
    ("revenue", "revenue_change"),
)
METRIC_NAMES = tuple(m for m, _ in SCORED_METRICS)
CHANGE_NAMES = tuple(c for _, c in SCORED_METRICS)


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` in doubles; 0 when previous is 0 or NULL.

    Both sides are cast to double before subtracting, so a drop from 1000.20 to
    900.18 is -10.000000000000009 and counts as a mild drop.
    """
    cur = F.coalesce(current.cast("double"), F.lit(0.0))
    prev = F.coalesce(previous.cast("double"), F.lit(0.0))
    return F.when(prev == 0.0, F.lit(0.0)).otherwise(F.try_divide(cur - prev, prev) * F.lit(100.0))


def _raw(change: str) -> str:
    return f"_{change}_raw"


def score_against_previous(df: DataFrame, prev: str = "prev", rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """Add the five changes (rounded half-up to 2 places), score, level and alerts.

    ``prev`` is a struct column with the previous snapshot's five metrics, NULL
    when there is none. Points and alerts use the unrounded changes with strict
    bounds; the alert shows the absolute change to one place. The unrounded
    changes are computed in one projection and everything derived from them in
    the next, so the plan is analysed twice rather than once per column.
    """
    staged = df.select("*", *[percent_change(F.col(metric), F.col(f"{prev}.{metric}")).alias(_raw(change))
                              for metric, change in SCORED_METRICS])
    by_change = {r.change: r for r in rules.drops}
    points = []
    alerts = []
    for _, change in SCORED_METRICS:
        rule = by_change[change]
        c = F.col(_raw(change))
        points.append(F.when(c < rule.severe, F.lit(rule.severe_points))
                      .when(c < rule.mild, F.lit(rule.mild_points))
                      .otherwise(F.lit(0)))
        shown = F.call_function("format_number", F.abs(c), F.lit("0.0"))
        alerts.append(F.when(c < rule.severe, F.concat(F.lit(rule.alert + " "), shown, F.lit("%"))))
    score = sum(points[1:], points[0]).cast("double")
    kept = [F.col(c) for c in df.columns if c not in (*CHANGE_NAMES, "score", "level", "alerts")]
    return staged.select(
        *kept,
        *[F.round(F.col(_raw(c)), 2).alias(c) for c in CHANGE_NAMES],
        score.alias("score"),
        alert_level(score, rules).alias("level"),
        F.array_compact(F.array(*alerts)).alias("alerts"))


def alert_level(score: Column, rules: ScoreRules = DEFAULT.score) -> Column:
    """Red from 50, yellow from 20, else green."""
    return (F.when(score >= rules.red_from, F.lit(rules.red))
            .when(score >= rules.yellow_from, F.lit(rules.yellow))
            .otherwise(F.lit(rules.green)))


def apply_goal_override(df: DataFrame, goal_col: str = "goal_met", rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """A missed goal (false, not NULL) forces red, a score of at least 50 and one more alert."""
    missed = F.coalesce(~F.col(goal_col), F.lit(False))
    return (df
            .withColumn("level", F.when(missed, F.lit(rules.red)).otherwise(F.col("level")))
            .withColumn("score", F.when(missed, F.greatest(F.col("score"), F.lit(rules.goal_floor)))
                        .otherwise(F.col("score")))
            .withColumn("alerts", F.when(missed, F.array_append(F.col("alerts"), F.lit(rules.goal_alert)))
                        .otherwise(F.col("alerts"))))


def attach_previous_snapshot(snapshots: DataFrame, out: str = "prev") -> DataFrame:
    """Each snapshot with the five metrics of the same store's snapshot just before it.

    Order is collected_at then snapshot_id, so two runs with the same timestamp
    are still ordered.
    """
    return previous_row(snapshots, ["store_id"], ["collected_at", "snapshot_id"], list(METRIC_NAMES), out=out)


def score_history(snapshots: DataFrame, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """Score every snapshot against the previous one of its store, goal override included."""
    scored = score_against_previous(attach_previous_snapshot(snapshots), "prev", rules)
    return apply_goal_override(scored, "goal_met", rules).drop("prev")


def latest_with_previous(snapshots: DataFrame, as_of: Column, values: tuple[str, ...] = METRIC_NAMES) -> DataFrame:
    """The newest snapshot of each store up to ``as_of``, with ``values`` of its previous snapshot in ``prev``.

    Each store's rows are cut to the two newest before the shuffle, and the second
    of them is the first one's previous: one scan and one small shuffle.
    """
    newest = Window.partitionBy("store_id").orderBy(F.desc("collected_at"), F.desc("snapshot_id"))
    two = (snapshots.where(F.col("collected_at") <= as_of)
           .withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= 2))
    return (two.withColumn("prev", F.lead(F.struct(*values)).over(newest))
            .where(F.col("_place") == 1).drop("_place"))


def score_between(snapshots: DataFrame, start: Column, end: Column, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """Snapshots with ``start <= collected_at <= end``, scored as in the full history.

    The previous snapshot of a row in the window is either in the window or the
    store's newest row before it, so only those rows are ordered.
    """
    from storepulse.operators.latest import latest_snapshot

    inside = snapshots.where((F.col("collected_at") >= start) & (F.col("collected_at") <= end))
    before = latest_snapshot(snapshots.where(F.col("collected_at") < start), start).select(*snapshots.columns)
    rows = inside.withColumn("_inside", F.lit(True)).unionByName(before.withColumn("_inside", F.lit(False)))
    return score_history(rows, rules).where(F.col("_inside")).drop("_inside")


def score_selected(snapshots: DataFrame, keep: Column, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """The snapshots matching ``keep``, scored as in the full history.

    Only rows from the earliest to the latest kept one are ordered, and before them the one
    newest row of each store; the rest of the history is only filtered and aggregated.
    """
    from storepulse.operators.latest import latest_snapshot

    marked = snapshots.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    start, end = (marked.where(F.col("_keep")).select(bound("collected_at")).scalar() for bound in (F.min, F.max))
    before = latest_snapshot(snapshots.where(F.col("collected_at") < start), start).withColumn("_keep", F.lit(False))
    rows = marked.where((F.col("collected_at") >= start) & (F.col("collected_at") <= end)).unionByName(before)
    return score_history(rows, rules).where(F.col("_keep")).drop("_keep")


def score_latest(snapshots: DataFrame, as_of: Column, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """The newest snapshot per store as of ``as_of``, scored as in the full history."""
    scored = score_against_previous(latest_with_previous(snapshots, as_of), "prev", rules)
    return apply_goal_override(scored, "goal_met", rules).drop("prev")
