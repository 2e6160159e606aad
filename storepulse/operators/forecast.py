"""What each store will probably sell in its next week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 8


def expected_week(snapshots: DataFrame, as_of: Column, half_life_weeks: float = HALF_LIFE_WEEKS) -> DataFrame:
    """``store_id, sales_forecast, revenue_forecast`` from the snapshots collected before ``as_of``.

    Weekly figures swing around a slowly moving level, so the mean of many weeks tells more than the newest one. A
    snapshot's weight halves every ``half_life_weeks``. The weights depend on ``as_of`` alone, which makes this one
    aggregate that combines before the shuffle.
    """
    weeks = (F.unix_micros(as_of) - F.unix_micros("collected_at")) / (7 * 86_400e6)
    weight = F.pow(F.lit(2.0), -weeks / half_life_weeks)

    def level(metric: str) -> Column:
        value = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.coalesce(F.try_divide(F.sum(value * weight), F.sum(weight)), F.avg(value)))

    return snapshots.where(F.col("collected_at") < as_of).groupBy("store_id").agg(
        level("sales").alias("sales_forecast"), level("revenue").alias("revenue_forecast"))


def goal_outlook(forecast: DataFrame, stores: DataFrame) -> DataFrame:
    """Active stores' forecasts with ``below_goal``: NULL without a goal (0 is none), else whether one is out of reach."""
    sales_goal, revenue_goal = (F.when(F.col(goal) > 0, F.col(goal).cast("double")) for goal in ("sales_goal", "revenue_goal"))
    missed = F.coalesce(sales_goal > F.col("sales_forecast"), F.lit(False)) | F.coalesce(
        revenue_goal > F.col("revenue_forecast"), F.lit(False))
    below = F.when(sales_goal.isNotNull() | revenue_goal.isNotNull(), missed)
    return forecast.join(stores.where("active").select("store_id", "sales_goal", "revenue_goal"), "store_id").select(
        "store_id", "sales_forecast", "revenue_forecast", below.alias("below_goal"))
