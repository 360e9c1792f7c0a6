"""Next week's ordered quantity per item and outlet from form history.

The forecast is an exponentially weighted average of the last ``weeks``
complete weeks up to the run date, with weeks without orders counting as
zero.  Because an absent week contributes zero, the average is a single
grouped sum of ``weight(age) x quantity`` over the weeks that did order,
divided by the fixed sum of all weights, so no calendar of empty weeks is
generated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .form_reports import both_feeds, grid_all, packed_all
from .intake import DEFAULT_RUN_DATE

HISTORY_WEEKS = 8
SMOOTHING = 0.5
KEYS = ["supplier_item_code", "bill_to", "business_outlet", "uom"]


def target_week(as_of) -> dt.date:
    """The Monday after the week holding ``as_of``."""
    day = dt.date.fromisoformat(str(as_of))
    return day - dt.timedelta(days=day.weekday()) + dt.timedelta(days=7)


def weekly_forecast(feeds: DataFrame, as_of, weeks: int = HISTORY_WEEKS, alpha: float = SMOOTHING) -> DataFrame:
    """Next week's quantity per item, outlet and unit: a smoothed average of recent weeks."""
    target = target_week(as_of)
    next_day = dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=1)
    end = next_day - dt.timedelta(days=next_day.weekday())  # an unfinished week would pull the average down
    start = end - dt.timedelta(days=7 * weeks)
    week = F.to_date(F.date_trunc("week", "day"))
    recent = feeds.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).withColumn("week_start", week)
    per_week = recent.groupBy(*KEYS, "week_start").agg(F.sum("quantity_required").cast("double").alias("__q"))
    age = (F.datediff(F.lit(end), F.col("week_start")) / 7 - 1).cast("int")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    norm = sum(alpha * (1 - alpha) ** k for k in range(weeks))
    return per_week.groupBy(*KEYS).agg(
        (F.sum(weight * F.col("__q")) / F.lit(norm)).alias("forecast_quantity"),
        F.count("*").alias("n_active_weeks"),
        F.coalesce(F.sum(F.when(age == 0, F.col("__q"))), F.lit(0.0)).alias("last_week_quantity"),
    ).withColumn("target_week", F.lit(target))


def weekly_item_demand_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Demand forecast for the week after ``as_of`` from both form feeds."""
    return weekly_forecast(both_feeds(packed_all(spark, data_dir), grid_all(spark, data_dir)), as_of)
