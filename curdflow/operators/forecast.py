"""How many units of each product the shop will sell in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks that a forecast looks back.
WEEKS = 4


def units_sold(purchases: DataFrame, cheeses: DataFrame) -> DataFrame:
    """Units of each product on each day that had a catalogue with it; 0 if none was sold."""
    products = cheeses.where("cheese_name is not null").select("ds", "cheese_id", "cheese_name").distinct()
    sold = purchases.groupBy("ds", "cheese_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    return products.join(sold, ["ds", "cheese_id"], "left").groupBy("cheese_name", "ds").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units"))


def forecast(units: DataFrame, from_day: dt.date) -> DataFrame:
    """Expected units of each product on the seven days from ``from_day``, from the days before it alone.

    A product sells its median of the last weeks, times what the weekday sells
    of the shop's median day.  Medians keep a promotion day from raising the
    week after it.  A product that was not on sale in those weeks gets 0.
    """
    past = units.where(F.col("ds") < F.lit(from_day))
    recent = past.where(F.col("ds") >= F.lit(from_day - dt.timedelta(weeks=WEEKS)))
    level = recent.groupBy("cheese_name").agg(F.median("units").alias("level"))
    shop = recent.groupBy("ds").agg(F.sum("units").alias("units"))
    weekday = shop.groupBy(F.weekday("ds").alias("weekday")).agg(F.median("units").alias("of_weekday"))
    usual = shop.agg(F.median("units").alias("usual"))
    days = F.explode(F.sequence(F.lit(from_day), F.lit(from_day + dt.timedelta(days=6)))).alias("day")
    rows = past.select("cheese_name").distinct().join(level, "cheese_name", "left").select("cheese_name", "level", days)
    # One row for the shop and seven for the weekdays.
    rows = rows.withColumn("weekday", F.weekday("day")).join(F.broadcast(weekday), "weekday", "left").join(F.broadcast(usual))
    share = F.coalesce(F.try_divide("of_weekday", "usual"), F.lit(1.0))
    return rows.select("cheese_name", "day", F.coalesce(F.col("level") * share, F.lit(0.0)).alias("units"))


def forecast_errors(units: DataFrame, from_days: list[dt.date]) -> DataFrame:
    """For each past week: the summed error of its forecast and that of repeating the week before."""
    rows = [forecast(units, day).withColumn("from_day", F.lit(day)) for day in from_days]
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    actual = units.select("cheese_name", F.col("ds").alias("day"), F.col("units").alias("sold"))
    before = units.select("cheese_name", F.date_add("ds", 7).alias("day"), F.col("units").alias("repeated"))
    catalogue = units.select(F.col("ds").alias("day")).distinct()
    every = every.join(catalogue, "day").join(actual, ["cheese_name", "day"], "left").join(before, ["cheese_name", "day"], "left")
    sold = F.coalesce("sold", F.lit(0.0))
    return every.groupBy("from_day").agg(
        F.sum(F.abs(F.col("units") - sold)).alias("error"), F.sum(F.abs(F.coalesce("repeated", F.lit(0.0)) - sold)).alias("error_of_repeating")
    )
