"""Reports on the stored revenue table, and comparisons with what has landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdflow.schemas import PARTITION_COLUMN, TARGET_COLUMNS, TARGET_KEY

DAY, K = PARTITION_COLUMN, TARGET_KEY


def campaign_revenue(stored: DataFrame) -> DataFrame:
    """One row per day and campaign: sales, shoppers, new shoppers, quantity and revenue.

    Campaigns count alike whatever their case and outer spaces.  A shopper is
    new on the first day that the whole table has them.  Shoppers are counted
    from one row per day, campaign and shopper, so a shopper with a large
    share of all sales is folded before the shuffle.
    """
    named = stored.withColumn("utm_campaign", F.lower(F.trim("utm_campaign")))
    per_shopper = named.groupBy(DAY, "utm_campaign", "user_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"),
        F.sum(F.coalesce("total_revenue", F.lit(0.0))).alias("revenue"),
    )
    first = stored.groupBy("user_id").agg(F.min(DAY).alias("first_day"))
    return (
        per_shopper.join(first, "user_id", "left")
        .groupBy(DAY, "utm_campaign")
        .agg(
            F.sum("sales").alias("sales"),
            F.count("user_id").alias("shoppers"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("first_day") == F.col(DAY))).alias("new_shoppers"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )


def newest(rows: DataFrame) -> DataFrame:
    """Of each sale's landed rows, those of its latest ``ds``."""
    latest = rows.groupBy(K).agg(F.max("ds").alias("ds"))
    return rows.join(latest, [K, "ds"], "left_semi")


def absent(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose sale the stored table does not hold."""
    return rows.join(stored.select(K), K, "left_anti")


def reconcile(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Sales of ``expected`` (target rows with ``ds``) that the table lacks or holds otherwise: sale_id, ds, status."""
    due = newest(expected)
    keys = due.select(K, "ds").distinct()
    missing = absent(keys, stored).withColumn("status", F.lit("missing"))
    held = stored.select(*TARGET_COLUMNS).join(keys, K).alias("held")
    same = [F.col(f"held.{name}").eqNullSafe(F.col(f"due.{name}")) for name in TARGET_COLUMNS]
    wrong = held.join(due.alias("due"), reduce(lambda a, b: a & b, same), "left_anti")
    return missing.unionByName(wrong.select(K, "ds").distinct().withColumn("status", F.lit("stale")))
