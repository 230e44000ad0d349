"""The star join that turns a day's sales into the merge source.

A sale is joined to the same day's shoppers, products and campaign tags on
exact key text.  The joins are inner by design: a sale that misses any
dimension is dropped, a dimension key landed k times yields k rows, and null
keys never match.  The joins are plain equi-joins: the planner (with AQE)
picks broadcast joins for small dimensions from runtime sizes and splits hot
keys, such as a guest account, in sort-merge joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdflow.functions.columns import long_id, short_id, total_revenue, with_ids
from curdflow.functions.dates import as_date, on_utc_day, utc_day
from curdflow.schemas import ENRICHED_COLUMNS, SALES, TARGET_COLUMNS, UTM_ATTRIBUTES, columns

SALES_COLUMNS = columns(SALES)


def filter_sale_day(sales: DataFrame, ds: dt.date | str) -> DataFrame:
    """Sales dated on ``ds`` in UTC; undated and other-day rows are dropped."""
    return sales.where(on_utc_day(F.col("sale_date"), ds))


def join_users(sales: DataFrame, users: DataFrame) -> DataFrame:
    return sales.join(users.select("user_id", "user_name"), "user_id", "inner")


def join_cheeses(sales: DataFrame, cheeses: DataFrame) -> DataFrame:
    return sales.join(cheeses.select("cheese_id", "cheese_name", "cheese_type", "price"), "cheese_id", "inner")


def join_utms(sales: DataFrame, utms: DataFrame) -> DataFrame:
    return sales.join(utms.select("utm_id", *UTM_ATTRIBUTES), "utm_id", "inner")


def project_enriched(sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame) -> DataFrame:
    """Sales with buyer name, product name, type and price, and campaign attributes."""
    joined = join_utms(join_cheeses(join_users(sales, users), cheeses), utms)
    return joined.select(*ENRICHED_COLUMNS)


def enrich_daily_sales(
    sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame, ds: dt.date | str
) -> DataFrame:
    """The whole merge source of a run date, before projection (15 columns).

    All four inputs are that day's landed rows.  The day filter is applied to
    the sales before the joins, so it reaches the scan.
    """
    return project_enriched(filter_sale_day(sales, ds), users, cheeses, utms)


def project_target(enriched: DataFrame) -> DataFrame:
    """The 13 target columns; revenue is price times quantity, unrounded."""
    return enriched.withColumn("total_revenue", total_revenue(F.col("price"), F.col("quantity"))).select(
        *TARGET_COLUMNS
    )


def merge_source(sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame, ds: dt.date | str) -> DataFrame:
    """The rows a run date upserts into the target, in target shape."""
    return project_target(enrich_daily_sales(sales, users, cheeses, utms, ds))


def multi_day_source(sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame) -> DataFrame:
    """Merge sources of many landing days at once: the star join of sales dated on their own ``ds``."""
    return star_join(sales.where(utc_day(F.col("sale_date")) == F.col("ds")), users, cheeses, utms)


def star_join(sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame) -> DataFrame:
    """Sales of many landing days in target shape, with their ``ds``.

    Each input carries ``ds``; a sale joins only the dimensions landed on its
    own ``ds``.  Joining on ``(ds, key)`` keeps every day's join separate
    inside one plan.  Ids are most of what the joins shuffle, so they go
    through them in their short form.
    """
    s = sales.join(cheeses.select("ds", "cheese_id", "cheese_name", "cheese_type", "price"), ["ds", "cheese_id"], "inner")
    s = with_ids(s.drop("cheese_id"), short_id, "sale_id", "user_id", "utm_id")
    s = s.join(with_ids(utms.select("ds", "utm_id", *UTM_ATTRIBUTES), short_id, "utm_id"), ["ds", "utm_id"], "inner")
    s = s.join(with_ids(users.select("ds", "user_id", "user_name"), short_id, "user_id"), ["ds", "user_id"], "inner")
    s = with_ids(s, long_id, "sale_id", "user_id")
    s = s.withColumn("total_revenue", total_revenue(F.col("price"), F.col("quantity")))
    return s.select("ds", *TARGET_COLUMNS)


def late_sales(sales: DataFrame, ds: dt.date | str) -> DataFrame:
    """Sales of a batch that the run-date filter drops: undated or another day.

    ``days_late`` is the batch date minus the sale's UTC day: positive for a
    sale older than its batch, negative for a newer one, null when undated.
    """
    day = utc_day(F.col("sale_date"))
    out = sales.select(*SALES_COLUMNS, day.alias("sale_day"))
    out = out.where(F.col("sale_day").isNull() | (F.col("sale_day") != F.lit(as_date(ds))))
    return out.withColumn("days_late", F.datediff(F.lit(as_date(ds)), F.col("sale_day")).cast("int"))


def orphan_sales(sales: DataFrame, users: DataFrame, cheeses: DataFrame, utms: DataFrame, ds: dt.date | str) -> DataFrame:
    """Run-date sales the star join drops, with which dimensions they miss.

    Each dimension contributes its distinct keys with a marker through a left
    join, so a repeated dimension key never multiplies a sale here.
    """
    s = filter_sale_day(sales, ds).select(*SALES_COLUMNS)

    def keys(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    s = s.join(keys(users, "user_id", "_u"), "user_id", "left")
    s = s.join(keys(cheeses, "cheese_id", "_c"), "cheese_id", "left")
    s = s.join(keys(utms, "utm_id", "_m"), "utm_id", "left")
    out = s.select(
        *SALES_COLUMNS,
        F.col("_u").isNull().alias("missing_user"),
        F.col("_c").isNull().alias("missing_cheese"),
        F.col("_m").isNull().alias("missing_utm"),
    )
    return out.where(F.col("missing_user") | F.col("missing_cheese") | F.col("missing_utm"))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values present on two or more rows, with how many distinct rows.

    ``versions`` counts distinct whole rows (nulls equal) via a distinct over
    all columns, which is a partial aggregation and never gathers one key's
    rows into a single task before combining.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return out.where((F.col("copies") >= 2) & F.col(key).isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
    )
