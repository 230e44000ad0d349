"""Generated batches: repeatable test data for the daily jobs, at any size.

Every generated table is ``spark.range(n)`` with native column expressions;
draws hash (seed, table, date, column, row id), so a batch is the same at any
partition count.  Sales pick their shopper, product and tag:

* from generated dimensions, by recomputing the drawn row's key from its
  index (no join at all);
* from given dimension rows, by joining on a dense row index that is built
  from per-partition counts (one small row per partition) rather than a
  global window, so no step gathers a table into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from curdflow.functions.dates import as_date, day_start
from curdflow.functions.draws import Draws
from curdflow.functions.vocab import (
    OTHER_CHEESES,
    SWISS_CHEESES,
    UTM_CAMPAIGNS,
    UTM_CONTENTS,
    UTM_MEDIUMS,
    UTM_SOURCES,
    UTM_TERMS,
)
from curdflow.schemas import CHEESES, SALES, USERS, UTMS, columns
from curdflow.sources import csv_files

DEFAULT_SEED = 20240115
CATALOGUE = SWISS_CHEESES + OTHER_CHEESES


def dimension_size(num_sales: int) -> int:
    """Shoppers and tags per batch: three quarters of the sales, at least one."""
    return max(1, int(0.75 * num_sales))


def gen_users(spark: SparkSession, n: int, ds: dt.date | str, seed: int = DEFAULT_SEED, as_of=None) -> DataFrame:
    """``n`` shoppers with unique ids, names, birth and sign-up dates and ``updated_at = ds``."""
    d = Draws(seed, "users", ds)
    ref = F.lit(as_date(as_of or ds))
    return spark.range(int(n)).select(
        d.uuid4("user_id").alias("user_id"),
        d.person_name().alias("user_name"),
        d.birth_date(ref).alias("date_of_birth"),
        d.within_three_years(ref).alias("sign_up_date"),
        F.lit(as_date(ds)).alias("updated_at"),
    )


def user_key(seed: int, ds, index) -> F.Column:
    return Draws(seed, "users", ds, index).uuid4("user_id")


def gen_cheeses(spark: SparkSession, ds: dt.date | str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 30-product catalogue with new ids and whole-cent prices for ``ds``."""
    d = Draws(seed, "cheeses", ds)
    names = F.array(*[F.lit(n) for n in CATALOGUE])
    return spark.range(len(CATALOGUE)).select(
        d.uuid4("cheese_id").alias("cheese_id"),
        F.element_at(names, (F.col("id") + 1).cast("int")).alias("cheese_name"),
        F.when(F.col("id") < len(SWISS_CHEESES), F.lit("Swiss")).otherwise(F.lit("Other")).alias("cheese_type"),
        d.price_cents().alias("price"),
        F.lit(as_date(ds)).alias("updated_at"),
    )


def gen_utms(spark: SparkSession, n: int, ds: dt.date | str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` campaign tags, each attribute drawn independently and uniformly."""
    d = Draws(seed, "utms", ds)
    return spark.range(int(n)).select(
        d.uuid4("utm_id").alias("utm_id"),
        d.choice("utm_source", UTM_SOURCES).alias("utm_source"),
        d.choice("utm_medium", UTM_MEDIUMS).alias("utm_medium"),
        d.choice("utm_campaign", UTM_CAMPAIGNS).alias("utm_campaign"),
        d.choice("utm_term", UTM_TERMS).alias("utm_term"),
        d.choice("utm_content", UTM_CONTENTS).alias("utm_content"),
        F.lit(as_date(ds)).alias("updated_at"),
    )


def dense_index(df: DataFrame, name: str = "_idx") -> DataFrame:
    """Number the rows 0..n-1 in storage order without a single-task window.

    ``monotonically_increasing_id`` is unique but has gaps between
    partitions; each partition's offset comes from a count per partition,
    a table with one row per partition that is broadcast back.  The input
    must be deterministic (a scan or a written table).
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    offsets = per_part.withColumn(
        "_off", F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", "_base", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_mid") - F.col("_base"))
    return out.drop("_pid", "_mid", "_base", "_off")


def gen_sales(
    spark: SparkSession,
    n: int,
    ds: dt.date | str,
    users: DataFrame,
    cheeses: DataFrame,
    utms: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` sales on midnight of ``ds`` with keys drawn from the given rows.

    Each dimension row is equally likely (a key on two rows has twice the
    weight); with ``n == 1`` every key comes from its dimension's first row.
    """
    if n < 1:
        raise ValueError(f"number of sales must be at least 1, got {n}")
    d = Draws(seed, "sales", ds)
    out = spark.range(int(n)).select(
        F.col("id"), d.uuid4("sale_id").alias("sale_id"), d.quantity().alias("quantity")
    )
    for dim, key in ((users, "user_id"), (cheeses, "cheese_id"), (utms, "utm_id")):
        indexed = dense_index(dim.select(key), "_idx")
        size = indexed.count()
        if size == 0:
            raise ValueError(f"no rows to draw {key} from")
        pick = F.lit(0) if n == 1 else d.below(key, size)
        out = out.withColumn("_idx", pick).join(indexed, "_idx", "inner").drop("_idx")
    return out.select(
        "sale_id", "user_id", "cheese_id", "utm_id", "quantity", F.lit(day_start(ds)).alias("sale_date")
    )


def gen_daily_batch(spark: SparkSession, num_sales: int, ds: dt.date | str, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """A referentially consistent batch: users, cheeses, utms and sales.

    Sales keys are recomputed from the drawn dimension index with the same
    hash that generated the dimension, so no join is needed.
    """
    if num_sales < 1:
        raise ValueError(f"number of sales must be at least 1, got {num_sales}")
    m = dimension_size(num_sales)
    users = gen_users(spark, m, ds, seed)
    cheeses = gen_cheeses(spark, ds, seed)
    utms = gen_utms(spark, m, ds, seed)
    d = Draws(seed, "sales", ds)

    def pick(key: str, size: int) -> F.Column:
        return F.lit(0).cast("long") if num_sales == 1 else d.below(key, size)

    sales = spark.range(int(num_sales)).select(
        d.uuid4("sale_id").alias("sale_id"),
        Draws(seed, "users", ds, pick("user_id", m)).uuid4("user_id").alias("user_id"),
        Draws(seed, "cheeses", ds, pick("cheese_id", len(CATALOGUE))).uuid4("cheese_id").alias("cheese_id"),
        Draws(seed, "utms", ds, pick("utm_id", m)).uuid4("utm_id").alias("utm_id"),
        d.quantity().alias("quantity"),
        F.lit(day_start(ds)).alias("sale_date"),
    )
    return {"users": users, "cheeses": cheeses, "utms": utms, "sales": sales}


def batch_summary(batch: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys and dangling sales of a generated batch, per table."""
    keys = {"users": "user_id", "cheeses": "cheese_id", "utms": "utm_id", "sales": "sale_id"}
    parts = []
    for name in ("users", "cheeses", "utms", "sales"):
        df = batch[name]
        if name == "sales":
            for dim, key in (("users", "user_id"), ("cheeses", "cheese_id"), ("utms", "utm_id")):
                df = df.join(batch[dim].select(key).distinct().withColumn("_" + key, F.lit(1)), key, "left")
            missing = F.col("_user_id").isNull() | F.col("_cheese_id").isNull() | F.col("_utm_id").isNull()
            dangling = F.count_if(missing)
        else:
            dangling = F.lit(0)
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(keys[name]).alias("distinct_keys"),
            dangling.alias("dangling"),
        )
        parts.append(stats.select(F.lit(name).alias("table_name"), "rows", "distinct_keys", "dangling"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", F.col("rows").cast("long"), F.col("distinct_keys").cast("long"), F.col("dangling").cast("long")
    )


def land_batch(batch: dict[str, DataFrame], root: str, ds: dt.date | str) -> DataFrame:
    """Write a batch as CSV under ``data-<ds>/`` and count the rows read back.

    Each table replaces its own folder, so a rerun replaces that day only and
    leaves other days' folders alone.  Tables absent from ``batch`` get no
    file; a file that an earlier landing left of them no longer counts.
    """
    schemas = {"users": USERS, "cheeses": CHEESES, "utms": UTMS, "sales": SALES}
    spark = next(iter(batch.values())).sparkSession
    landed = {}
    for name, df in batch.items():
        csv_files.write_csv(df.select(*columns(schemas[name])), csv_files.table_path(root, ds, name))
        landed[name] = schemas[name]
    csv_files.note_tables_without_rows(spark, root, ds, [name for name in schemas if name not in batch])
    return csv_files.landed_table_counts(spark, root, ds, landed)
