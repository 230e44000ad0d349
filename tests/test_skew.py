"""A key holding a third of the sales: the join is split, and results stay whole."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from curdflow.operators import enrich as E

DS = dt.date(2024, 1, 15)


def test_hot_shopper_is_split_and_complete(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        ts = dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc)
        sales = spark.range(n).select(
            F.concat(F.lit("s"), F.col("id").cast("string")).alias("sale_id"),
            F.when(F.col("id") % 3 == 0, F.lit("guest")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"))).alias("user_id"),
            F.concat(F.lit("c"), (F.col("id") % 30).cast("string")).alias("cheese_id"),
            F.concat(F.lit("m"), (F.col("id") % 500).cast("string")).alias("utm_id"),
            (F.col("id") % 9 + 1).alias("quantity"),
            F.lit(ts).alias("sale_date"),
        )
        users = spark.range(997).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"), F.lit("N").alias("user_name"))
        users = users.unionByName(spark.createDataFrame([("guest", "Guest Checkout")], "user_id string, user_name string"))
        cheeses = spark.range(30).select(
            F.concat(F.lit("c"), F.col("id").cast("string")).alias("cheese_id"),
            F.lit("X").alias("cheese_name"), F.lit("Other").alias("cheese_type"), F.lit(10.0).alias("price"),
        )
        utms = spark.range(500).select(
            F.concat(F.lit("m"), F.col("id").cast("string")).alias("utm_id"),
            *[F.lit("v").alias(c) for c in ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"]],
        )
        out = E.merge_source(sales, users, cheeses, utms, DS)
        rows = out.groupBy((F.col("user_id") == "guest").alias("g")).count().collect()
        assert {r.g: r["count"] for r in rows} == {True: n // 3, False: n - n // 3}
        joined = E.join_users(sales, users)
        assert len(joined.collect()) == n
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
        assert "isFinalPlan=true" in buf.getvalue()
        assert "skew=true" in buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
