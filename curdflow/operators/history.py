"""Which details of a shopper, and which landed keys, held on which days."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode (NFC), for which Spark has no function."""
    return text.str.normalize("NFC")


def shopper_periods(shoppers: DataFrame) -> DataFrame:
    """One row per shopper and unbroken period with the same name, birth date and sign-up date.

    Names are the same whatever their case, outer spaces and Unicode form.  Of
    a shopper's rows on one day the greatest counts; a null is a value not
    stated, so the one stated last holds on.  ``valid_to`` is null for the
    period that still lasts.  Rows are first reduced to one per shopper and
    day, so a shopper with a large share of them takes one row per day.
    """
    name = F.trim(F.lower(F.when(F.col("user_name").rlike(r"[^\x00-\x7F]"), composed("user_name")).otherwise(F.col("user_name"))))
    details = F.struct(name.alias("name"), "date_of_birth", "sign_up_date", "user_name")
    daily = shoppers.where("user_id is not null and ds is not null").groupBy("user_id", "ds").agg(F.max(details).alias("d"))
    in_time = Window.partitionBy("user_id").orderBy("ds")

    def stated(column: F.Column) -> F.Column:
        return F.last(column, ignorenulls=True).over(in_time)

    spelled = F.when(F.col("d.name").isNotNull(), F.struct("d.name", "d.user_name"))
    held = daily.select("user_id", "ds", stated(spelled).alias("n"), stated("d.date_of_birth").alias("date_of_birth"), stated("d.sign_up_date").alias("sign_up_date"))
    held = held.withColumn("now", F.struct("n.name", "date_of_birth", "sign_up_date"))
    begins = held.withColumn("before", F.lag("now").over(in_time)).where("before is null or not (before <=> now)")
    until = F.date_sub(F.lead("ds").over(in_time), 1)
    return begins.select("user_id", F.col("n.user_name").alias("user_name"), "date_of_birth", "sign_up_date", F.col("ds").alias("valid_from"), until.alias("valid_to"))


def with_last_landing(sales: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the latest day, not after the sale's ``ds``, on which its ``key`` landed; null if none.

    The days are found per distinct key and day, in one running maximum.
    """
    landed = dimension.select(key, "ds", F.col("ds").alias(name), F.lit(False).alias("_asked"))
    asked = sales.select(key, "ds", F.lit(None).cast("date").alias(name), F.lit(True).alias("_asked"))
    days = landed.unionByName(asked).where(F.col(key).isNotNull()).groupBy(key, "ds").agg(F.max(name).alias(name), F.max("_asked").alias("_asked"))
    days = days.withColumn(name, F.max(name).over(Window.partitionBy(key).orderBy("ds"))).where("_asked").drop("_asked")
    return sales.join(days, [key, "ds"], "left")
