"""Checks a loader runs before it replaces a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdflow.schemas import REQUIRED


def required_nulls(df: DataFrame, name: str) -> DataFrame:
    """Null counts of table ``name``'s REQUIRED columns, one row per column.

    One aggregation pass over the table; every REQUIRED column gets a row,
    with 0 when the table is empty.  Empty strings are not nulls.
    """
    cols = REQUIRED[name]
    sums = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = sums.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("nulls")) for c in cols]
            )
        ).alias("x")
    )
    return stacked.select(
        F.lit(name).alias("table_name"), F.col("x.column_name"), F.col("x.nulls").cast("long").alias("nulls")
    )


def preview_head(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls first), for a log.

    A top-k: each task keeps its own first ``n`` rows before the final merge,
    so no partition is sorted in full.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
