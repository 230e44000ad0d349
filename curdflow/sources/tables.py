"""Access to the landed tables as typed Parquet, one folder per table.

``LandedTables`` reads ``<root>/<name>.parquet`` for the four landed tables
(shoppers, cheeses, utms, purchases), the stored revenue table and the raw
landing lines.  ``day`` restricts a table to one landing date with a filter on
``ds``, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.functions.dates import as_date, utc_day
from curdflow.schemas import PARTITION_COLUMN, STORED_COLUMNS, TYPED_TABLE


class LandedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def landed(self, file_name: str) -> DataFrame:
        """A landed table by its landing file name (users, cheeses, utms, sales)."""
        return self.table(TYPED_TABLE[file_name])

    def day(self, file_name: str, ds: dt.date | str) -> DataFrame:
        """The rows of one landing date, without the ``ds`` column."""
        df = self.landed(file_name)
        return df.where(F.col("ds") == F.lit(as_date(ds))).drop("ds")

    def days(self, file_name: str, days: list[dt.date] | None = None) -> DataFrame:
        """Rows of several landing dates, keeping ``ds``."""
        df = self.landed(file_name)
        if days is not None:
            df = df.where(F.col("ds").isin([as_date(d) for d in days]))
        return df

    def target(self) -> DataFrame:
        """The stored revenue table with its 14 columns."""
        df = self.table("sales_transformed")
        if PARTITION_COLUMN not in df.columns:
            df = df.withColumn(PARTITION_COLUMN, utc_day(F.col("sale_date")))
        return df.select(*STORED_COLUMNS)

    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")
