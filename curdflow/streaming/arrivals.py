"""Merge on arrival: each day goes into the revenue table once the last of its four tables has landed.

The landed tables lie as Parquet under ``<root>/<table>/landed=<day>/ds=<day>``:
the rows of a batch date ``ds``, in the order in which they came.  Four file
streams, one per table, feed one row per ``ds`` of streaming state, which holds
the tables seen so far and the day on which the last of them landed.  A row that
has become complete is merged in the micro-batch that completed it.  Days that
became complete together are merged in the order of that last landing, then of
``ds``, so the table does not depend on how landings fall into micro-batches.

The stream's checkpoint keeps the state.  A micro-batch's merge is one commit of
the versioned table under the batch's name, so a restart neither loses nor
repeats a day.  Rows of a day that land after it was merged are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.operators.enrich import multi_day_source
from curdflow.plans.versions import VersionedTable
from curdflow.schemas import LANDED, TYPED_TABLE
from curdflow.session import literal_rows

TABLES = sorted(TYPED_TABLE.values())
_FILE_NAME = {table: name for name, table in TYPED_TABLE.items()}
SEEN = T.StructType(
    [T.StructField("ds", T.DateType()), T.StructField("tables", T.ArrayType(T.StringType())), T.StructField("completed", T.DateType())]
)


def landed_schema(table: str) -> T.StructType:
    """The columns of a landed table, with the day it landed and its batch date."""
    days = [T.StructField("landed", T.DateType()), T.StructField("ds", T.DateType())]
    return T.StructType(LANDED[_FILE_NAME[table]].fields + days)


class MergeOnArrival:
    """A restartable stream from four landed tables under ``root`` into the revenue table."""

    def __init__(self, spark: SparkSession, table: VersionedTable, root: str, work_dir: str):
        self.spark = spark
        self.table = table
        self.root = root.rstrip("/")
        self.work_dir = work_dir.rstrip("/")

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _arrivals(self) -> DataFrame:
        """One row per landed record: its table, batch date and landing day; no other column is read."""
        parts = [
            self.spark.readStream.schema(landed_schema(table)).parquet(self._folder(table)).select(F.lit(table).alias("table"), "landed", "ds")
            for table in TABLES
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.where("ds is not null")

    def process_batch(self, seen: DataFrame, batch_id: int) -> None:
        """Log the days whose state changed and merge those that are complete and not merged yet."""
        name = f"{self.work_dir}#{batch_id}"
        log = f"{self.work_dir}/seen/batch={batch_id}"
        seen.select(*SEEN.fieldNames()).coalesce(1).write.mode("overwrite").parquet(log)
        version = self.table.version()
        if version.has(name):
            return
        merged = {turn.ds for turn in version.turns if turn.name.startswith(f"{self.work_dir}#")}
        rows = self.spark.read.schema(SEEN).parquet(log).where(F.size("tables") == len(TABLES)).collect()
        days = [row["ds"] for row in sorted(rows, key=lambda row: (row["completed"], row["ds"])) if row["ds"] not in merged]
        if days:
            self.table.merge(name, multi_day_source(*(self._landed(table, days) for table in ("purchases", "shoppers", "cheeses", "utms"))), days)

    def _landed(self, table: str, days: list[dt.date]) -> DataFrame:
        """The landed rows of some batch dates; reads only their folders."""
        return self.spark.read.schema(landed_schema(table)).parquet(self._folder(table)).where(F.col("ds").isin(days))

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        state = self._arrivals().groupBy("ds").agg(F.array_sort(F.collect_set("table")).alias("tables"), F.max("landed").alias("completed"))
        query = (
            state.writeStream.foreachBatch(self.process_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def waiting(self) -> DataFrame:
        """The days of which some table has landed but not all: ds and missing, the tables they lack."""
        try:
            seen = self.spark.read.schema(SEEN).parquet(f"{self.work_dir}/seen")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            seen = literal_rows(self.spark, [], SEEN)
        tables = F.array(*[F.lit(table) for table in TABLES])
        # State only grows, so the row with the most tables is the newest.
        newest = seen.groupBy("ds").agg(F.max_by("tables", F.size("tables")).alias("tables"))
        return newest.select("ds", F.array_except(tables, "tables").alias("missing")).where(F.size("missing") > 0)
