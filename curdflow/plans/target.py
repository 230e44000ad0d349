"""The stored revenue table: Parquet under one folder, partitioned by day.

The table is stored by ``sale_day``, the UTC calendar day of ``sale_date``;
rows without a date go to Spark's null partition.  Reads go by path with the
declared schema, so a filter on ``sale_day`` prunes partitions before any file
is opened.

Parquet has no row-level update, so a merge is a two-phase Spark job:

1. *prepare*: stage the source in the shared scratch folder, run the
   cardinality check (raising before anything is written to the table), find
   the affected days (source days plus current days of matched target rows),
   compute their new content with the upsert algebra, and write it, together
   with the list of affected and emptied days, to scratch;
2. *publish*: overwrite the affected days from the scratch result with a
   dynamic partition overwrite, then overwrite each emptied day with no rows.

Publishing reads only the scratch result, so it can be repeated until it
succeeds.  Before a publish, a marker beside the table names the scratch folder,
and the next merge finishes a publish that the marker shows to be open before it
reads the table.  Days that the merge does not touch keep their files.  One
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.functions.dates import as_date
from curdflow.operators import merge as M
from curdflow.schemas import PARTITION_COLUMN, STORED_COLUMNS, STORED_TARGET, TARGET, TARGET_COLUMNS
from curdflow.session import literal_rows, stable

DAY = PARTITION_COLUMN
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MARKER_SCHEMA = T.StructType([T.StructField("scratch", T.StringType())])
MANIFEST_SCHEMA = T.StructType([T.StructField(DAY, T.DateType()), T.StructField("emptied", T.BooleanType())])


def _ddl_columns() -> str:
    parts = []
    for f in TARGET.fields:
        null = "" if f.nullable else " NOT NULL"
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}{null}")
    parts.append(f"`{DAY}` DATE")
    return ", ".join(parts)


def day_filter(days: list[dt.date | None]) -> F.Column:
    """A partition predicate for a list of days, the null day included."""
    concrete = sorted({as_date(d) for d in days if d is not None})
    cond = F.col(DAY).isin(concrete) if concrete else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(DAY).isNull()
    return cond


@dataclass
class PreparedMerge:
    """A merge computed into scratch, ready to publish."""

    scratch: str
    affected: list[dt.date | None]
    emptied: list[dt.date | None]

    @property
    def result_path(self) -> str:
        return f"{self.scratch}/result"

    @property
    def manifest_path(self) -> str:
        return f"{self.scratch}/days"


class RevenueTable:
    """The day-partitioned revenue table at ``path``.

    ``database`` and ``name``, when given, register the folder in the session
    catalog as an external table for SQL users.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None, name: str = "sales_transformed"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database
        self.name = name

    # -- lifecycle --------------------------------------------------------
    def ensure(self) -> DataFrame:
        """Create the namespace and the empty table if absent; keep existing rows.

        ``ignore`` mode writes the empty table only when the folder does not
        exist yet, so an existing table is never rewritten.  A new namespace
        is placed beside the table's folder, not in the process's working
        directory.
        """
        empty = literal_rows(self.spark, [], STORED_TARGET)
        empty.write.mode("ignore").partitionBy(DAY).parquet(self.path)
        if self.database:
            parent = self.path.rsplit("/", 1)[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{parent}/{self.database}.db'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{self.database}`.`{self.name}` ({_ddl_columns()}) "
                f"USING parquet PARTITIONED BY (`{DAY}`) LOCATION '{self.path}'"
            )
            self._check_location()
            self.refresh_catalog()
        return self.read()

    def _check_location(self) -> None:
        """Raise if the catalog's table of this name lies in another folder."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{self.database}`.`{self.name}`")
        location = details.where("col_name = 'Location'").first()["data_type"]
        if urlparse(location).path.rstrip("/") != urlparse(self.path).path:
            raise ValueError(f"{self.database}.{self.name} is already registered at {location}, not at {self.path}")

    def refresh_catalog(self) -> None:
        """Bring the catalog's partition list in line with the folder."""
        if self.database and self.spark.catalog.tableExists(f"{self.database}.{self.name}"):
            self.spark.sql(f"MSCK REPAIR TABLE `{self.database}`.`{self.name}` SYNC PARTITIONS")

    def read(self, from_day: dt.date | str | None = None, to_day: dt.date | str | None = None) -> DataFrame:
        """The stored rows, optionally only the days in [from_day, to_day].

        A range excludes the null day; the predicate is on the partition
        column, so only the partitions in the range are read.
        """
        df = self.spark.read.schema(STORED_TARGET).parquet(self.path)
        if from_day is not None:
            df = df.where(F.col(DAY) >= F.lit(as_date(from_day)))
        if to_day is not None:
            df = df.where(F.col(DAY) <= F.lit(as_date(to_day)))
        return df.select(*STORED_COLUMNS)

    def read_days(self, days: list[dt.date | None]) -> DataFrame:
        return self.read().where(day_filter(days))

    def overwrite_all(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows`` (which must not read from it)."""
        out = M.with_sale_day(rows).select(*STORED_COLUMNS)
        out.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self.path)
        self.refresh_catalog()

    # -- merge ------------------------------------------------------------
    def prepare_merge(self, source: DataFrame, scratch: str) -> PreparedMerge:
        """Phase 1: check, plan and compute a merge of ``source`` into scratch.

        The target's key and day columns are read once: joined with the
        source's key counts they give both the cardinality check and the
        current days of matched rows.  Raises ``MergeCardinalityError``
        before anything is written to the table.
        """
        src = stable(M.with_sale_day(source.select(*TARGET_COLUMNS)), f"{scratch}/source")
        key_counts = src.groupBy(M.K).agg(F.count(F.lit(1)).alias("_src_n"))
        stored = self.read()
        matched = stored.select(M.K, DAY).join(key_counts, M.K, "inner")
        matched = stable(matched, f"{scratch}/matched")
        per_day = matched.groupBy(DAY).agg(F.max("_src_n").alias("_max_src_n"))
        src_days = src.select(DAY).distinct().withColumn("_max_src_n", F.lit(0).cast("long"))
        days = per_day.unionByName(src_days).groupBy(DAY).agg(F.max("_max_src_n").alias("_m")).collect()
        if any(r["_m"] >= 2 for r in days):
            M.check_cardinality(matched.select(M.K), src)
        affected = [r[DAY] for r in days]
        current = self.read_days(affected) if affected else stored.limit(0)
        new_rows = M.upsert(current, src)
        return self.stage_days(new_rows, affected, scratch)

    def stage_days(self, new_rows: DataFrame, affected: list, scratch: str) -> PreparedMerge:
        """Write the new content of the affected days and the day manifest.

        Rows that carry ``sale_day`` keep it; others get the UTC day of
        ``sale_date``.
        """
        prepared = PreparedMerge(scratch, affected, [])
        out = M.with_sale_day(new_rows).select(*STORED_COLUMNS)
        out.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(prepared.result_path)
        written = self.spark.read.schema(STORED_TARGET).parquet(prepared.result_path)
        present = {row[DAY] for row in written.select(DAY).distinct().collect()}
        prepared.emptied = [d for d in affected if d not in present]
        manifest = [(d, d in prepared.emptied) for d in affected]
        literal_rows(self.spark, manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            prepared.manifest_path
        )
        return prepared

    @staticmethod
    def load_prepared(spark: SparkSession, scratch: str) -> PreparedMerge:
        """Re-open a merge prepared earlier, from its scratch folder."""
        prepared = PreparedMerge(scratch, [], [])
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(prepared.manifest_path).collect()
        prepared.affected = [r[DAY] for r in rows]
        prepared.emptied = [r[DAY] for r in rows if r["emptied"]]
        return prepared

    @property
    def marker(self) -> str:
        """The folder beside the table that names the merge being published."""
        return f"{self.path}.publishing"

    def _mark(self, scratch: str | None) -> None:
        rows = [(scratch,)] if scratch else []
        literal_rows(self.spark, rows, MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.marker)

    def finish_pending(self) -> bool:
        """Publish again in full what an earlier run had begun to publish; True if there was such a merge."""
        try:
            open_merges = self.spark.read.schema(MARKER_SCHEMA).parquet(self.marker).collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        for row in open_merges:
            self.publish(self.load_prepared(self.spark, row["scratch"]))
        return bool(open_merges)

    def publish(self, prepared: PreparedMerge, days: list[dt.date | None] | None = None) -> None:
        """Phase 2: overwrite the affected days from scratch; empty the emptied ones.

        ``days`` restricts the publish to some of the affected days; by
        default all of them, which also closes the merge.  Repeating a publish
        gives the same table.
        """
        self._mark(prepared.scratch)
        todo = prepared.affected if days is None else [d for d in prepared.affected if d in days]
        keep = [d for d in todo if d not in prepared.emptied]
        if keep:
            result = self.spark.read.schema(STORED_TARGET).parquet(prepared.result_path).where(day_filter(keep))
            (
                result.select(*STORED_COLUMNS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(DAY)
                .parquet(self.path)
            )
        for d in todo:
            if d in prepared.emptied:
                self._clear_day(d)
        self.refresh_catalog()
        if days is None:
            self._mark(None)

    def _clear_day(self, day: dt.date | None) -> None:
        """Overwrite one day's partition with no rows."""
        value = NULL_PARTITION if day is None else str(day)
        empty = literal_rows(self.spark, [], T.StructType(list(TARGET.fields)))
        empty.write.mode("overwrite").parquet(f"{self.path}/{DAY}={value}")

    def republish(self, scratch: str) -> PreparedMerge:
        """Finish a merge prepared into ``scratch`` whose publish was interrupted.

        The scratch result is complete once prepared, so publishing all of
        its days again leaves the table as an uninterrupted merge would,
        whatever part of the publish had already happened.
        """
        prepared = self.load_prepared(self.spark, scratch)
        self.publish(prepared)
        return prepared

    def merge(self, source: DataFrame, scratch: str) -> PreparedMerge:
        """Upsert ``source`` (target-shaped rows) into the table: prepare, then publish.

        A merge whose publish was interrupted is finished first.
        """
        self.finish_pending()
        prepared = self.prepare_merge(source, scratch)
        self.publish(prepared)
        return prepared


def write_partitioned(rows: DataFrame, path: str) -> DataFrame:
    """Store target rows partitioned by the UTC day of ``sale_date`` and read back."""
    table = RevenueTable(rows.sparkSession, path)
    table.overwrite_all(rows.select(*TARGET_COLUMNS))
    return table.read()
