"""CSV files on any Hadoop-compatible path: the landing zone's own format.

Writer and reader share one set of options so that a round trip is exact:
header on, null as an empty field, quotes doubled (not backslash-escaped),
leading and trailing spaces kept, dates yyyy-MM-dd and timestamps
yyyy-MM-dd HH:mm:ss in UTC.  A table lands as a folder of part files under
``data-<ds>/<name>.csv``; one glob reads a single file or a folder of parts,
so nothing is coalesced into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.functions.dates import as_date
from curdflow.session import literal_rows

#: Beside a day's files: the tables that its latest landing had no rows for.
WITHOUT_ROWS = "tables-without-rows"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def day_folder(root: str, ds: dt.date | str) -> str:
    return f"{root.rstrip('/')}/data-{as_date(ds)}"


def table_path(root: str, ds: dt.date | str, name: str) -> str:
    return f"{day_folder(root, ds)}/{name}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV, replacing whatever ``path`` held."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, failfast: bool = True) -> DataFrame:
    """Read header CSV against a declared schema.

    ``enforceSchema=false`` makes Spark check each file's header against the
    declared column names; ``FAILFAST`` turns any malformed value into an
    error.  Spark parses only the columns a plan needs, so callers that must
    validate every value should materialise all columns.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
    reader = reader.option("multiLine", "true")
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def note_tables_without_rows(spark: SparkSession, root: str, ds: dt.date | str, names: list[str]) -> None:
    """Store which tables have no rows in the latest landing of a day.

    Landing deletes nothing, so such a table may still have the file of an
    earlier landing; readers pass over it.
    """
    rows = literal_rows(spark, [(name,) for name in names], T.StructType([T.StructField("value", T.StringType())]))
    rows.coalesce(1).write.mode("overwrite").text(f"{day_folder(root, ds)}/{WITHOUT_ROWS}")


def tables_without_rows(spark: SparkSession, root: str, day: str = "data-*") -> DataFrame:
    """The notes under ``root``: ds, table_name; none where nothing was noted."""
    try:
        notes = spark.read.text(f"{root.rstrip('/')}/{day}/{WITHOUT_ROWS}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], T.StructType([T.StructField("ds", T.DateType()), T.StructField("table_name", T.StringType())]))
    ds = F.regexp_extract(F.col("_metadata.file_path"), r"data-(\d{4}-\d{2}-\d{2})/", 1)
    return notes.select(F.try_to_date(ds, "yyyy-MM-dd").alias("ds"), F.col("value").alias("table_name"))


def landed_table_counts(spark: SparkSession, root: str, ds: dt.date | str, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per landed table of a day: ``table_name`` and ``rows`` read back."""
    parts = [
        read_csv(spark, table_path(root, ds, name), schema).select(F.lit(name).alias("table_name"))
        for name, schema in schemas.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def complete_days(spark: SparkSession, root: str, tables: tuple[str, ...] = ("users", "cheeses", "utms", "sales")) -> DataFrame:
    """Landing dates under ``root`` for which every table has a data line.

    Reads the landed files as text with their paths from ``_metadata``; a
    data line is any non-blank line other than its table's header (a
    leading byte-order mark is ignored).  The date and table come from the
    ``data-<ds>/<table>.csv`` path.  Only the (day, table) pairs are
    shuffled, after a partial aggregation per task.
    """
    from curdflow.sources.landing import BOM, header_line

    lines = spark.read.text(f"{root.rstrip('/')}/data-*/*.csv").select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path")
    )
    day = F.regexp_extract("file_path", r"data-(\d{4}-\d{2}-\d{2})/", 1)
    table = F.regexp_extract("file_path", r"/([^/]+)\.csv/", 1)
    headers = F.create_map(*[x for name in tables for x in (F.lit(name), F.lit(header_line(name)))])
    text = F.regexp_replace("line", f"^{BOM}", "")
    data = lines.select(F.try_to_date(day, "yyyy-MM-dd").alias("ds"), table.alias("table_name"), text.alias("line"))
    data = data.where(
        F.col("table_name").isin(list(tables))
        & (F.trim("line") != "")
        & (F.col("line") != F.coalesce(headers[F.col("table_name")], F.lit("")))
    )
    landed = data.select("ds", "table_name").distinct().join(tables_without_rows(spark, root), ["ds", "table_name"], "left_anti")
    per_day = landed.groupBy("ds").agg(F.count(F.lit(1)).alias("_tables"))
    return per_day.where((F.col("_tables") == len(tables)) & F.col("ds").isNotNull()).select("ds")
