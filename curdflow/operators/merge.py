"""Upsert algebra of the revenue table, keyed by ``sale_id``.

``T`` is the target, ``S`` the source in target shape.  The upsert is the
multiset union of three parts, the same as a SQL ``MERGE`` with
``WHEN MATCHED THEN UPDATE`` and ``WHEN NOT MATCHED THEN INSERT``:

* untouched: ``T`` rows whose key is not in ``S``  (``T`` anti-join ``S``)
* updated:   one row per matching (target row, source row) pair, carrying the
  source values, nulls included  (keys of ``T`` inner-joined to ``S``)
* inserted:  ``S`` rows whose key is not in ``T``, duplicates kept

Matching uses the key alone, across all days, and nothing is ever deleted.
A key with two or more source rows and at least one target row makes the
merge ambiguous; the merge must fail before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curdflow.functions.dates import utc_day
from curdflow.schemas import PARTITION_COLUMN, TARGET_COLUMNS, TARGET_KEY

K = TARGET_KEY


class MergeCardinalityError(RuntimeError):
    """Several source rows match one existing target row."""


def with_sale_day(df: DataFrame) -> DataFrame:
    """Add the partition value, the UTC day of ``sale_date``, when missing."""
    if PARTITION_COLUMN in df.columns:
        return df
    return df.withColumn(PARTITION_COLUMN, utc_day(F.col("sale_date")))


def source_keys(source: DataFrame) -> DataFrame:
    return source.select(K).distinct()


def updated_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every (target row, source row) pair with equal key, as the source values."""
    return target.select(K).join(source.select(*TARGET_COLUMNS), K, "inner").select(*TARGET_COLUMNS)


def inserted_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows whose key is not in the target; duplicates kept."""
    return source.select(*TARGET_COLUMNS).join(target.select(K).distinct(), K, "left_anti").select(*TARGET_COLUMNS)


def untouched_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.join(source_keys(source), K, "left_anti")


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Untouched, updated and inserted rows, in the 13 target columns.

    When both sides carry ``sale_day``, it is kept too: untouched rows keep
    the day they are stored under, updated and inserted rows take the
    source's day.
    """
    cols = list(TARGET_COLUMNS)
    if PARTITION_COLUMN in target.columns and PARTITION_COLUMN in source.columns:
        cols.append(PARTITION_COLUMN)
    keep = untouched_rows(target.select(*cols), source).select(*cols)
    updated = target.select(K).join(source.select(*cols), K, "inner").select(*cols)
    inserted = source.select(*cols).join(target.select(K).distinct(), K, "left_anti").select(*cols)
    return keep.unionByName(updated).unionByName(inserted)


def cardinality_violations(target: DataFrame, source: DataFrame) -> DataFrame:
    """Keys with two or more source rows and at least one target row.

    Columns: ``sale_id``, ``source_rows``, ``target_rows``.  Only the
    repeated source keys are looked up in the target, so the target side
    contributes its key column only, reduced by a semi-join before counting.
    """
    repeated = source.groupBy(K).agg(F.count(F.lit(1)).alias("source_rows")).where(F.col("source_rows") >= 2)
    hits = target.select(K).join(repeated.select(K), K, "left_semi")
    counts = hits.groupBy(K).agg(F.count(F.lit(1)).alias("target_rows"))
    return repeated.join(counts, K, "inner").select(
        K, F.col("source_rows").cast("long"), F.col("target_rows").cast("long")
    )


def check_cardinality(target: DataFrame, source: DataFrame) -> None:
    """Raise ``MergeCardinalityError`` when the merge would be ambiguous."""
    bad = cardinality_violations(target, source).limit(10).collect()
    if bad:
        keys = ", ".join(r[K] for r in bad)
        raise MergeCardinalityError(f"several source rows match one target row for sale_id: {keys}")


def duplicate_source_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Keys present two or more times in the source, with ``in_target``.

    ``versions`` counts distinct source rows over the 13 columns, nulls
    equal, by a partial aggregation over whole rows.
    """
    per_row = source.groupBy(*TARGET_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(K).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    repeated = per_key.where(F.col("copies") >= 2)
    present = target.select(K).join(repeated.select(K), K, "left_semi").distinct().withColumn("_t", F.lit(True))
    return repeated.join(present, K, "left").select(
        K,
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        F.coalesce(F.col("_t"), F.lit(False)).alias("in_target"),
    )


def affected_days(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored days a merge rewrites: source days plus days of matched target rows.

    ``stored`` carries ``sale_day``; a null day (the undated partition)
    counts as a day.  Only the key and partition columns of the target are
    read.
    """
    src_days = with_sale_day(source).select(F.col(PARTITION_COLUMN))
    matched = stored.select(K, PARTITION_COLUMN).join(source_keys(source), K, "left_semi").select(PARTITION_COLUMN)
    return src_days.unionByName(matched).distinct()


def emptied_days(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored days whose every row is matched by the source, with their size.

    Such a day has all of its rows moved to the run date, so it must be
    removed.  The run date itself is never emptied while the source has
    rows.
    """
    marked = stored.select(K, PARTITION_COLUMN).join(
        source_keys(source).withColumn("_hit", F.lit(1)), K, "left"
    )
    per_day = marked.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count("_hit").alias("_matched")
    )
    src_days = with_sale_day(source).select(PARTITION_COLUMN).distinct()
    emptied = per_day.where(F.col("rows_before") == F.col("_matched"))
    emptied = emptied.join(src_days, emptied[PARTITION_COLUMN].eqNullSafe(src_days[PARTITION_COLUMN]), "left_anti")
    return emptied.select(PARTITION_COLUMN, F.col("rows_before").cast("long"))
