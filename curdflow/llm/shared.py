"""Helpers the text operators share: word columns, lineage cuts, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.session import checkpoint_root

#: The most bytes of rows that an operator lets Spark copy to every executor.
BROADCAST_BYTES = 16 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A text with A to Z in lower case and all else, accented capitals too, as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def raw_words(text: Column) -> Column:
    """The words of a text in order, as written: runs of ASCII letters, digits and non-ASCII characters; null has none."""
    cut_at = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), cut_at), "")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep its rows in the shared checkpoint folder, so that a lost executor costs one task.

    Spark drops the files when nothing refers to the result any more, if
    spark.cleaner.referenceTracking.cleanCheckpoints is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def copied_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a computed table for broadcast if its rows, counted, stay within BROADCAST_BYTES; else leave it to shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
