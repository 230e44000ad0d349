"""Session-level helpers: the shared work folder, adaptive execution, stable copies.

Jobs that must cut lineage or stage a result before publishing it write to the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys are random hex digits, which zstd stores in half their length and Parquet's default codec in full.
COMPRESSED = {"compression": "zstd"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: curdflow needs a shared folder "
            "for scratch results and checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/curdflow/{label}-{uuid.uuid4().hex}"


def enable_adaptive(spark: SparkSession) -> None:
    """Make sure adaptive execution and its skew-join splitting are on.

    The star join meets hot keys (a guest account, best-selling products);
    AQE splits oversized shuffle partitions of the skewed side at runtime.
    Only settings that are switched off are changed.
    """
    for key in (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        if spark.conf.get(key, "true").lower() != "true":
            spark.conf.set(key, "true")


def stable(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the copy read back.

    Used instead of ``persist`` where a result is read several times or must
    survive the loss of executors: the copy lives in the shared folder.
    """
    df.write.mode("overwrite").options(**COMPRESSED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM.

    For bounded driver-side lists (days of a merge, a skip log, a load
    report): the rows become one inlined array of structs, so no Python
    worker is started to deserialize them.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
