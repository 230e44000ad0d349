"""Running token totals by source, language and tokenizer version.

A batch of changes is a table of signed rows: a new document has sign 1, a
deleted one -1, and a revised one its old text with -1 and its new text with 1.
Each batch is tokenized once and stored as additive deltas in a folder of its
own name. A batch whose write has finished is never added again, and one that
was interrupted is written anew as a whole, so a repeated commit changes
nothing. Totals are the sums over all finished batches.

Null text has no tokens but counts as a document; null source, language or sign
form a group of their own, the sign as 1.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import tokens, words
from curdflow.llm.shared import documents
from curdflow.session import new_work_dir

DELTA = "source string, lang string, tokenizer string, documents long, tokens long, characters long"


def signed_counts(changes: DataFrame, vocabularies: list[str]) -> DataFrame:
    """The deltas of a batch (sign, text, source, lang): one row per source, language and tokenizer."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                for path in vocabularies:
                    _, bounds = tokens.vocabulary(path).encode(part.column("text"))
                    name = pa.array([os.path.basename(path).split(".")[0]] * part.num_rows)
                    columns = [part.column("sign"), part.column("source"), part.column("lang"), part.column("characters"), name]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(np.diff(bounds))], ["sign", "source", "lang", "characters", "tokenizer", "tokens"]
                    )

    sign = F.coalesce(F.col("sign"), F.lit(1)).cast("long").alias("sign")
    length = F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("characters")
    rows = changes.select(sign, "source", "lang", length, "text").mapInArrow(
        counted, "sign long, source string, lang string, characters long, tokenizer string, tokens long"
    )
    return rows.groupBy("source", "lang", "tokenizer").agg(
        F.sum("sign").alias("documents"),
        F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
        F.sum(F.col("sign") * F.col("characters")).alias("characters"),
    )


class TokenTotals:
    """The totals stored under a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str, vocabularies: list[str] | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.vocabularies = vocabularies or [tokens.default_vocabulary()]

    def finished(self) -> list[str]:
        """The folders of the batches whose write has finished."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [str(file.getPath().getParent()) for file in found or []]

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch once; False if it had been added before."""
        if any(folder.endswith(f"/batch={batch}") for folder in self.finished()):
            return False
        signed_counts(changes, self.vocabularies).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens, characters over all finished batches."""
        folders = self.finished()
        deltas = self.spark.read.schema(DELTA).parquet(*folders) if folders else self.spark.createDataFrame([], DELTA)
        sums = [F.sum(name).alias(name) for name in ("documents", "tokens", "characters")]
        return deltas.groupBy("source", "lang", "tokenizer").agg(*sums).where("documents != 0 or tokens != 0")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, added as one batch of new ones."""
    store = TokenTotals(spark, new_work_dir(spark, "token-totals"))
    store.commit("documents", documents(spark, tables_dir).select(F.lit(1).alias("sign"), "text", "source", "lang"))
    return store.totals()
