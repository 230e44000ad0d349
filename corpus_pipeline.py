"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir): the rows that the stage before kept and
the folder of tables, which holds the quality labels and the benchmark. All but
the last return the columns of documents. A stage's result is written as Parquet
under the session's shared checkpoint folder, and the next stage reads it.

1. quality classifier: documents that do not read like trusted text go.
2. line dedup: lines of later copies of a repeated passage are cut.
3. near dedup: one document of each group of near-copies stays.
4. decontamination: documents with a passage of a benchmark item go.
5. packing: the rest is packed into training sequences.

Null and empty texts pass the first two stages; the third leaves one of them.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curdflow.llm.decontaminate import without_contaminated
from curdflow.llm.fluency import labelled_good, without_poor_text
from curdflow.llm.near_copies import without_near_copies
from curdflow.llm.packing import packed_documents
from curdflow.llm.repeated_lines import without_repeated_lines
from curdflow.llm.shared import documents
from curdflow.llm.tokens import default_vocabulary
from curdflow.session import new_work_dir


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return without_poor_text(docs, labelled_good(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier passage."""
    return without_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words, or a whole shorter item, with the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in packed training sequences."""
    return packed_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", classify_quality),
    ("line dedup", dedup_lines),
    ("near dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
