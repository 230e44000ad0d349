"""Groups of documents with byte-identical text, through an extendible-hash index on shared files.

A text's SHA-256 digest is its key, and the leading bits of the key's hash choose
a directory slot. The directory doubles, by one bit more, while a slot holds more
keys than a bucket's capacity. A bucket spans as many slots as fit into it, and is
a folder of index files. Equal texts are first folded within every input task, so
a text that fills a third of the corpus reaches the owner of its key as a few
rows. Owner tasks compare the bytes of the texts under a key; texts that differ
are chained as entries of their own, which documents find by text.

Null text counts as empty. Rows that share an id are counted as separate rows
of their group. A null id stays only where its group has no other id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm.shared import documents
from curdflow.session import new_work_dir, stable

#: Bits of a key's hash that the directory uses at most; keys that share them all share a bucket of any size.
MOST_BITS = 30


def sha256(text: Column) -> Column:
    """The default key of a text: its SHA-256 digest in lower-case hex."""
    return F.sha2(text, 256)


def leaf(key: Column, bits: int) -> Column:
    """A key's slot in a directory of 2**bits slots, numbered from 2**bits as the leaves of a heap are."""
    return F.shiftrightunsigned(F.shiftrightunsigned(F.xxhash64(key), 1), 63 - bits) + F.lit(1 << bits)


def grown_directory(entries: DataFrame, path: str, capacity: int) -> tuple[DataFrame, int]:
    """The bucket of every slot in use for entries with a `key`, as (leaf, bucket), and the directory's bits.

    Buckets are numbered as in a heap: the first is 1, and the halves of b are
    2 * b and 2 * b + 1. The directory starts with the slots that evenly spread
    keys need, and its counts are kept under `path`.
    """
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(1, entries.count()) / capacity))))
    while True:
        sizes = entries.groupBy(leaf(F.col("key"), bits).alias("leaf")).agg(F.count(F.lit(1)).alias("keys"))
        slots = stable(sizes, f"{path}/{bits}")
        if bits == MOST_BITS or slots.where(F.col("keys") > capacity).isEmpty():
            break
        bits += 1
    spans = slots.select("leaf", "keys", F.explode(F.expr(f"transform(sequence(0, {bits}), up -> shiftright(leaf, up))")).alias("bucket"))
    full = F.sum("keys") > capacity
    fitting = spans.groupBy("bucket").agg(full.alias("full")).where(~F.col("full") | (F.col("bucket") >= 1 << bits))
    return spans.join(fitting, "bucket").groupBy("leaf").agg(F.min("bucket").alias("bucket")), bits


def build_index(docs: DataFrame, path: str, key: Callable[[Column], Column] = sha256, capacity: int = 50_000) -> DataFrame:
    """Write the index of (id, text) to `path`, a folder for each bucket, and return it as read back.

    One row per distinct text: key, keep_id (the group's largest id), group_size
    and text, which is null unless several texts share the key.
    """
    keyed = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key(F.col("text")))
    owned = keyed.groupBy("key").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.collect_set("text").alias("texts")
    )
    draft = f"{path}/keys"
    owned.select("key", "keep_id", "group_size", (F.size("texts") > 1).alias("chained")).write.parquet(draft)
    entries = docs.sparkSession.read.parquet(draft)
    directory, bits = grown_directory(entries, f"{path}/slots", capacity)

    plain = entries.where(~F.col("chained")).withColumn("text", F.lit(None).cast("string"))
    if entries.where("chained").isEmpty():
        found = plain
    else:
        clash = entries.where("chained").select("key", "chained")
        chains = (
            keyed.join(clash, "key")
            .groupBy("key", "chained", "text")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )
        found = plain.unionByName(chains)
    (
        found.withColumn("leaf", leaf(F.col("key"), bits))
        .join(directory, "leaf")
        .drop("leaf")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .write.partitionBy("bucket")
        .parquet(f"{path}/buckets")
    )
    schema = "key string, keep_id {}, group_size long, chained boolean, text string, bucket long"
    return docs.sparkSession.read.schema(schema.format(dict(docs.dtypes)["id"])).parquet(f"{path}/buckets")


def find_copies(docs: DataFrame, index: DataFrame, key: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each row of (id, text) with its group: id, key, keep_id, group_size.

    Only groups of two or more rows are looked up; any other text is alone.
    """
    keyed = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key(F.col("text")))
    groups = index.where("group_size > 1").select("key", "keep_id", "group_size", "chained", F.col("text").alias("own_text"))
    if index.where("chained").isEmpty():
        found = keyed.select("id", "key").join(groups, "key", "left")
    else:
        same = (F.col("key") == F.col("own_key")) & (~F.col("chained") | (F.col("text") == F.col("own_text")))
        found = keyed.join(groups.withColumnRenamed("key", "own_key"), same, "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "id",
        "key",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
    )


def copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    index = build_index(docs, new_work_dir(spark, "exact-copies"))
    return find_copies(docs, index).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("key").alias("text_sha256"),
    )
