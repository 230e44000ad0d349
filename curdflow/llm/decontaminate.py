"""Benchmark passages in documents: every occurrence of an item's word windows.

An item's windows are its runs of `size` consecutive words; a shorter item is
one window. The join works on shingles of three words. One pass over the texts
keeps the places of shingles that some window has. A window can only stand where
its rarest shingle does, so that shingle is the prefix to join on; it fixes where
the window starts and ends, and the window counts when shingles that cover all
of its words stand at their distances.

Documents that share an id count as one document, null included, and so do
items. A null or empty text has no words and no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm.shared import ascii_lower, copied_if_small, cut, documents, raw_words

WIDTH = 3


def shingles(words: Column, width: int) -> Column:
    """Position (from 0) and joined words of every `width` consecutive words, for use in a select."""
    columns = [F.slice(words, step + 1, F.greatest(F.size(words) - width + 1, F.lit(0))) for step in range(width)]
    return F.posexplode(F.arrays_zip(*[column.alias(f"w{step}") for step, column in enumerate(columns)]))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of (item_id, text): item_id and an array of words."""
    words = items.select("item_id", raw_words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    windows = words.select("item_id", "words", starts.alias("at"))
    return windows.select("item_id", F.slice("words", F.col("at"), size).alias("window")).distinct()


def occurrences(docs: DataFrame, windows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where (window_id, window) of `width` or more words stand in (id, text): id, window_id, start, length."""
    last = F.size("window") - width
    cover = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(width)), F.array(last)))
    parts = windows.select("window_id", F.size("window").alias("length"), F.size(cover).alias("needed"), "window", F.explode(cover).alias("at"))
    parts = cut(parts.select("window_id", "length", "needed", "at", F.array_join(F.slice("window", F.col("at") + 1, width), " ").alias("shingle")))
    wanted = copied_if_small(cut(parts.select("shingle").distinct().withColumn("code", F.xxhash64("shingle"))), 128)

    found = docs.select("id", raw_words(ascii_lower(F.col("text"))).alias("words")).select("id", shingles(F.col("words"), width).alias("position", "at"))
    found = found.select("id", "position", F.concat_ws(" ", *[F.col(f"at.w{step}") for step in range(width)]).alias("own"))
    places = cut(found.join(wanted, (F.xxhash64("own") == F.col("code")) & (F.col("own") == F.col("shingle"))).select("id", "position", "shingle").distinct())

    counts = places.groupBy("shingle").count()
    prefix = (
        parts.join(counts, "shingle", "left")
        .groupBy("window_id", "length", "needed")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "shingle")).alias("rarest"))
        .where("rarest.count > 0")
        .select("window_id", "length", "needed", F.col("rarest.at").alias("first_at"), F.col("rarest.shingle").alias("shingle"))
    )
    starts = places.join(prefix, "shingle").select("id", "window_id", "length", "needed", (F.col("position") - F.col("first_at")).alias("start"))
    expected = starts.join(parts.select("window_id", "at", "shingle"), "window_id").select(
        F.col("id").alias("own_id"), "window_id", "length", "needed", "start", (F.col("start") + F.col("at")).alias("own_position"), F.col("shingle").alias("own")
    )
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_position") == F.col("position")) & (F.col("own") == F.col("shingle"))
    return (
        expected.join(places, same)
        .groupBy("own_id", "window_id", "length", "needed", "start")
        .count()
        .where("count = needed")
        .select(F.col("own_id").alias("id"), "window_id", "start", "length")
    )


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Documents of (id, text) that hold a window of (item_id, text): id, n_hit words, sorted item_ids as text."""
    windows = cut(item_windows(items, size))
    known = cut(windows.select("window").distinct().select(F.monotonically_increasing_id().alias("window_id"), "window"))
    hits = None
    for width, of_width in ((WIDTH, F.size("window") >= WIDTH), (1, F.size("window") < WIDTH)):
        part = known.where(of_width)
        if not part.isEmpty():
            found = occurrences(docs, part, width)
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.limit(0).select("id", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    hits = cut(hits)
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    counts = hits.groupBy("id").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    owners = known.join(windows, "window").select("window_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"))
    named = hits.select("id", "window_id").distinct().join(owners, "window_id").groupBy(F.col("id").alias("own_id"))
    named = named.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return counts.join(named, F.col("id").eqNullSafe(F.col("own_id"))).select("id", "n_hit", "item_ids")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares in runs of ten words."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    found = contamination(docs, items).withColumnRenamed("id", "own_id")
    sizes = docs.select("id", F.size(raw_words(F.col("text"))).cast("long").alias("n_words"))
    named = F.coalesce("item_ids", F.array().cast("array<string>"))
    return sizes.join(found, F.col("id").eqNullSafe(F.col("own_id")), "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(named).cast("long").alias("n_items"),
        F.sha2(F.array_join(named, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of documents (doc_id, text, ...) that share no run of ten words with a benchmark item.

    An item of fewer words counts as one run: documents that hold all of it go.
    """
    found = contamination(docs.select(F.col("doc_id").alias("id"), "text"), items.select("item_id", "text"))
    dirty = found.select(F.col("id").alias("contaminated_id"))
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["contaminated_id"]), "left_anti")
