"""Text filters keep further columns, whatever their names."""

from pyspark.sql import functions as F

from curdflow.llm.decontaminate import without_contaminated
from curdflow.llm.fluency import without_poor_text
from curdflow.llm.near_copies import without_near_copies
from curdflow.llm.repeated_lines import without_repeated_lines
from plain import documents, prose


def test_further_columns_stay(spark):
    docs = documents(spark, [(i, prose(i, 40)) for i in range(30)] + [(None, None)])
    for name in ("id", "poor_id", "cut_id", "cut_lines", "copy_id", "contaminated_id", "kept"):
        docs = docs.withColumn(name, F.lit(7))
    items = spark.createDataFrame([(1, prose(3, 40))], "item_id long, text string")
    trusted = docs.select(F.col("doc_id").alias("id"))
    results = {
        "poor text": (without_poor_text(docs, trusted), 31),
        "lines": (without_repeated_lines(docs), 31),
        "copies": (without_near_copies(docs), 31),
        "benchmark": (without_contaminated(docs, items), 30),
    }
    for name, (left, count) in results.items():
        assert left.columns == docs.columns and left.where("id = 7 and kept = 7").count() == count, name
