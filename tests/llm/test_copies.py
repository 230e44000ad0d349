"""Exact and near copies against plain versions."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curdflow.llm.exact_copies import build_index, find_copies, grown_directory, leaf, sha256
from curdflow.llm.near_copies import components, linked, near_groups, without_near_copies
from curdflow.session import new_work_dir
from plain import documents, keyed, prose, rows, words

TEXTS = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "é"), (7, "a"), (8, "bb"), (8, "bb"), (None, "a"), (None, "lone"), (9, "x" * 300_000)]


@pytest.mark.parametrize("key", [sha256, lambda text: F.char_length(text).cast("string")], ids=["digest", "colliding"])
def test_exact_groups(spark, key):
    docs = keyed(spark, TEXTS * 3)
    groups = {}
    for i, text in TEXTS * 3:
        groups.setdefault(text or "", []).append(i)
    expected = [(i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""])) for i, t in TEXTS * 3]
    index = build_index(docs, new_work_dir(spark, "test-index"), key, capacity=2)
    assert rows(find_copies(docs, index, key).select("id", "keep_id", "group_size")) == sorted(expected, key=repr)


def test_exact_groups_of_no_rows(spark):
    docs = keyed(spark, TEXTS).limit(0)
    assert find_copies(docs, build_index(docs, new_work_dir(spark, "test-index"))).count() == 0


def test_directory_doubles_until_buckets_fit(spark):
    keys = spark.range(1000).select(F.col("id").cast("string").alias("key"))
    for capacity in (1000, 300, 7):
        directory, bits = grown_directory(keys, new_work_dir(spark, "test-slots"), capacity)
        placed = keys.select(leaf(F.col("key"), bits).alias("leaf")).join(directory, "leaf")
        sizes = {row["bucket"]: row["count"] for row in placed.groupBy("bucket").count().collect()}
        assert sum(sizes.values()) == 1000 and max(sizes.values()) <= capacity
        # A bucket was split only because it was full: it and its other half do not fit together.
        below = {b: sum(n for other, n in sizes.items() if bin(other).startswith(bin(b >> 1))) for b in sizes if b > 1}
        assert all(n > capacity for n in below.values())


def near_copies(texts):
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts for w in [words(t)]}
    root = {i: i for i in shingles}
    for _ in root:
        for a in shingles:
            for b in shingles:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("family_bytes", [32_000_000, 2_000], ids=["whole", "blocks"])
def test_near_groups(spark, family_bytes):
    texts, base = [(0, None), (1, ""), (2, " . "), (3, "one two"), (4, "One, two!"), (5, "one three")], prose(1, 120).split()
    for i in range(12):  # each differs from the one before in two more words
        base = base[: 9 * i] + [f"new{i}", f"other{i}"] + base[9 * i + 2 :]
        texts.append((10 + i, " ".join(base)))
    texts += [(40 + i, prose(50 + i, 80)) for i in range(5)] + [(60, prose(50, 80)), (60, prose(50, 80))]
    found = near_groups(keyed(spark, texts), family_bytes=family_bytes)
    assert dict(rows(found)) == near_copies(texts) and found.count() == len(texts)


def test_repeated_passages_do_not_hide_near_copies(spark):
    texts = []
    for i in range(12):
        own = prose(i, 120, 100_000).split()
        texts += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(own + own[:40] * 60))]
    found = dict(rows(near_groups(keyed(spark, texts))))
    assert found == near_copies(texts) == {i: i // 2 * 2 for i in range(24)}


def test_links_among_texts_that_share_a_template():
    template, texts = prose(7, 100, 100_000), []
    for i in range(4000):
        texts.append(template + " " + prose(100 + i // 2, 100, 100_000) + (" more" if i % 2 else ""))
    began = time.monotonic()
    assert linked(pa.array(texts)).tolist() == [i // 2 * 2 for i in range(4000)]
    assert time.monotonic() - began < 20


def test_links_equal_those_of_all_pairs():
    draw = random.Random(5)
    for _ in range(60):
        base = [prose(draw.randrange(10**6), 40, 30).split() for _ in range(3)]
        texts = []
        for i in range(25):
            own = list(draw.choice(base))[: draw.choice([2, 5, 9, 25, 40])]
            for _ in range(draw.randrange(3)):
                own[draw.randrange(len(own))] = "new"
            texts.append((i, " ".join(own)))
        assert dict(enumerate(linked(pa.array([text for _, text in texts])).tolist())) == near_copies(texts)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(3, prose(1, 50)), (2, prose(1, 50)), (5, prose(2, 50)), (None, prose(3, 50))])
    docs = docs.withColumn("id", F.lit(1)).withColumn("key", F.lit("k"))
    left = without_near_copies(docs)
    assert left.columns == docs.columns and [r[0] for r in rows(left.select("doc_id"))] == [2, 5, None]
    assert without_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id a", "id - 1 b")
    assert rows(components(edges)) == [(i, 0) for i in sorted(range(1, 60), key=lambda i: repr((i, 0)))]
