"""Groups of near-copies: documents linked by a Jaccard similarity of their five-word shingles.

Each distinct text gets a ProbMinHash sketch. A shingle with weight w, here one
plus the logarithm of its count, sends arrivals of a Poisson process with rate w
to random registers, and stops once its next arrival is later than every
register's earliest one. A register names the shingle that arrived first, so two
sketches agree in a register with the texts' probability Jaccard similarity.
A text that repeats a shingle gets a second sketch with all weights 1, so that it
also meets texts that hold the repeated passage once; without repeats the two
sketches are the same.
Bands of registers gather candidates into families. Within a family, a search
from text to text follows every link of the threshold or more, without writing
out the pairs: texts that share one of their rarest shingles are compared by
their full shingle sets. Families over FAMILY_BYTES are
cut into blocks, and every two blocks meet in a task of their own.

A text of fewer than five words has one shingle of all its words. Texts without
words, null included, are copies of each other. A group is named by its smallest
id; rows that share an id share its fate, and null ids form groups named null
only where nothing else belongs to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.shared import copied_if_small, cut, documents

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 20, 5
#: Text of a family that one task compares; larger ones are cut into blocks.
FAMILY_BYTES = 32_000_000


def sketch(shingles: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of `count` rows, given each row's distinct shingles and their weights."""
    first = np.full(count * registers, np.inf)
    winner = np.zeros(count * registers, np.uint64)
    live, time, state = np.arange(len(shingles)), np.zeros(len(shingles)), words.mix(shingles)
    while len(live):
        state = words.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weights[live]
        register = rows[live] * registers + (words.mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = shingles[live[won]]
        goes_on = time < first.reshape(count, registers).max(axis=1)[rows[live]]
        live, time, state = live[goes_on], time[goes_on], state[goes_on]
    return winner.reshape(count, registers)


def word_sequence(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each row's whole sequence of words."""
    step = 6364136223846793005
    total = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(words.mix(names) * words.powers(np.uint64(step), len(names)), out=total[1:])
    back = words.powers(np.uint64(pow(step, -1, 1 << 64)), len(names) + 1)
    return (total[bounds[1:]] - total[bounds[:-1]]) * back[bounds[:-1]]


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of every row's sketch."""
    bands = np.zeros((len(signature), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for step in range(BAND_REGISTERS):
        bands = words.mix(bands * np.uint64(3) + signature[:, step::BAND_REGISTERS])
    return bands


def sketches(part: pa.RecordBatch) -> pa.RecordBatch:
    """id, two hashes of the word sequence, and a hash for each band of the weighted and the plain sketch."""
    data, offsets = words.text_bytes(part.column("text"))
    starts, ends, bounds = words.spans(data, offsets)
    names = words.hashes(data, starts, ends)
    shingles, limits = words.windows(names, bounds, SHINGLE_WORDS)
    rows = np.repeat(np.arange(part.num_rows), np.diff(limits))
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1]))) if len(rows) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    times = np.diff(np.concatenate((at, [len(rows)])))
    shingles, rows = shingles[at], rows[at]
    repeats = np.zeros(part.num_rows, bool)
    repeats[rows[times > 1]] = True
    again = repeats[rows]
    weighted = band_hashes(sketch(shingles, 1 + np.log(times), rows, part.num_rows, BANDS * BAND_REGISTERS))
    plain = band_hashes(sketch(shingles[again], np.ones(again.sum()), rows[again], part.num_rows, BANDS * BAND_REGISTERS))
    bands = np.concatenate((weighted, plain), axis=1)
    kept = np.concatenate((np.ones(weighted.shape, bool), repeats[:, None] & (plain != weighted)), axis=1)
    keys = [word_sequence(names + np.uint64(salt), bounds).view(np.int64) for salt in (1, 2)]
    limits = np.concatenate(([0], np.cumsum(kept.sum(axis=1)))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(limits), pa.array(bands[kept].view(np.int64)))
    return pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, keys), lists], ["id", "key", "check", "bands"])


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from `starts` up to `ends`, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def rarest_first(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, numbered and sorted by how few of the texts have them, and the bounds of the texts."""
    names, bounds = words.word_hashes(texts)
    shingles, limits = words.windows(names, bounds, SHINGLE_WORDS)
    codes = np.unique(shingles, return_inverse=True)[1]
    count = int(codes.max(initial=0)) + 1
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(limits)) * count + codes)
    rows, codes = np.divmod(pairs, count)
    rank = np.empty(count, np.int64)
    rank[np.argsort(np.bincount(codes, minlength=count), kind="stable")] = np.arange(count)
    pairs = np.sort(rows * count + rank[codes])
    return pairs % count, np.searchsorted(pairs, np.arange(len(texts) + 1) * count)


def linked(texts: pa.Array, similarity: float = SIMILARITY) -> np.ndarray:
    """For each text the number of the first one that links of `similarity` or more lead to.

    Of two linked texts, each lacks at most a share of 1 - similarity of the other's
    shingles, so they have one of their rarest shingles in common. Partners are only
    looked for under those: what a whole family shares does not bring texts together.
    """
    codes, limits = rarest_first(texts)
    sizes = np.diff(limits)
    telling = np.minimum(sizes, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1)
    places = spread(limits[:-1], limits[:-1] + telling)
    order = np.argsort(codes[places], kind="stable")
    listed, owners = codes[places][order], np.repeat(np.arange(len(texts)), telling)[order]
    root, wasted = np.full(len(texts), -1), 0
    present = np.zeros(int(codes.max(initial=-1)) + 1, bool)
    for start in range(len(texts)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        while queue:
            if wasted > len(owners):  # most of what is looked up has its group
                open_rows = root[owners] < 0
                listed, owners, wasted = listed[open_rows], owners[open_rows], 0
            hub = queue.pop()
            own = codes[limits[hub] : limits[hub + 1]]
            rare = own[: telling[hub]]
            found = owners[spread(np.searchsorted(listed, rare), np.searchsorted(listed, rare, side="right"))]
            fresh = found[root[found] < 0]
            wasted += len(found) - len(fresh) + 1
            fresh = np.unique(fresh)
            fresh = fresh[np.minimum(sizes[fresh], len(own)) >= similarity * np.maximum(sizes[fresh], len(own)) - 1e-9]
            if not len(fresh):
                continue
            present[own] = True
            held = present[codes[spread(limits[fresh], limits[fresh + 1])]]
            present[own] = False
            shared = np.add.reduceat(held, np.cumsum(sizes[fresh]) - sizes[fresh], dtype=np.int64)
            near = fresh[shared >= similarity * (sizes[fresh] + len(own) - shared)]
            root[near] = start
            queue += near.tolist()
    return root


def components(edges: DataFrame) -> DataFrame:
    """The connected groups of (a, b) with comparable ids: node, root (the smallest node of its group).

    Every round hooks neighbours to the smallest node seen near them, until the
    edges are stars around their roots.
    """
    edges, before = cut(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a != b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = cut(small.where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def families(distinct: DataFrame) -> DataFrame:
    """Texts of (id, bands) that may have a near-copy: node, root of the family they share bands with."""
    bands = distinct.select("id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = bands.join(buckets, "band").select(F.col("id").alias("a"), F.col("low").alias("b"))
    stars = components(edges)
    return cut(stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct()))


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, family_bytes: int = FAMILY_BYTES) -> DataFrame:
    """Each row of (id, text) with its group: id, group_id (the smallest id of the group)."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield sketches(part)

    def compared(family: pa.Table) -> pa.Table:
        family = family.sort_by("id").combine_chunks()
        root = linked(family.column("text").combine_chunks(), similarity)
        ids = family.column("id")
        return pa.table({"a": ids, "b": ids.take(pa.array(root))})

    kind = dict(docs.dtypes)["id"]
    hashed = cut(docs.select("id", "text").mapInArrow(sketched, f"id {kind}, key long, check long, bands array<long>"))
    distinct = cut(hashed.groupBy("key", "check").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    family = copied_if_small(families(distinct.where("id is not null").select("id", "bands")), 24)

    members = docs.join(family, F.col("id") == F.col("node")).dropDuplicates(["id"]).select("root", "id", "text")
    sizes = members.groupBy("root").agg(F.ceil(F.sum(F.octet_length("text")) / family_bytes).cast("int").alias("blocks"))
    sizes = cut(sizes)
    blocks = F.greatest("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.join(copied_if_small(sizes, 24), "root").select("root", "id", "text", own.alias("own"), other.alias("other"))
    dealt = dealt.groupBy("root", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    links = cut(dealt.applyInArrow(compared, f"a {kind}, b {kind}"))
    if not sizes.where("blocks > 1").isEmpty():
        links = components(links).select(F.col("node").alias("a"), F.col("root").alias("b"))
    links = links.where("a != b").select(F.col("a").alias("own_id"), F.col("b").alias("linked_id"))
    named = distinct.select("key", "check", F.col("id").alias("own_id")).join(links, "own_id", "left")
    named = named.select("key", "check", F.coalesce("linked_id", "own_id").alias("group_id"))
    return hashed.select("id", "key", "check").join(named, ["key", "check"]).select("id", "group_id")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-copy group: doc_id, group_id, kept (one document of each group stays)."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    found = near_groups(docs)
    return found.select(F.col("id").alias("doc_id"), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of documents (doc_id, text, ...) that name their group of near-copies, so one document of each stays."""
    found = near_groups(docs.select(F.col("doc_id").alias("id"), "text"))
    copies = found.where(~F.col("id").eqNullSafe(F.col("group_id"))).select(F.col("id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["copy_id"]), "left_anti")
