"""The strongest collocations of each language: phrases whose words stand together more often than apart.

Texts are cut into pieces at `. , ; : ! ?` and line breaks, and pieces into words at spaces and tabs; A to Z count as small
letters. Of a language's n words, a phrase of 2 to LONGEST words stands f(phrase) times within pieces, overlaps included, and is
a candidate from LEAST on. Cut in two parts that stand l and r times, it scores floor(1000 f n / (l r)), and its weakest cut
counts, the earliest of equals. A candidate goes if a longer one around it stands as often.

The search grows phrases from their beginnings and opens the most promising first. A phrase stands no more often than its last
part, so none that begins with a word standing f times can pass 1000 n / f, nor can one that ends with it. Thus rare words
have the highest bounds. Each round counts all phrases between words of a frontier of rare words, and the score then in last
wanted place tells which words can still matter. A language is settled once no word beyond the frontier can reach that score,
ties included. Languages with fewer phrases than wanted open all their words.

What a task sees of the words and pairs that stand LEAST times is a bit map of fixed size. It may let others through, but never
holds one back, and all counts are taken over the whole corpus.

Null texts have no words, and a null language counts as `und`. Rows may repeat and ids are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.llm import words
from curdflow.llm.shared import cut, documents
from curdflow.session import literal_rows

LEAST = 100
LONGEST = 5
WANTED = 2000
#: Bits of a map of hashes; it takes 4 MB.
BITS = 1 << 25

_bytes = np.arange(256)
_CUT = np.isin(_bytes, [*b".,;:!?", *range(10, 14)])
_IN_WORD = ~_CUT & ~np.isin(_bytes, [9, 32])
_LIMITS = T.StructType().add("lang", "string").add("n", "long").add("frontier", "long")
_LOWEST = T.StructType().add("lang", "string").add("lowest", "long")
_RESULT = T.StructType().add("lang", "string").add("rank", "long").add("phrase", "string")
for _name in ("a", "l", "r", "n", "score"):
    _RESULT = _RESULT.add(_name, "long")
_PARTS = [f"w{number}" for number in range(1, LONGEST + 1)]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A name for two words, or a phrase and a word, in this order."""
    return words.mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def piece_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, tuple]:
    """The name of each word of a batch of (lang, text), which differs between languages; its piece; bytes, starts, ends, rows."""
    data, offsets = words.text_bytes(part.column("text"))
    starts, ends, bounds = words.spans(data, offsets, _IN_WORD)
    rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    lang = part.column("lang").dictionary_encode()
    salt = words.hashes(*_whole(lang.dictionary), words.EXACT_CODES[0])
    names = _joined(salt[lang.indices.to_numpy(zero_copy_only=False)][rows], words.hashes(data, starts, ends))
    return names, np.cumsum(_CUT[data])[starts] + rows, (data, starts, ends, rows)


def _whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(texts)
    return data, offsets[:-1], offsets[1:]


def _mapped(docs: DataFrame, found: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What `found` returns for each slice of the rows (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield from found(part)

    return docs.mapInArrow(run, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, name, word and f of every word of (lang, text)."""

    def found(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, _, (data, starts, ends, rows) = piece_words(part)
        name, first, count = np.unique(names, return_index=True, return_counts=True)
        length = ends[first] - starts[first]
        bounds = np.concatenate(([0], np.cumsum(length)))
        letters = words.LOWER[data[np.arange(bounds[-1]) + np.repeat(starts[first] - bounds[:-1], length)]]
        word = pa.Array.from_buffers(pa.string(), len(name), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])
        lang = part.column("lang").take(pa.array(rows[first]))
        yield pa.RecordBatch.from_arrays([lang, pa.array(name.view(np.int64)), word, pa.array(count)], ["lang", "name", "word", "f"])

    rows = _mapped(docs, found, "lang string, name long, word string, f long")
    return rows.groupBy("lang", "name", "word").agg(F.sum("f").alias("f"))


def _place(names: np.ndarray) -> np.ndarray:
    return names & np.uint64(BITS - 1)


def bit_map(phrases: DataFrame) -> np.ndarray:
    """A map of the names of words (w1) or pairs (w1, w2), BITS bits long however many there are."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [column.to_numpy().view(np.uint64) for column in batch.columns]
            place = _place(reduce(_joined, names))
            bits = np.uint64(1) << (place & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])

    parts = phrases.mapInArrow(found, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.uint64)
    out[parts.column("at").to_numpy()] = parts.column("bits").to_numpy().view(np.uint64)
    return out


def _held(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = _place(names)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _tally(names: np.ndarray, at: np.ndarray, size: int) -> pa.RecordBatch:
    """The phrases of `size` words from the given places, each once with its count; what follows their last word is 0."""
    keys = reduce(_joined, [names[at + step] for step in range(size)]) if len(at) else names[:0]
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    columns = [pa.array(names[at[first] + step].view(np.int64)) for step in range(size)]
    columns += [pa.array(np.zeros(len(first), np.int64))] * (LONGEST - size)
    return pa.RecordBatch.from_arrays([*columns, pa.array(count)], [*_PARTS, "f"])


def _counted(docs: DataFrame, found: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The phrases that stand LEAST times in all: w1 to w5 and f."""
    rows = _mapped(docs, found, ", ".join(f"{part} long" for part in [*_PARTS, "f"]))
    return rows.groupBy(*_PARTS).agg(F.sum("f").alias("f")).where(F.col("f") >= LEAST)


def pair_counts(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Pairs of words that stand LEAST times, given the words that do.

    Most pairs are rare, so all are first counted by one short name each; only those whose name is frequent are then counted
    with their words.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast(bit_map(frequent.select("name")))

    def pairs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, piece, _ = piece_words(part)
        good = _held(known.value, names)
        at = np.flatnonzero(good[:-1] & good[1:] & (piece[:-1] == piece[1:]))
        return names, at, _joined(names[at], names[at + 1])

    def named(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        name, count = np.unique(pairs(part)[2], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(count)], ["name", "f"])

    counted = _mapped(docs, named, "name long, f long").groupBy("name").agg(F.sum("f").alias("f"))
    often = context.broadcast(bit_map(counted.where(F.col("f") >= LEAST).select("name")))

    def found(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, at, name = pairs(part)
        yield _tally(names, at[_held(often.value, name)], 2)

    return _counted(docs, found)


def longer_counts(docs: DataFrame, pairs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Phrases of 3 to LONGEST words that stand LEAST times and begin or end with a word of the frontier."""
    context = docs.sparkSession.sparkContext
    known, open_words = context.broadcast(bit_map(pairs.select("w1", "w2"))), context.broadcast(bit_map(frontier.select("name")))

    def found(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, piece, _ = piece_words(part)
        opened = _held(open_words.value, names)
        pair = _held(known.value, _joined(names[:-1], names[1:])) & (piece[:-1] == piece[1:])
        good = pair
        for size in range(3, LONGEST + 1):
            good = good[:-1] & pair[size - 2 :]
            count = len(good)
            yield _tally(names, np.flatnonzero(good & (opened[:count] | opened[size - 1 : size - 1 + count])), size)

    return _counted(docs, found)


def _phrase(rows: DataFrame) -> DataFrame:
    return rows.select(F.array_remove(F.array(*_PARTS), 0).alias("phrase"), "f")


def survivors(frequent: DataFrame, phrases: DataFrame, limits: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the candidates between words of the frontier that no longer one covers.

    `limits` gives n and the frontier of each language: the most that its words stand.
    """
    counts = frequent.select(F.array("name").alias("phrase"), "f").unionByName(phrases)
    ends = frequent.select("lang", "name", "f").join(limits, "lang").where("f <= frontier")
    first = ends.select("lang", "n", F.col("name").alias("first"))
    rows = phrases.withColumnRenamed("f", "a").withColumn("first", F.col("phrase")[0]).withColumn("last", F.element_at("phrase", -1))
    rows = rows.join(first, "first").join(ends.select(F.col("name").alias("last")), "last").drop("first", "last")
    inner = F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))
    around = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "f")
    around = around.groupBy("phrase").agg(F.max("f").alias("around"))
    rows = rows.join(around, "phrase", "left").where("around is null or around < a").drop("around")
    cuts = rows.withColumn("k", F.explode(F.expr("sequence(1, size(phrase) - 1)")))
    cuts = cuts.withColumn("left", F.expr("slice(phrase, 1, k)")).withColumn("right", F.expr("slice(phrase, k + 1, size(phrase))"))
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("f").alias("r")), "right")
    big = {name: f"cast({name} as decimal(16, 0))" for name in "anlr"}
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {big['a']} * {big['n']}) div ({big['l']} * {big['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top(rows: DataFrame, order: list[Column], salt: Column) -> DataFrame:
    """The first WANTED rows of each language, with their rank; large languages are thinned in parts first."""
    part = rows.withColumn("part", F.pmod(salt, F.lit(64)))
    part = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    kept = part.where(F.col("rank") <= WANTED).drop("part")
    return kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= WANTED)


def last_scores(scored: DataFrame) -> dict[str, int]:
    """The score in last wanted place of each language that has so many."""
    best = top(scored.select("lang", "phrase", "score"), [F.desc("score")], F.xxhash64("phrase"))
    return {row["lang"]: row["score"] for row in best.where(F.col("rank") == WANTED).collect()}


def spelled(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows with their phrases in words."""
    parts = rows.select(F.col("phrase").alias("names")).select("names", F.posexplode("names").alias("at", "name"))
    parts = parts.join(frequent.select("name", "word"), "name")
    texts = parts.groupBy("names").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    texts = texts.select(F.col("names").alias("phrase"), F.array_join("words.word", " ").alias("text"))
    return rows.join(texts, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def collocations(docs: DataFrame) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the first WANTED phrases of each language of (lang, text).

    They are ordered by score and a, both descending, then by the bytes of the phrase.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = cut(word_counts(docs))
    totals = {row["lang"]: row["n"] for row in every.groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    frequent = cut(every.where(F.col("f") >= LEAST))
    pairs = cut(pair_counts(docs, frequent))
    everything = max(totals.values(), default=0)

    def table(frontier: dict[str, int]) -> DataFrame:
        return literal_rows(spark, [(lang, totals[lang], most) for lang, most in frontier.items()], _LIMITS)

    # The pairs' own scores, though some of them may be covered, tell where to begin.
    begin = last_scores(survivors(frequent, _phrase(pairs), table(dict.fromkeys(totals, everything)))) if totals else {}
    frontier = {lang: 1000 * n // begin[lang] if begin.get(lang) else everything for lang, n in totals.items()}
    found = []
    while frontier:
        limits = table(frontier)
        opened = frequent.join(limits, "lang").where("f <= frontier")
        longer = cut(longer_counts(docs.where(F.col("lang").isin(list(frontier))), pairs, opened))
        scored = cut(survivors(frequent, _phrase(pairs.unionByName(longer)), limits))
        last = last_scores(scored)
        # Beyond the frontier no phrase passes 1000 n / (frontier + 1).
        ahead = {lang: 1000 * totals[lang] // last[lang] if last.get(lang) else everything for lang in frontier}
        done = {lang: last.get(lang, 0) for lang in frontier if ahead[lang] <= frontier[lang]}
        lowest = literal_rows(spark, list(done.items()), _LOWEST)
        found.append(scored.join(lowest, "lang").where("score >= lowest").drop("lowest"))
        frontier = {lang: most for lang, most in ahead.items() if lang not in done}
    if not found:
        return literal_rows(spark, [], _RESULT)
    best = spelled(reduce(DataFrame.unionByName, found), frequent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top(best, order, F.xxhash64("phrase")).select([F.col(field.name).cast(field.dataType) for field in _RESULT])


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(documents(spark, tables_dir))
