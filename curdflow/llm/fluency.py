"""How well each document reads, by an n-gram model of trusted text.

The model has two levels, both interpolated with modified Kneser-Ney discounts.
The upper one holds the words of all trusted texts and grows with them. The lower
one spells a word, known or not, from n-grams of four symbols. A symbol is a
letter or a class of characters; the letters of a word that repeats the one
before it count as signs, and it is no word, so that stuttered text does not read
like prose.

There are at most SYMBOLS**4 n-grams and HEAD words with at least one in HEAD of
all trusted words, which bounds what every scoring task gets. All other words of
the documents meet their counts in a join, sharded by word. A trusted document is
scored without its own words, so that it sets no limit that others cannot reach.

A document's perplexity is shrunk towards the trusted mean by PRIOR symbols, so
that short texts are not judged by a few letters. A document is kept when its
perplexity is at most its language's limit: a high quantile of the trusted
documents in that language, with a slack that shrinks with the root of their
number, or of all trusted ones where the language has none. Null and empty texts have the mean perplexity and stay. If
no text is trusted, all documents stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.shared import copied_if_small, cut, documents

SYMBOLS, ORDER = 32, 4
HEAD = 1 << 20
PRIOR = 100
QUANTILE = 0.995
SLACK = 1.02

_FOREIGN, _CAPITAL, _DIGIT, _SPACE, _STOP, _SIGN = range(26, 32)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[97:123] = np.arange(26)
_KIND[128:] = _FOREIGN
_KIND[65:91] = _CAPITAL
_KIND[48:58] = _DIGIT
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[[ord(sign) for sign in ".,;:?'\"()-"]] = _STOP


class Reading(NamedTuple):
    """Texts as the model reads them: n-grams by symbol, and words with their row and their first and last symbol."""

    grams: np.ndarray
    limits: np.ndarray
    names: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def read(texts: pa.Array) -> Reading:
    """The number of each symbol's n-gram with the three symbols before it, the row bounds in them, and the words."""
    data, offsets = words.text_bytes(texts)
    starts, ends, bounds = words.spans(data, offsets)
    names = words.hashes(data, starts, ends, words.EXACT_CODES[0])
    again = np.concatenate(([False], names[1:] == names[:-1])) if len(names) else np.zeros(0, bool)
    again[bounds[:-1][bounds[:-1] < len(names)]] = False
    kinds = _KIND[data]
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts[again]] += 1
    marks[ends[again]] -= 1
    kinds[np.cumsum(marks[:-1], dtype=np.int8) > 0] = _SIGN
    whole = np.flatnonzero((data & 0xC0) != 0x80)
    limits = np.searchsorted(whole, offsets)
    kinds = kinds[whole].astype(np.int32)
    grams = kinds.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(kinds), _SPACE, np.int32)
        earlier[back:] = kinds[:-back] if len(kinds) > back else kinds[:0]
        heads = limits[:-1, None] + np.arange(back)
        earlier[heads[heads < np.minimum(limits[1:], len(kinds))[:, None]]] = _SPACE
        grams += earlier * SYMBOLS**back
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first, stop = np.searchsorted(whole, starts), np.searchsorted(whole, ends)
    return Reading(grams, limits, names.view(np.int64)[~again], rows[~again], first[~again], stop[~again])


def discounts(times: list[int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, given how many n-grams occur 1, 2, 3 and 4 times."""
    times = [max(1, int(number)) for number in times]
    share = times[0] / (times[0] + 2 * times[1])
    return [min(k - 0.05, max(0.1, k - (k + 1) * share * times[k] / times[k - 1])) for k in range(1, 4)]


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The interpolated modified Kneser-Ney probability of every n-gram's last symbol after the others."""
    levels = [counts.reshape((SYMBOLS,) * ORDER).astype(np.float64)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0).astype(np.float64))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        cuts = discounts([(level == k).sum() for k in range(1, 5)])
        discount = np.select([level == 0, level == 1, level == 2], [0, *cuts[:2]], cuts[2])
        total = level.sum(axis=-1, keepdims=True)
        seen = total > 0
        total = np.where(seen, total, 1)
        chance = np.where(seen, (level - discount) / total + discount.sum(axis=-1, keepdims=True) / total * chance, chance)
    return chance.ravel()


class Model(NamedTuple):
    """What every scoring task gets; `head` and `head_counts` are the frequent words, sorted by name."""

    spelling: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    cuts: np.ndarray
    total: int
    unknown: float

    def gain(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """By how much a word's count raises its log-probability over that of spelling it as an unknown word."""
        known = count > 0
        share = (count - self.cuts[np.minimum(count, 3)])[known] / self.total
        gains = np.zeros(len(count))
        gains[known] = np.logaddexp(0, np.log(share) - np.log(self.unknown) - spelled[known])
        return gains


def trusted_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram (is_word false) and each word stands in the texts: is_word, name, count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(is_word: bool, names: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            flags = pa.array(np.full(len(names), is_word))
            return pa.RecordBatch.from_arrays([flags, pa.array(names), pa.array(counts)], ["is_word", "name", "count"])

        grams = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for part in words.slices(batch, "text"):
                reading = read(part.column("text"))
                grams += np.bincount(reading.grams, minlength=len(grams))
                yield rows(True, *np.unique(reading.names, return_counts=True))
        found = np.flatnonzero(grams)
        yield rows(False, found, grams[found])

    counts = texts.select("text").mapInArrow(counted, "is_word boolean, name long, count long")
    return counts.groupBy("is_word", "name").agg(F.sum("count").alias("count"))


def trusted_model(counts: DataFrame) -> Model:
    """The part of the model whose size is bounded, from the counts of trusted text."""
    grams = counts.where("not is_word").toArrow()
    table = np.zeros(SYMBOLS**ORDER)
    table[grams.column("name").to_numpy()] = grams.column("count").to_numpy()
    spelling = np.log(kneser_ney(table)).astype(np.float32)
    of_words = counts.where("is_word")
    times = [F.count_if(F.col("count") == k) for k in range(1, 5)]
    total, different, *times = of_words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), *times).first()
    cuts = discounts(times)
    taken = cuts[0] * times[0] + cuts[1] * times[1] + cuts[2] * (different - times[0] - times[1])
    head = of_words.where(F.col("count") * HEAD >= total).select("name", "count").toArrow().sort_by("name")
    names, frequent = (head.column(name).to_numpy() for name in ("name", "count"))
    return Model(spelling, names, frequent, np.array([0, *cuts]), max(total, 1), taken / total if total else 1.0)


def perplexities(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `docs` (with good, text) without text, with loss (minus the log-probability) and symbols of their text.

    The model is that of `texts`, which are the good rows of `docs`.
    """
    counts = cut(trusted_counts(texts))
    shared = docs.sparkSession.sparkContext.broadcast(trusted_model(counts))
    names = [name for name in docs.columns if name != "text"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in words.slices(batch, "text"):
                reading, size = read(part.column("text")), part.num_rows
                total = np.concatenate(([0.0], np.cumsum(model.spelling[reading.grams], dtype=np.float64)))
                loss = total[reading.limits[:-1]] - total[reading.limits[1:]]
                loss -= np.log(model.unknown) * np.bincount(reading.rows, minlength=size)
                places = words.mix(reading.names.view(np.uint64) + words.mix(reading.rows.astype(np.uint64)))
                _, one, which, times = np.unique(places, return_index=True, return_inverse=True, return_counts=True)
                order = np.argsort(reading.rows[one], kind="stable")
                spelled = np.bincount(which, total[reading.stop] - total[reading.first], len(one))[order] / times[order]
                word, row, times = reading.names[one][order], reading.rows[one][order], times[order]
                at = np.searchsorted(model.head, word)
                frequent = np.append(model.head, 0)[at] == word
                frequent &= at < len(model.head)
                good = part.column("good").to_numpy(zero_copy_only=False)
                count = model.head_counts[at[frequent]] - times[frequent] * good[row[frequent]]
                loss -= np.bincount(row[frequent], times[frequent] * model.gain(count, spelled[frequent]), size)
                rare = ~frequent
                bounds = pa.array(np.searchsorted(row[rare], np.arange(size + 1)).astype(np.int32))
                lists = [
                    pa.ListArray.from_arrays(bounds, pa.array(values[rare].astype(kind)))
                    for values, kind in ((word, np.int64), (times, np.int32), (spelled, np.float32))
                ]
                columns = [part.column(name) for name in names] + [pa.array(loss), pa.array(np.diff(reading.limits)), *lists]
                yield pa.RecordBatch.from_arrays(columns, [*names, "loss", "symbols", "word", "times", "spelled"])

    def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, times, spelled = (batch.column(name).to_numpy() for name in ("count", "times", "spelled"))
            gain = times * shared.value.gain(count, spelled.astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(gain)], ["row", "gain"])

    kinds = dict(docs.dtypes)
    schema = ", ".join(f"{name} {kinds[name]}" for name in names) + ", loss double, symbols long"
    scores = cut(docs.mapInArrow(scored, schema + ", word array<long>, times array<int>, spelled array<float>"))
    scores = scores.withColumn("row", F.monotonically_increasing_id())
    rare = scores.select("row", "good", F.inline(F.arrays_zip("word", "times", "spelled")))
    met = rare.join(counts.where("is_word").select(F.col("name").alias("word"), "count"), "word")
    others = F.col("count") - F.when(F.col("good"), F.col("times")).otherwise(0)
    gains = met.select("row", others.alias("count"), "times", "spelled").mapInArrow(gained, "row long, gain double")
    gains = gains.groupBy("row").agg(F.sum("gain").alias("gain"))
    loss = F.col("loss") - F.coalesce("gain", F.lit(0.0))
    return scores.drop("word", "times", "spelled").join(gains, "row", "left").select(*names, loss.alias("loss"), "symbols")


def fluency(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each row of (id, text, lang) with perplexity, its language's limit, and kept; `trusted` holds ids of good documents."""
    good = trusted.select(F.col("id").alias("good_id"), F.lit(True).alias("good")).where("good_id is not null").distinct()
    marked = docs.select("id", "text", "lang").join(copied_if_small(good, 16), F.col("id") == F.col("good_id"), "left")
    marked = marked.select("id", "text", "lang", F.coalesce("good", F.lit(False)).alias("good"))
    scores = cut(perplexities(marked, marked.where("good")))
    mean = scores.where("good").agg(F.sum("loss") / F.sum("symbols")).first()[0]
    shrunk = F.exp((F.col("loss") + PRIOR * F.lit(mean or 0.0)) / (F.col("symbols") + PRIOR))
    scores = scores.withColumn("perplexity", shrunk)
    slack = SLACK + 1 / F.sqrt(F.greatest(F.count("*"), F.lit(1)))
    limit = (slack * F.percentile_approx("perplexity", QUANTILE, 10_000)).alias("own_limit")
    general = scores.where("good").agg(limit).first()[0]
    limits = scores.where("good").groupBy(F.col("lang").alias("own_lang")).agg(limit)
    own = F.coalesce("own_limit", F.lit(general), F.lit(float("inf")))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("own_lang")), "left").select(
        "id", "lang", "perplexity", own.alias("perplexity_limit"), (F.col("perplexity") <= own).alias("kept")
    )


def fluency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under the model of the texts labelled good, and whether it is kept."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text", "lang")
    return fluency(docs, labelled_good(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def labelled_good(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of documents whose quality label is 1."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select(F.col("doc_id").alias("id"))


def without_poor_text(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of documents (doc_id, text, lang, ...) that read like the trusted ones."""
    found = fluency(docs.select(F.col("doc_id").alias("id"), "text", "lang"), trusted)
    poor = found.groupBy(F.col("id").alias("poor_id")).agg(F.bool_or("kept").alias("kept")).where("not kept")
    poor = copied_if_small(cut(poor), 16)
    return docs.join(poor, docs["doc_id"].eqNullSafe(poor["poor_id"]), "left_anti")
