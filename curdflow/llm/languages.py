"""The language of a text, by cross-parsing it with labelled text of each language.

Each language is learned from a sample of its labelled texts, turned into a suffix automaton. A text is cut into phrases,
each the longest stretch from where the last one ended that the sample contains: the fewer phrases, the closer the text is to
the language. A phrase costs the logarithm of the sample's size, so that languages with little labelled text count alike, and
the language with the lowest cost wins; ties go to the first in order of name.

Capitals A to Z count as small letters, and what stands between letters as one space. Phrases also end every BLOCK symbols,
which lets all parts of a text be parsed at once. Null texts, texts without a letter, and all texts where nothing was labelled
have the language `und` and score 0. Labelled rows with a null language or without a letter teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.shared import documents
from curdflow.llm.suffixes import suffix_automaton

UNKNOWN = "und"
#: The sample of a language: the most labelled texts, and characters of each.
TEXTS, PIECE = 1000, 100
#: Symbols of all samples together, shared out equally, and the most of one language.
ALL_SYMBOLS, SYMBOLS = 400_000, 100_000
BLOCK = 64

_SPACE = 32
_bytes = np.arange(256)
_SYMBOL = np.where((words.LOWER >= 97) & (words.LOWER <= 122) | (_bytes >= 128), words.LOWER, _SPACE).astype(np.uint8)


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts, with runs of spaces as one, and the bounds of the texts in them."""
    out = _SYMBOL[data]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != _SPACE) | (out[:-1] != _SPACE)
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def learn(labelled: DataFrame) -> list[tuple[str, str]]:
    """Each language of (id, text, lang), by name, with a sample of its text of bounded size.

    The sample takes PIECE characters, from a place chosen by hash, of about TEXTS texts chosen likewise.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = labelled.groupBy("lang").agg((F.lit(2.0 * TEXTS) / F.count(F.lit(1))).alias("share"))
    rows = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.char_length("text") - PIECE, F.lit(0)) + 1).cast("int") + 1
    pieces = rows.select("lang", F.substring("text", start, F.lit(PIECE)).alias("piece")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    pieces = pieces.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TEXTS)
    samples = pieces.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("piece")), " ").alias("sample"))
    return sorted((row["lang"], row["sample"]) for row in samples.collect())


@lru_cache(maxsize=1)
def parser(samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automata of all samples as one table of moves.

    Returns the column of each symbol, the table, and each language's first row and cost of a phrase. An entry is twice the
    place in the table of the next state's row, plus 1 if the move ends a phrase and begins the next with this symbol.
    """
    limit = min(SYMBOLS, ALL_SYMBOLS // max(1, len(samples)))
    texts = []
    for sample in samples:
        data = np.frombuffer(sample.encode(), np.uint8)
        texts.append(symbols(data, np.array([0, len(data)]))[0][:limit])
    known = np.unique(np.concatenate([*texts, np.array([_SPACE], np.uint8)]))
    column = np.zeros(256, np.int64)
    column[known] = np.arange(1, len(known) + 1)
    width, parts, first, at = len(known) + 1, [], [], 0
    for text in texts:
        moves = suffix_automaton(column[text].tolist())[0]
        counts = np.fromiter(map(len, moves), np.int64, len(moves))
        total = int(counts.sum())
        codes = np.fromiter((code for move in moves for code in move), np.int64, total)
        states = np.fromiter((state for move in moves for state in move.values()), np.int64, total)
        # A symbol that the sample lacks is a phrase of its own, after which the next begins at state 0.
        table = np.full((len(moves), width), at * 2 * width + 1, np.int32)
        table[:, codes[: counts[0]]] = (at + states[: counts[0]]) * 2 * width + 1
        table[np.repeat(np.arange(len(moves)), counts), codes] = (at + states) * 2 * width
        parts.append(table)
        first.append(at * 2 * width)
        at += len(moves)
    cost = np.log2(np.array([len(text) for text in texts]) + 2.0)
    return column, np.concatenate(parts).ravel(), np.array(first, np.int32), cost


def costs(data: np.ndarray, offsets: np.ndarray, samples: tuple[str, ...]) -> np.ndarray:
    """The cost of each text (row) in each language (column)."""
    column, table, first, cost = parser(samples)
    text, bounds = symbols(data, offsets)
    codes = column[text]
    blocks = -(-np.diff(bounds) // BLOCK)
    row = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = bounds[row] + number * BLOCK
    length = np.minimum(bounds[row + 1] - start, BLOCK)
    # Longest blocks first: those still being parsed at a step are then the first ones.
    order = np.argsort(-length, kind="stable")
    start, live = start[order], np.searchsorted(-length[order], -np.arange(BLOCK), side="left")
    state = np.repeat(first[:, None], len(row), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for step in range(BLOCK if len(row) else 0):
        count = live[step]
        if not count:
            break
        now = state[:, :count]
        now[:] = table[(now >> 1) + codes[start[:count] + step]]
        phrases[:, :count] += now & 1
    out = np.zeros((len(first), len(blocks)))
    for language, found in enumerate(phrases):
        out[language] = np.bincount(row[order], found, len(blocks)) * cost[language]
    return out.T


def identify(docs: DataFrame, learned: list[tuple[str, str]]) -> DataFrame:
    """id, lang_pred and score of every row of (id, text).

    The score is the share that the runner-up has in the costs of the two best languages: from 0.5, where they tie, towards 1.
    It is 1 if there is only one language.
    """
    names, samples = [name for name, _ in learned], tuple(sample for _, sample in learned)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = costs(*words.text_bytes(part.column("text")), samples)
                best = found.argmin(axis=1)
                lowest = np.sort(found, axis=1)
                runner_up = lowest[:, 1] / np.maximum(lowest[:, 0] + lowest[:, 1], 1e-9) if len(names) > 1 else np.ones(len(best))
                columns = [part.column("id"), pa.array(names).take(pa.array(best)), pa.array(runner_up), part.column("letters")]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "letters"])

    rows = docs.select("id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    if not names:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(judged, f"id {kind}, lang_pred string, score double, letters boolean")
    known = F.col("letters")
    return found.select(
        "id",
        F.when(known, F.col("lang_pred")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(F.lit(0.0)).alias("score"),
    )


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text", "lang", held_out.alias("held_out"))
    found = identify(docs.select("id", "text"), learn(docs.where(~F.col("held_out"))))
    # A function of the id, so no join is needed to give it back.
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
