"""Runs of lines that repeat across or within documents; later copies are deleted.

The lines of a document form a sequence of line names. Prefix doubling names
every run of 1, 2, 4, ... lines from the names of its halves, and two
overlapping runs of a power of two name a run of any length. For each line, the
shortest run from it, and the shortest run up to it, with `min_words` words are
the prefixes that count. Suffixes that share such a prefix form an interval of
the suffix order; its first member, by id and line, keeps its lines, and the
others lose theirs. The overlapping prefixes of one repeated passage join up to
the maximal repeated run.

Lines are compared without the white space around them, and blank lines are
passed over and stay. Null text has no lines. Rows that share an id are one
document: none loses lines because of the other. A null id sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.shared import cut, documents

#: A repeated run with fewer words stays.
MIN_WORDS = 8

_BLANK = np.isin(np.arange(256), [9, 11, 12, 13, 32])
_NOT_BREAK = np.arange(256) != 10


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line that is not blank, without white space around it; its row; its number in the row."""
    inked = np.flatnonzero(~_BLANK[data] & _NOT_BREAK[data])
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    rows = np.searchsorted(offsets, inked, side="right") - 1
    line = breaks[inked] + rows
    new = np.concatenate(([True], line[1:] != line[:-1])) if len(line) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(line)])) - 1 if len(first) else first
    row = rows[first]
    return inked[first], inked[last] + 1, row, breaks[inked[first]] - breaks[offsets[row]]


def run_names(names: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A name for each run of `length` lines from `first`, by prefix doubling over the line names."""
    out, size = np.zeros(len(first), np.uint64), 1
    while len(first):
        here = (length >= size) & (length < 2 * size)
        second = first[here] + length[here] - size
        out[here] = words.mix(names[first[here]] * np.uint64(3) + words.mix(names[second] + length[here].astype(np.uint64)))
        if not (length >= 2 * size).any():
            break
        names = np.concatenate((words.mix(names[:-size] * np.uint64(5) + words.mix(names[size:])), names[-size:]))
        size *= 2
    return out


def counted_runs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, first line, last line and two names of the shortest runs with `min_words` words from and up to each line."""
    data, offsets = words.text_bytes(texts)
    starts, ends, row, line = line_spans(data, offsets)
    word_starts, _, _ = words.spans(data, offsets)
    before = np.searchsorted(word_starts, starts)
    total = np.concatenate((before, [len(word_starts)]))
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    at = np.arange(len(starts))
    end = np.searchsorted(total, total[:-1] + min_words)
    forward = end <= bounds[row + 1]
    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    backward = (total[1:] >= min_words) & (begin >= bounds[row])
    first = np.concatenate((at[forward], begin[backward]))
    stop = np.concatenate((end[forward], at[backward] + 1))
    first, stop = np.unique(np.stack((first, stop)), axis=1) if len(first) else (first, stop)
    names = [run_names(words.hashes(data, starts, ends, codes), first, stop - first) for codes in words.EXACT_CODES]
    return row[first], line[first], line[stop - 1], *(name.view(np.int64) for name in names)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of (id, text) that belong to later copies: id, lines (sorted numbers from 0)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                row, *columns = counted_runs(part.column("text"), min_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), *map(pa.array, columns)], ["id", "first", "last", "name", "check"]
                )

    kind = dict(docs.dtypes)["id"]
    found = docs.select("id", "text").mapInArrow(runs, f"id {kind}, first long, last long, name long, check long")
    found = cut(found)
    place = F.struct("id", "first")
    intervals = found.groupBy("name", "check").agg(F.min(place).alias("home"), F.max(place).alias("end"))
    # Computed first, so that the join reads plain shuffles and Spark can split a line that stands everywhere.
    intervals = cut(intervals.where("home < end"))
    later = found.join(intervals, ["name", "check"]).where(place > F.col("home"))
    lines = later.select("id", F.explode(F.sequence("first", "last")).alias("line")).distinct()
    return lines.groupBy("id").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, count_as: str | None = None) -> DataFrame:
    """Documents (doc_id, text, ...) whose texts have lost the lines of later copies; all rows stay.

    n_chars, where there is one, follows the new text. `count_as` names a further
    column for the number of lines that a row has lost.
    """
    gone = cut(repeated_lines(docs.select(F.col("doc_id").alias("id"), "text"), min_words))
    gone = gone.select(F.col("id").alias("cut_id"), F.col("lines").alias("cut_lines"))
    lines, cut_lines = F.split(docs["text"], "\n"), gone["cut_lines"]
    kept = F.filter(lines, lambda line, at: ~F.array_contains(cut_lines, at.cast("long")))
    text = F.when(cut_lines.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["cut_id"]), "left")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        length = F.char_length(text).cast(dict(docs.dtypes)["n_chars"])
        changed["n_chars"] = F.when(cut_lines.isNull(), docs["n_chars"]).otherwise(length)
    lost = F.when(cut_lines.isNull() | docs["text"].isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    counts = [lost.alias(count_as)] if count_as else []
    return joined.select(*[changed.get(name, docs[name]).alias(name) for name in docs.columns], *counts)


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that stood in an earlier place: doc_id, text, n_lines_cut."""
    return without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"), count_as="n_lines_cut")
