"""Runs of words that repeat with a period: found exactly, and shortened to their first period.

A run is a stretch of consecutive words in which words a fixed distance apart are identical, at least `MIN_WORDS` long and
at least `MIN_PERIODS` times its smallest period, and which no neighbouring word extends. Only stretches whose every five
words stand in them a second time can hold one; prose mostly has none, so it is passed over.

Each remaining stretch gets a suffix automaton. Its suffix links form a tree, in which the texts that end at a word lie on
one path to the root. An access, as in link-cut trees, recolours that path with the word's number, and the segments that it
overwrites tell where the text up to each segment's length ended before. A distance of at most that length is a square,
which the length extends to the left and later words to the right. Heavy paths hold the segments, so that n words overwrite
some n log n of them at most, whatever the text.

Words are what stands between white space (space, tab to carriage return), compared exactly. Null and empty texts have no
words and no runs. Rows keep their number and order of words whatever their ids, which may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.suffixes import suffix_automaton

MIN_WORDS = 6
MIN_PERIODS = 4
#: A run of MIN_WORDS words holds each of its stretches of this many words twice.
WINDOW = MIN_WORDS - 1

_IN_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])
_RUN = "struct<start: long, length: long, period: long>"


def heavy_heads(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's heavy path in the tree of suffix links."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy, head = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        if not heavy[link[state]] or size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    for state in order[1:]:
        if link[state] and heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def runs_of(codes: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of a sequence, by start and period."""
    _, link, length, ends = suffix_automaton(codes)
    head = heavy_heads(link, length)
    # Per heavy path, from its top down: up to which length its states were last seen, and at which word.
    seen: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        below = None
        while state:
            top, depth = head[state], length[state]
            segments = seen.setdefault(top, [])
            highest = segments[-1][1] if segments else None
            while segments:
                bottom, before = segments[-1]
                period, same = now - before, min(bottom, depth)
                # An end also seen further down the path shares a longer text than this with the present one.
                if same >= (MIN_PERIODS - 1) * period and same + period >= MIN_WORDS and before != below:
                    found[now + 1 - same - period, period] = now + 1
                if bottom > depth:
                    break
                segments.pop()
                if bottom == depth:
                    break
            segments.append((depth, now))
            state, below = link[top], highest
    return sorted((start, end - start, period) for (start, period), end in found.items())


def repeating(names: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest stretches in which each WINDOW words of a group occur twice in it."""
    count = len(names) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = words.mix(group[:count].astype(np.uint64))
    for step in range(WINDOW):
        keys = words.mix(keys + names[step : step + count])
    at = np.flatnonzero(group[:count] == group[WINDOW - 1 :])
    order = at[np.argsort(keys[at], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    marked = np.zeros(count + 2, bool)
    marked[order[1:][same] + 1] = marked[order[:-1][same] + 1] = True
    # Words of two groups never share a window, but the stretches of two groups may touch.
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    return edges[::2], edges[1::2] + WINDOW - 1


def runs_in(names: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each row that has any, from the hashes of the rows' words."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out: dict[int, list[tuple[int, int, int]]] = {}
    for first, end in zip(*repeating(names, rows)):
        # Most stretches repeat a passage from elsewhere in the text; on their own, they repeat nothing.
        part = names[first:end]
        for inner, stop in zip(*repeating(part, rows[first:end])):
            _, codes = np.unique(part[inner:stop], return_inverse=True)
            row = int(rows[first + inner])
            shift = int(first + inner - bounds[row])
            found = [(start + shift, length, period) for start, length, period in runs_of(codes.tolist())]
            if found:
                out.setdefault(row, []).extend(found)
    return {row: sorted(found, key=lambda run: (run[0], run[2])) for row, found in out.items()}


def shortened(text: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words of a text without those that a run repeats after its first period."""
    kept = np.ones(len(text), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return list(compress(text, kept))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """id, runs and collapsed of every row of (id, text).

    runs holds start, length and period by start and period; collapsed is the text without what the runs repeat, its words
    joined by one space.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for part in words.slices(batch, "text"):
                data, offsets = words.text_bytes(part.column("text"))
                starts, ends, bounds = words.spans(data, offsets, _IN_WORD)
                found = runs_in(words.hashes(data, starts, ends, words.EXACT_CODES[0]), bounds)
                raw, collapsed = data.tobytes(), []
                for row in range(part.num_rows):
                    text = raw[offsets[row] : offsets[row + 1]].split()
                    collapsed.append(b" ".join(shortened(text, found[row]) if row in found else text))
                runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(row, ())] for row in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["id", "runs", "collapsed"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(searched, f"id {kind}, runs array<{_RUN}>, collapsed string")


def _more_periods(best: Column, run: Column) -> Column:
    """The run with more periods, compared exactly; the earlier one of equals."""
    more = run["length"] * best["period"] > best["length"] * run["period"]
    return F.when(best.isNull() | more, run).otherwise(best)


def run_digests(docs: DataFrame) -> DataFrame:
    """What `periodic_runs` finds in each row of (id, text), in fixed size.

    n_runs; start, length, period and exponent_milli (1000 x length / period, rounded down) of the run that repeats most
    often, ties to the smallest start, then period; and SHA-256 digests of the list of runs and of the collapsed text.
    """
    best = F.reduce("runs", F.lit(None).cast(_RUN), _more_periods)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs(docs).select("id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed")
    return found.select(
        "id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
