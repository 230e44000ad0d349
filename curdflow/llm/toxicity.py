"""Toxicity scores from misspelling-tolerant lexicon matches and their context.

The lexicon is learned from labelled texts: words and word beginnings whose
presence tells toxic texts from others by a likelihood-ratio test. Near-copies
with the same label count once, so that one much-copied text cannot fill
the lexicon with its own words. The terms form a trie; its intersection with a
Levenshtein automaton of one edit is compiled into a single table, which runs
over all words of a slice side by side. An edit is a letter that is added, left
out or replaced, or two neighbours that changed places. A match between an opening
and a closing quotation mark counts as quoted, not as abuse, and matches that
stand close together count as a cluster.
A logistic model, fitted on the same labelled texts, turns the counts into a
score between 0 and 1.

At most about TRAINING_ROWS labelled texts are used, chosen by a hash of their
id; all texts are scored. Null text is empty. A text without matches has the
base score, and so have all texts if the labels are all alike or there are none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import words
from curdflow.llm.shared import cut, documents

TRAINING_ROWS = 20_000
#: Likelihood-ratio statistic from which a term counts as telling.
TELLING = 20.0
#: Whole words of this many letters or more also match with one edit.
FUZZY_LETTERS = 5
SHORTEST, LONGEST = 4, 14
CONTEXT_WORDS = 20
#: A quotation of more words does not count as one.
QUOTED_WORDS = 60
END = "$"

_DEAD, _START, _HIT = 0, 1, 2
_QUOTES = np.array([ord(sign) for sign in '"«»“”„‟'], np.uint32)


def lettered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of a text column in lower case, which of them stand in words, and the offsets of the rows in them."""
    data, offsets = words.text_bytes(pc.utf8_lower(texts.fill_null("")))
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    signs = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    # Latin-1 signs and general punctuation, quotation marks among them, are no letters.
    marks = (signs < 0xC0) & (signs != ord("ª")) & (signs != ord("º")) | (signs >= 0x2000) & (signs < 0x2070)
    return signs, np.where(signs < 128, words.IN_WORD[np.minimum(signs, 127)], ~marks), before[offsets]


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row bounds of the words, given which signs stand in words."""
    return words.spans(inside.view(np.uint8), offsets, np.array([False, True]))


def in_quotation(signs: np.ndarray, inside: np.ndarray, offsets: np.ndarray, starts: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Whether the words numbered `hits` stand between a mark that opens a quotation and one that closes it.

    A mark opens if a word follows but none comes right before; so the inch marks
    of 5" open nothing. A « also opens before a space.
    """
    marks = np.flatnonzero(np.isin(signs, _QUOTES))
    held = np.concatenate(([False], inside, [False]))
    first, last = np.isin(marks, offsets), np.isin(marks + 1, offsets)
    opens = (first | ~held[marks]) & (~last & held[marks + 2] | (signs[marks] == ord("«")))
    after = np.searchsorted(marks, starts[hits])
    found = (after > 0) & (after < len(marks))
    one, two = after[found] - 1, after[found]
    row = np.searchsorted(offsets, marks, side="right")
    word = np.searchsorted(starts, marks)
    found[found] = opens[one] & ~opens[two] & (row[one] == row[two]) & (word[two] - word[one] <= QUOTED_WORDS)
    return found


def own_terms(own: set[str]) -> set[str]:
    """What a text with these words, each ending in "$", can tell: their beginnings and the whole words."""
    return {word[:size] for word in own for size in range(SHORTEST, min(len(word), LONGEST) + 1)} | {word for word in own if len(word) > LONGEST}


def term_table(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """The telling terms: word beginnings, or whole words ending in "$".

    Of beginnings that grow out of each other, the longest stays that keeps nine
    tenths of the toxic texts. Whole words that may match with one edit stay beside
    the beginning that covers them.
    """

    def statistic(term: str) -> float:
        a, b = counts[term]
        share, all_texts = (toxic / (toxic + clean)), a + b
        if a / all_texts <= share:
            return 0.0
        parts = ((a, all_texts * share), (b, all_texts * (1 - share)))
        return 2 * sum(seen * np.log(seen / due) for seen, due in parts if seen)

    longer = {}
    for term, (a, _) in counts.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), a)
    telling = {term: value for term in counts if (value := statistic(term)) >= TELLING and longer.get(term, 0) < 0.9 * counts[term][0]}
    chosen: list[str] = []
    covered: list[str] = []
    for term in sorted(telling, key=lambda term: (-telling[term], term)):
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen.append(term)
        elif term.endswith(END) and len(term.removesuffix(END)) >= FUZZY_LETTERS:
            covered.append(term)
    return chosen + covered


def automaton(terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie of terms within one edit as (next state by state and letter class, class of a sign, match at a word's end).

    A match is 1 for a term itself and 2 for one edit. Beginnings match exactly.
    Signs beyond the table of classes have the class of its last entry. A place in
    the trie is a node with its edits so far: 0, 1, or minus the letter that
    must follow to end a swap.
    """
    trie: list[dict[int, int]] = [{}]
    whole, begins, depth = set(), set(), {0: 0}
    for term in terms:
        node = 0
        for letter in map(ord, term.removesuffix(END)):
            if letter not in trie[node]:
                trie.append({})
                trie[node][letter] = len(trie) - 1
                depth[len(trie) - 1] = depth[node] + 1
            node = trie[node][letter]
        (whole if term.endswith(END) else begins).add(node)
    reach = [set() for _ in trie]  # lengths of whole words below a node
    for node in whole:
        reach[node].add(depth[node])
    for node in reversed(range(len(trie))):
        for child in trie[node].values():
            reach[node] |= reach[child]
    fuzzy = [any(length >= FUZZY_LETTERS for length in lengths) for lengths in reach]
    letters = sorted({letter for node in trie for letter in node})
    kind = np.zeros(max(letters, default=0) + 2, np.int64)
    kind[letters] = np.arange(1, len(letters) + 1)

    def closed(found: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        skipped = {(child, 1) for node, edits in found if not edits for child in trie[node].values() if fuzzy[child]}
        return frozenset(found | {item for item in skipped if (item[0], 0) not in found})

    def step(state: frozenset[tuple[int, int]], letter: int) -> frozenset[tuple[int, int]] | None:
        after = set()
        for node, edits in state:
            if edits < 0:
                if letter == -edits:
                    after.add((node, 1))
                continue
            child = trie[node].get(letter)
            if child is not None:
                if child in begins and not edits:
                    return None
                after.add((child, edits))
            if not edits and fuzzy[node]:
                after.add((node, 1))
                after |= {(other, 1) for other in trie[node].values() if fuzzy[other]}
                swapped = ((trie[other].get(letter), first) for first, other in trie[node].items() if first != letter)
                after |= {(other, -first) for other, first in swapped if other is not None and fuzzy[other]}
        return closed(after)

    start = closed({(0, 0)})
    number, states = {frozenset(): _DEAD, start: _START, None: _HIT}, [frozenset(), start, None]
    table = []
    for state in states:
        if state is None or not state:
            table.append([number[state]] * (len(letters) + 1))
            continue
        row = []
        for letter in [0, *letters]:
            after = step(state, letter)
            if after not in number:
                number[after] = len(states)
                states.append(after)
            row.append(number[after])
        table.append(row)
    match = np.zeros(len(states), np.int8)
    for at, state in enumerate(states):
        if state is None or any(node in whole and not edits for node, edits in state):
            match[at] = 1
        elif any(node in whole and depth[node] >= FUZZY_LETTERS and edits == 1 for node, edits in state):
            match[at] = 2
    return np.array(table, np.int32), kind, match


def matches(signs, starts, ends, machine) -> np.ndarray:
    """The automaton's match for every word: 0, 1 or 2."""
    table, kind, match = machine
    kinds = kind[np.minimum(signs, len(kind) - 1)]
    state = np.full(len(starts), _START, np.int32)
    live = np.arange(len(starts))
    for step in range(int((ends - starts).max(initial=0))):
        live = live[(starts[live] + step < ends[live])]
        after = table[state[live], kinds[starts[live] + step]]
        state[live] = after
        live = live[after > _HIT]
    return match[state]


def features(texts: pa.Array, machine) -> np.ndarray:
    """For each text: abuse, near-spellings, quoted matches, clustered matches and matches by length, on small scales."""
    signs, inside, offsets = lettered(texts)
    starts, ends, bounds = word_spans(inside, offsets)
    found = matches(signs, starts, ends, machine)
    hits = np.flatnonzero(found)
    rows = np.searchsorted(bounds, hits, side="right") - 1
    quoted = in_quotation(signs, inside, offsets, starts, hits)
    near = np.zeros(len(hits), bool)
    near[1:] = (np.diff(hits) <= CONTEXT_WORDS) & (rows[1:] == rows[:-1])
    chosen = ((found[hits] == 1) & ~quoted, (found[hits] == 2) & ~quoted, quoted, near)
    exact, spelled, told, close = [np.bincount(rows[part], minlength=len(texts)) for part in chosen]
    length = np.maximum(np.diff(bounds), 1)
    columns = (np.minimum(exact, 1), *map(np.log1p, (exact, spelled, told, close)), np.sqrt(exact / length))
    return np.stack(columns, axis=1).astype(np.float64)


def fit(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic model, the base last, by Newton's method."""
    design = np.concatenate((rows, np.ones((len(rows), 1))), axis=1)
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0.1] * rows.shape[1] + [1e-3])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (chance - toxic) + ridge @ weights
        weights -= np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]) + ridge, slope)
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """About `most` rows of (text, toxic) at random by id, with near-copies that have the same label left out.

    Near-copies agree in all of four min-hashes; a phrase in common is not enough.
    """

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                names, bounds = words.word_hashes(part.column("text"))
                windows, limits = words.windows(names, bounds, 3)
                salted = [np.append(words.mix(windows + np.uint64(salt)), np.uint64(2**64 - 1)) for salt in range(4)]
                lowest = [np.where(np.diff(limits) > 0, np.minimum.reduceat(values, limits[:-1]), 0) for values in salted]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text"), part.column("toxic"), *[pa.array(low.astype(np.uint64).view(np.int64)) for low in lowest]],
                    ["text", "toxic", "a", "b", "c", "d"],
                )

    labels = labels.where("id is not null and toxic is not null").select(F.col("id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    share = int(min(1.0, most / max(1, labels.count())) * 1_000_000)
    chosen = labels.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < share)
    texts = docs.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("text", "toxic")
    marked = texts.mapInArrow(least, "text string, toxic int, a long, b long, c long, d long")
    return cut(marked.dropDuplicates(["a", "b", "c", "d", "toxic"]).select("text", "toxic"))


def learn(texts: DataFrame) -> tuple[tuple, np.ndarray]:
    """The automaton and the weights that tell toxic texts from others in (text, toxic)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for part in words.slices(batch, "text"):
                signs, inside, offsets = lettered(part.column("text"))
                starts, ends, bounds = word_spans(inside, offsets)
                whole = signs.tobytes().decode("utf-32-le")
                found = [whole[start:end] + END for start, end in zip(starts.tolist(), ends.tolist())]
                for row, toxic in enumerate(part.column("toxic").to_pylist()):
                    counts[toxic > 0].update(own_terms(set(found[bounds[row] : bounds[row + 1]])))
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *[pa.array([part[term] for term in terms], pa.int64()) for part in (counts[1], counts[0])]]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = texts.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic"), F.sum("clean"))
    enough = max(2, int(TELLING / 2 / np.log((toxic + clean + 1) / (toxic + 0.5)))) if toxic else 1 << 40
    kept = counts.where((F.col("sum(toxic)") >= enough // 2) & (F.col("sum(toxic)") * clean > 3 * F.col("sum(clean)") * toxic))
    machine = automaton(term_table({term: (a, b) for term, a, b in kept.collect()}, toxic, clean)) if toxic and clean else automaton([])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                rows = features(part.column("text"), machine)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows)), part.column("toxic")], ["row", "toxic"])

    table = texts.mapInArrow(described, "row array<double>, toxic int").toArrow()
    if not toxic or not clean:
        return machine, np.array([0.0] * 6 + [np.log((toxic + 0.01) / (clean + 1))])
    return machine, fit(np.array(table.column("row").to_pylist()), table.column("toxic").to_numpy() > 0)


def toxicity(docs: DataFrame, machine: tuple, weights: np.ndarray) -> DataFrame:
    """The score of every row of (id, text): id, score."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                score = 1 / (1 + np.exp(-(features(part.column("text"), machine) @ weights[:-1] + weights[-1])))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score)], ["id", "score"])

    return docs.select("id", "text").mapInArrow(scored, f"id {dict(docs.dtypes)['id']}, score double")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels: doc_id, held_out, score, predicted."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic").where(~held_out)
    scores = toxicity(docs, *learn(labelled_texts(docs, labels)))
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
