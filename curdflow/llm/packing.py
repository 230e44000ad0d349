"""Training sequences packed from whole documents and their lexical neighbours.

Documents are tokenized once and arranged around a sample of the whole corpus, so
that those nearest to the same sampled documents follow each other, wherever they
were stored. Full windows are cut off long documents; what is left is packed in
shards of that order. A shard is an inverted BM25 index over token ids, with
document frequencies from the whole corpus. Each seed's most telling tokens are
looked up in it, and the unused neighbours with the highest scores fill the
seed's window; the last one is cut to fit and its rest is packed later. What
remains at a shard's end is cut into sequences of a power of two tokens, which
need no padding.

Every document ends with the id END_ID, so null and empty texts are one token
long. Every id lies in exactly one piece. Rows that share an id are packed as
documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdflow.llm import tokens, words
from curdflow.llm.shared import cut, documents

WINDOW = 2048
END_ID = 1
#: Tokens of the documents that one shard indexes together.
SHARD_TOKENS = 2_000_000
#: About how many sampled documents the corpus is arranged around, and how many others each stands for at least.
LANDMARKS, LANDMARK_DOCUMENTS = 1024, 8
#: Of a sampled document's whole text, how many of its most telling tokens stand for it.
LANDMARK_TOKENS = 512
QUERY_TOKENS = 24
K1, B = 1.2, 0.75


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(id, ids) of every row of (id, text), the ids as unsigned 16-bit integers that end with END_ID."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, bounds = tokens.vocabulary(vocabulary).encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], END_ID)
                limits = (2 * (bounds + np.arange(len(bounds)))).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(limits), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("id"), binary], ["id", "ids"])

    return docs.select("id", "text").mapInArrow(encoded, f"id {dict(docs.dtypes)['id']}, ids binary")


def document_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many documents each of the 2**16 possible ids occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen = np.zeros(1 << 16, bool)
                seen[np.frombuffer(ids.as_buffer(), np.uint16)] = True
                counts += seen
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["token", "count"])

    table = encoded.select("ids").mapInArrow(counted, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    frequencies = np.zeros(1 << 16)
    frequencies[table.column("token").to_numpy()] = table.column("count").to_numpy()
    return frequencies


class Shard:
    """An inverted index of documents by token, with BM25 weights."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray):
        sizes = np.array([len(part) for part in ids])
        pairs = np.repeat(np.arange(len(ids)), sizes) << 16 | np.concatenate(ids)
        pairs = np.sort(pairs)
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        times = np.diff(np.concatenate((first, [len(pairs)])))
        self.documents, self.tokens = pairs[first] >> 16, pairs[first] & 0xFFFF
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = rarity[self.tokens] * times * (K1 + 1) / (times + norm[self.documents])
        self.rows = np.searchsorted(self.documents, np.arange(len(ids) + 1))
        order = np.argsort(self.tokens, kind="stable")
        self.lists = np.searchsorted(self.tokens[order], np.arange((1 << 16) + 1))
        self.listed, self.listed_weights = self.documents[order], self.weights[order]

    def telling(self, document: int, most: int = QUERY_TOKENS) -> np.ndarray:
        """The document's tokens of the highest weights, `most` at most."""
        own = slice(self.rows[document], self.rows[document + 1])
        found = self.tokens[own]
        if len(found) > most:
            found = found[np.argpartition(self.weights[own], -most)[-most:]]
        return found

    def scores(self, telling: np.ndarray) -> np.ndarray:
        """The score of every document for some distinct tokens."""
        lists = [slice(self.lists[token], self.lists[token + 1]) for token in telling]
        found = np.concatenate([self.listed[part] for part in lists])
        return np.bincount(found, np.concatenate([self.listed_weights[part] for part in lists]), minlength=len(self.rows) - 1)


def pack(ids: list[np.ndarray], rarity: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of the documents once."""
    pieces, sequence = [], 0
    sizes = np.array([len(part) for part in ids])
    done = sizes // window * window
    for document in np.flatnonzero(done):
        for start in range(0, done[document], window):
            pieces.append((document, start, window, sequence, 0))
            sequence += 1
    left = sizes - done
    rest: list[tuple[int, int, int]] = []
    shard = Shard(ids, rarity)
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        row, filled, scores = [], 0, None
        at = seed
        while filled < window:
            size = min(int(left[at]), window - filled)
            row.append((at, int(done[at]), size))
            done[at], left[at], filled = done[at] + size, left[at] - size, filled + size
            if filled == window:
                break
            if scores is None:
                scores = shard.scores(shard.telling(seed))
                scores += 1e-9
            scores[left == 0] = 0
            at = int(scores.argmax())
            if not scores[at]:
                break
        if filled < window:
            rest = row
            break
        offset = 0
        for document, start, size in row:
            pieces.append((document, start, size, sequence, offset))
            offset += size
        sequence += 1
    total = sum(size for _, _, size in rest)
    room, offset = 0, 0
    for document, start, size in rest:
        while size:
            if not room:
                room, offset = 1 << (total.bit_length() - 1), 0
                sequence += 1
            part = min(size, room)
            pieces.append((document, start, part, sequence, offset))
            start, size, room, offset, total = start + part, size - part, room - part, offset + part, total - part
    return pieces


def arranged(encoded: DataFrame, rarity: np.ndarray, count: int, partitions: int) -> DataFrame:
    """The rows of (id, ids) in an order that brings documents of like content together.

    They are sorted by the three landmarks with the highest scores for their most
    telling tokens. A sample of rows tells where to part that order into ranges of
    about as many tokens; rows with the same three landmarks may be parted too.
    The computed `encoded` is always dealt out alike.
    """

    def sampled(column: str, rows: int) -> DataFrame:
        return numbered.where(F.pmod(F.xxhash64(column), F.lit(1 << 40)) < int(min(1.0, rows / max(1, count)) * (1 << 40)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "ids"):
                own = Shard([np.frombuffer(ids.as_buffer(), np.uint16) for ids in part.column("ids")], rarity)
                place = np.zeros(part.num_rows, np.int64)
                for row in range(part.num_rows):
                    for near in np.argsort(-landmarks.scores(own.telling(row)), kind="stable")[:3].tolist():
                        place[row] = place[row] << 11 | near
                place = place << 30 | (words.mix(part.column("row").to_numpy().astype(np.uint64)) >> np.uint64(34)).astype(np.int64)
                target = np.searchsorted(bounds, place, side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(place), pa.array(target)], [*part.schema.names, "place", "target"])

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column("ids"):
                own = Shard([np.frombuffer(ids.as_buffer(), np.uint16)], rarity)
                yield pa.RecordBatch.from_arrays([pa.array([np.sort(own.telling(0, LANDMARK_TOKENS)).astype(np.uint16).tobytes()])], ["ids"])

    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    schema = f"id {dict(encoded.dtypes)['id']}, ids binary, row long, place long, target int"
    chosen = sampled("ids", min(LANDMARKS, count // LANDMARK_DOCUMENTS)).select("ids").mapInArrow(summed_up, "ids binary").distinct()
    chosen = [np.uint16(END_ID).tobytes(), *sorted(chosen.toArrow().column("ids").to_pylist())]
    landmarks = Shard([np.frombuffer(ids, np.uint16) for ids in chosen], rarity)
    bounds = np.zeros(0, np.int64)
    if partitions > 1:
        sample = sampled("row", 100 * partitions).mapInArrow(placed, schema).select("place", F.octet_length("ids").alias("size")).toArrow().sort_by("place")
        reached = np.cumsum(sample.column("size").to_numpy())
        if len(reached):
            bounds = sample.column("place").to_numpy()[np.searchsorted(reached, reached[-1] * np.arange(1, partitions) / partitions)]
    dealt = numbered.mapInArrow(placed, schema).repartitionById(partitions, "target")
    return dealt.sortWithinPartitions("place", "row").select("id", "ids")


def packed(docs: DataFrame, vocabulary: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """The pieces of all rows of (id, text): id, start, length, doc_tokens, sequence_id, offset, ids (32-bit, little-endian)."""
    encoded = cut(tokenized(docs, vocabulary))
    frequencies = document_frequencies(encoded)
    count, size = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()
    partitions = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // (2 * shard_tokens))
    rarity = np.log1p((count - frequencies + 0.5) / (frequencies + 0.5))

    def written(names: list, ids: list[np.ndarray], first: int, kind: pa.DataType) -> pa.RecordBatch:
        document, start, length, sequence, offset = np.array(pack(ids, rarity, window), np.int64).T
        content = [ids[row][at : at + size].astype("<u4").tobytes() for row, at, size in zip(document, start, length)]
        sizes = np.array([len(part) for part in ids])
        columns = [pa.array(names, kind).take(pa.array(document)), *map(pa.array, (start, length, sizes[document], first + sequence, offset))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, names, ids, held = TaskContext.get().partitionId() << 36, [], [], 0
        kind = None
        for batch in batches:
            kind = batch.column("id").type
            for name, part in zip(batch.column("id").to_pylist(), batch.column("ids")):
                names.append(name)
                ids.append(np.frombuffer(part.as_buffer(), np.uint16).copy())
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield (done := written(names, ids, next_id, kind))
                    next_id, names, ids, held = next_id + done.num_rows + 1, [], [], 0
        if ids:
            yield written(names, ids, next_id, kind)

    kind = dict(docs.dtypes)["id"]
    return arranged(encoded, rarity, count, partitions).mapInArrow(filled, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in packed sequences of up to 2,048 tokens, with a checksum of their ids."""
    return packed_documents(documents(spark, tables_dir), tokens.default_vocabulary())


def packed_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of documents (doc_id, text, ...), with a checksum in place of their ids."""
    pieces = packed(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
