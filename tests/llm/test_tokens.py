"""Token ids, packed sequences, running totals and archives: exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from curdflow.llm.archives import read_archives, write_archives
from curdflow.llm.packing import packed
from curdflow.llm.token_totals import TokenTotals
from curdflow.llm.tokens import Vocabulary, default_vocabulary
from curdflow.session import new_work_dir
from plain import keyed, prose, rows

SIGNS = [*"ab sS'tlmrevd  \n\t.,!|12éßÀ", "×", "÷", "日", " ", "'ll", "'re", "<|endoftext|>", "<|"]


def ids_of(text):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_whole_text():
    draw = random.Random(3)
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(25))) for _ in range(4000)] + [None, ""]
    ids, bounds = Vocabulary(default_vocabulary()).encode(pa.array(texts, pa.string()))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = [found.ids for found in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected


def test_packed_sequences_hold_every_token_once(spark):
    texts = [(i, prose(i, 5 * i)) for i in range(60)] + [(100, None), (101, ""), (102, prose(1, 3000)), (None, "null id")]
    pieces = packed(keyed(spark, texts), default_vocabulary(), window=64, shard_tokens=3000).collect()
    documents, sequences = {}, {}
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"] > 0
        documents.setdefault(piece["id"], {})[piece["start"]] = ids
        sequences.setdefault(piece["sequence_id"], {})[piece["offset"]] = len(ids)
    assert {i: sum((parts[at] for at in sorted(parts)), []) for i, parts in documents.items()} == {i: ids_of(t) + [1] for i, t in texts}
    for parts in sequences.values():
        ends = np.cumsum([parts[at] for at in sorted(parts)]).tolist()
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packed(keyed(spark, texts).limit(0), default_vocabulary()).count() == 0


def test_related_documents_are_packed_together_from_anywhere(spark):
    subject = {i: i % 50 for i in range(500)}
    texts = [(i, " ".join(random.Random(i).choices(prose(1000 + subject[i], 12).split(), k=20))) for i in subject]
    sequences = {}
    for piece in packed(keyed(spark, texts), default_vocabulary(), window=256, shard_tokens=4000).collect():
        sequences.setdefault(piece["sequence_id"], []).append(subject[piece["id"]])
    pairs = [a == b for row in sequences.values() for at, a in enumerate(row) for b in row[:at]]
    assert len(pairs) > 300 and np.mean(pairs) > 0.5


def test_many_copies_are_dealt_over_all_partitions(spark):
    texts = [(i, prose(0 if i % 3 else i, 20)) for i in range(1500)]
    pieces = packed(keyed(spark, texts), default_vocabulary(), window=64, shard_tokens=2000)
    tokens = [row["sum(length)"] for row in pieces.groupBy(pieces.sequence_id.bitwiseAND(-1 << 36)).sum("length").collect()]
    assert len(tokens) == 8 and max(tokens) < 2 * np.mean(tokens)


def test_totals_follow_signed_batches(spark):
    schema = "sign int, text string, source string, lang string"
    store = TokenTotals(spark, new_work_dir(spark, "test-totals"))
    assert store.totals().count() == 0
    first = spark.createDataFrame([(1, "one two", "a", "en"), (1, "three", "a", "en"), (1, None, None, None)], schema)
    second = spark.createDataFrame([(-1, "three", "a", "en"), (1, "three four five", "a", "en"), (-1, "one two", "a", "en")], schema)
    assert store.commit("1", first) and store.commit("2", second) and not store.commit("2", second)
    expected = [("a", "en", "byte_bpe_50k", 1, len(ids_of("three four five")), 15), (None, None, "byte_bpe_50k", 1, 0, 0)]
    assert rows(store.totals()) == sorted(expected, key=repr)


def test_archives_read_back(spark):
    pages = [(1, "http://a", "<p>x</p>"), (3, None, "<p>x</p>"), (2, "http://b c\n", "é\r\n\r\nWARC/1.1"), (4, "u", None), (5, "u", ""), (None, "u", "n"), (6, "u", "y" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for least in (0, 5):
        stays = {}
        for i, _, html in pages:
            stays[html or ""] = max(stays.get(html or "", -1), -1 if i is None else i)
        expected = []
        for i, _, html in pages:
            payload = (html or "").encode()
            keep = stays[html or ""]
            other = keep if i is not None and keep != i and len(payload) >= least else None
            name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            expected.append((i, None if other is not None else payload, len(payload), name, "response" if other is None else "revisit", other))
        found = read_archives(write_archives(table, new_work_dir(spark, "test-archives"), least))
        assert {tuple(row) for row in found.collect()} == {tuple(row) for row in expected} and found.count() == len(pages)
    index = write_archives(table, new_work_dir(spark, "test-archives"))
    assert [row["page_id"] for row in read_archives(index.where("page_id in (2, 4)").orderBy("page_id")).select("page_id").collect()] == [2, 4]
    assert read_archives(write_archives(table.limit(0), new_work_dir(spark, "test-archives"))).count() == 0


def test_more_frames_are_read_by_more_tasks(spark):
    pages = spark.range(150).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 600000) html")
    found = read_archives(write_archives(pages, new_work_dir(spark, "test-archives")))
    assert found.rdd.getNumPartitions() > 1 and found.count() == 150
