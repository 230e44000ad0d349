"""Languages, periodic runs and collocations, against plain versions and held-out texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from curdflow.llm import collocations as phrases
from curdflow.llm.languages import identify, learn
from curdflow.llm.periodic_runs import periodic_runs, run_digests, runs_of
from plain import LOWER, keyed, prose, rows


def plain_runs(text):
    """Every run, by trying all periods."""
    found = set()
    for period in range(1, len(text) // 4 + 1):
        at = 0
        while at < len(text) - period:
            end = at
            while end < len(text) - period and text[end] == text[end + period]:
                end += 1
            length = end - at + period
            stretch = text[at : at + length]
            smaller = any(stretch[less:] == stretch[:-less] for less in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.add((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(draw, words):
    text = [draw.choice(words) for _ in range(draw.randrange(60))]
    if text and draw.random() < 0.7:
        at, period = draw.randrange(len(text)), draw.randrange(1, 9)
        text = [text[i] if i < at else text[at + (i - at) % period] for i in range(len(text))]
        text[draw.randrange(len(text))] = draw.choice(words)
    return text


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(3000):
        text = periodic_text(draw, range(draw.choice([1, 2, 3])))
        assert runs_of(text) == plain_runs(text), text


def test_runs_of_texts(spark):
    draw = random.Random(6)
    texts = [" \t".join(periodic_text(draw, ["a", "A", "é.", "b\n"])) for _ in range(300)]
    texts += [None, "", " \n ", "same " * 50_000, "one two three " * 3, f"{prose(1, 30_000)} " * 5]
    docs = keyed(spark, [(i % 290, text) for i, text in enumerate(texts)]).selectExpr("*", "1 as runs", "2 as period")
    expected = []
    for number, text in enumerate(texts):
        split = re.findall(r"[^ \t-\r]+", text or "")
        runs = plain_runs(split) if len(split) < 1000 else [(0, 50_000, 1)] if number == 303 else [(0, 150_000, 30_000)]
        kept = [word for i, word in enumerate(split) if not any(start + period <= i < start + length for start, length, period in runs)]
        expected.append((number % 290, runs, " ".join(kept)))
    found = [(row["id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in periodic_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_of_runs(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = keyed(spark, [(1, "x a b a b a b a b y y y y y y y"), (2, "a b"), (None, None)])
    assert rows(run_digests(docs)) == rows(
        spark.createDataFrame(
            [
                (1, 2, 9, 7, 1, 7000, digest("1,8,2\n9,7,1\n"), digest("x a b y")),
                (2, 0, None, None, None, None, digest(""), digest("a b")),
                (None, 0, None, None, None, None, digest(""), digest("")),
            ],
            "id long, n long, start long, length long, period long, exponent long, runs string, collapsed string",
        )
    )


def test_language_of_held_out_texts(spark):
    # Made up for the test: two languages with their own endings.
    def text(i, count):
        return " ".join(word + ("ung", "eaux")[i % 2] for word in prose(i, count, 5000).replace("w", "").replace("x", "k").split())

    labelled = [(i, text(i, 60), ("de", "fr")[i % 2]) for i in range(300)] + [(None, None, "de"), (7, "123", "xx"), (8, "abc", None)]
    learned = learn(spark.createDataFrame(labelled, "id long, text string, lang string"))
    assert [lang for lang, _ in learned] == ["de", "fr"]
    docs = [(1000 + i, text(i, 1 + i % 50)) for i in range(200)] + [(1, None), (2, ""), (3, "12 + 3"), (None, "Ж"), (5, text(1, 100_000))]
    found = identify(keyed(spark, docs).selectExpr("*", "'zz' as lang", "1 as letters"), learned).collect()
    assert len(found) == len(docs) and all(0 <= row["score"] <= 1 for row in found)
    by_id = {row["id"]: row["lang_pred"] for row in found}
    assert all(by_id[1000 + i] == ("de", "fr")[i % 2] for i in range(200)) and by_id[5] == "fr"
    assert {by_id[1], by_id[2], by_id[3]} == {"und"} and by_id[None] in ("de", "fr")
    assert {row["lang_pred"] for row in identify(keyed(spark, docs), []).collect()} == {"und"}


def plain_collocations(texts, least, wanted):
    """All phrases counted and scored one by one."""
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            split = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(split)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(split[i : i + size]) for i in range(len(split) - size + 1))
    for lang, count in counts.items():
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        covered = {
            phrase[i : i + size]
            for phrase, a in candidates.items()
            for size in range(2, len(phrase))
            for i in range(len(phrase) - size + 1)
            if 100 * a >= 100 * count[phrase[i : i + size]]
        }
        scored = []
        for phrase in candidates.keys() - covered:
            a, n = count[phrase], total[lang]
            cuts = [(count[phrase[:k]], count[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), a, l, r, n, score))
        found += [(lang, rank, text.decode(), *rest) for rank, (_, _, text, *rest) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, wanted, letters", [(2, 20, 3), (3, 2000, 6), (4, 15, 6)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, wanted, letters):
    monkeypatch.setattr(phrases, "LEAST", least)
    monkeypatch.setattr(phrases, "WANTED", wanted)
    draw = random.Random(least)
    texts = [("en", None), (None, ""), ("fr", "a B. b\tA b a b a")] + [
        (draw.choice(["en", "en", "de", None]), " ".join(draw.choice(["a", "B", "é", "d.", "en", "de"][:letters]) for _ in range(draw.randrange(80))))
        for _ in range(60)
    ]
    docs = spark.createDataFrame(texts * 2, "lang string, text string").selectExpr("*", "1 as phrase", "2 as f")
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == plain_collocations(texts * 2, least, wanted)


def test_scores_pass_64_bits_and_no_rows_have_no_collocations(spark):
    name = spark.createDataFrame([("en", 1, "a", 3 * 10**9), ("en", 2, "b", 10**9 + 7)], "lang string, name long, word string, f long")
    pair = spark.createDataFrame([([1, 2], 10**9)], "phrase array<long>, f long")
    limits = spark.createDataFrame([("en", 10**12, 10**12)], "lang string, n long, frontier long")
    found = phrases.survivors(name, pair, limits).first()
    assert found["score"] == 1000 * 10**9 * 10**12 // (3 * 10**9 * (10**9 + 7))
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
