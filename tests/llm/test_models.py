"""Held-out accuracy of the learned scores, on invented texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from curdflow.llm import fluency as model
from curdflow.llm.fluency import fluency, without_poor_text
from curdflow.llm.toxicity import automaton, features, labelled_texts, learn, lettered, matches, own_terms, term_table, toxicity, word_spans
from plain import documents, keyed, prose


def matched(spelled, machine):
    signs, inside, offsets = lettered(pa.array([" ".join(spelled)]))
    starts, ends, _ = word_spans(inside, offsets)
    return matches(signs, starts, ends, machine).tolist()


def edits(one, two):
    """Letters added, left out, replaced or swapped with their neighbour between two words."""
    table = {(i, j): i + j for i in range(len(one) + 1) for j in range(len(two) + 1) if not i * j}
    for i in range(1, len(one) + 1):
        for j in range(1, len(two) + 1):
            table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (one[i - 1] != two[j - 1]))
            if i > 1 and j > 1 and one[i - 2 : i] == two[j - 2 : j][::-1]:
                table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(one), len(two)]


def test_automaton_equals_edit_distance():
    draw = random.Random(2)
    drawn = lambda least, most: "".join(draw.choices("abcé", k=draw.randrange(least, most)))
    for _ in range(20):
        terms = sorted({drawn(3, 8) for _ in range(6)})
        spelled = [drawn(2, 9) for _ in range(400)]
        expected = [1 if word in terms else 2 if any(len(term) >= 5 and edits(word, term) == 1 for term in terms) else 0 for word in spelled]
        assert matched(spelled, automaton([term + "$" for term in terms])) == expected


def test_quotations_are_told_from_abuse():
    # Made up for the test: "gruzzle" stands for abuse.
    quoted = ['He said "you gruzzle" again', "so “gruzzle”, he said", "il dit « gruzzle » ici", "er rief „gruzzle“.", "»Gruzzle« rief er", 'a "gruzzle"']
    abuse = ['a 5" pipe. You gruzzle. He has a 6" pipe', 'gruzzle "quoted" gruzzle', 'open " gruzzle', 'a "b" gruzzle "c"', "gruzzle", 'an "', 'gruzzle" b']
    rows = features(pa.array(quoted + abuse), automaton(["gruzzle$"]))
    assert (rows[:, 3] > 0).tolist() == [True] * len(quoted) + [False] * len(abuse)
    assert (rows[:, 0] > 0).tolist() == [False] * len(quoted) + [text != 'an "' for text in abuse]


def test_automaton_accepts_one_edit():
    machine = automaton(["rotten$", "fool", "oaf$"])
    spelled = {"rotten": 1, "roten": 2, "rottten": 2, "ratten": 2, "ottn": 0, "fool": 1, "foolish": 1, "foul": 0, "oaf": 1, "oaff": 0, "rottenness": 0, "rottne": 2, "röttén": 0, "rottén": 2}
    assert matched(spelled, machine) == list(spelled.values())


def test_inflected_and_long_words_match_with_one_edit():
    # Made up for the test: forms of "gruzzle" and a long word stand for abuse.
    toxic = ["gruzzle"] * 40 + ["gruzzles"] * 20 + ["gruzzlement"] * 10 + ["blorfenwhistlers"] * 30
    counts = Counter(term for word in toxic for term in own_terms({word + "$"}))
    machine = automaton(term_table({term: (count, 0) for term, count in counts.items()}, len(toxic), 900))
    spelled = {"gruzzle": 1, "gruzzlement": 1, "gr1zzle": 2, "gruzle": 2, "blorfenwhistlers": 1, "bl0rfenwhistlers": 2, "puzzle": 0}
    assert matched(spelled, machine) == list(spelled.values())


def test_labelled_texts_with_a_common_phrase_all_count(spark):
    texts = [(i, f"this phrase is common {prose(i, 6, 10_000)}") for i in range(80)] + [(100 + i, prose(500, 20)) for i in range(9)]
    labels = spark.createDataFrame([(i, int(i == 100 or i % 4 == 1 and i < 100)) for i, _ in texts], "id long, toxic int")
    found = labelled_texts(keyed(spark, texts), labels).groupBy("toxic").count().collect()
    assert dict(map(tuple, found)) == {0: 61, 1: 21}


def test_toxicity_of_held_out_texts(spark):
    # Made up for the test: "gruzzle" and "blorfen" stand for abuse.
    def text(i):
        own = prose(i, 40).split()
        return " ".join([*own[:20], *(["gruzzle" if i % 2 else "blorfen"] if i % 5 == 0 else []), *own[20:]])

    docs = keyed(spark, [(i, text(i)) for i in range(600)] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (5, None)], "id long, toxic int")
    scores = dict(map(tuple, toxicity(docs, *learn(labelled_texts(docs, labels))).collect()))
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) and scores[1000] < 0.3
    none = toxicity(docs, *learn(labelled_texts(docs, labels.limit(0))))
    assert none.where("score between 0 and 1").count() == 602


def test_poor_text_is_told_from_prose(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    poor = [(500 + i, " ".join(word.upper() + "!!" for word in prose(i, 60).split())) for i in range(20)]
    poor += [(600 + i, " ".join([f"w{i}x"] * 60)) for i in range(20)]
    docs = documents(spark, good + poor + [(900, None), (901, ""), (None, prose(7, 60))])
    trusted = spark.createDataFrame([(i,) for i in range(100)] + [(None,)], "id long")
    kept = {row["doc_id"] for row in without_poor_text(docs, trusted).collect()}
    assert not kept & {i for i, _ in poor} and {900, 901, None} <= kept
    assert len(kept & set(range(200))) >= 195
    assert fluency(docs.withColumnRenamed("doc_id", "id"), trusted.limit(0)).where("not kept").count() == 0
    assert without_poor_text(docs.limit(0), trusted).count() == 0


def test_joined_words_count_like_shared_ones(spark, monkeypatch):
    docs = keyed(spark, [(i % 45, prose(i, 30, 60)) for i in range(50)] + [(60, None), (61, "w1x " * 9)]).selectExpr("*", "'en' as lang")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "id long")
    shared = sorted((row["id"], row["perplexity"]) for row in fluency(docs, trusted).collect())
    monkeypatch.setattr(model, "HEAD", 0)
    joined = sorted((row["id"], row["perplexity"]) for row in fluency(docs, trusted).collect())
    assert len(joined) == 52 and [i for i, _ in joined] == [i for i, _ in shared]
    assert [p for _, p in joined] == pytest.approx([p for _, p in shared], rel=1e-5)
