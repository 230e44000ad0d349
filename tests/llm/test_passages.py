"""Repeated lines, benchmark passages and licence phrases against plain versions."""

from curdflow.llm.decontaminate import contamination, without_contaminated
from curdflow.llm.licences import PHRASES, licence_places
from curdflow.llm.repeated_lines import without_repeated_lines
from plain import documents, keyed, prose, rows, words


def test_later_copies_of_lines_go(spark):
    long, other, short = prose(1, 60), prose(2, 9), ["one two three", "four five six", "seven eight nine"]
    texts = [
        (1, "\n".join(["first", long, "a b", *short])),
        (2, "\n".join(["second", "  " + long + " ", *short, "a b"])),
        (3, "\n".join([other, "", other])),
        (4, "\n".join(short[:2])),
        (5, None),
        (6, ""),
        (7, long),
        (None, "null " + other),
    ]
    left = dict(rows(without_repeated_lines(documents(spark, texts)).select("doc_id", "text")))
    assert left == dict(texts) | {2: "second\na b", 3: other + "\n", 7: ""}
    lost = dict(rows(without_repeated_lines(documents(spark, texts), count_as="lost").select("doc_id", "lost")))
    assert lost == dict.fromkeys(dict(texts), 0) | {2: 4, 3: 1, 7: 1}


def test_repeated_rows_and_empty_tables_keep_their_lines(spark):
    docs = documents(spark, [(1, prose(1, 20)), (1, prose(1, 20))])
    assert rows(without_repeated_lines(docs)) == rows(docs)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def hits(texts, items, size=10):
    found = {}
    for i, text in texts:
        own, covered, named = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for k in range(max(1, len(w) - size + 1) if w else 0):
                window = w[k : k + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        covered.update(range(at, at + len(window)))
                        named.add(str(item))
        if covered:
            found[i] = (len(covered), sorted(named))
    return found


def test_benchmark_passages(spark):
    item = prose(1, 30, 12).split()
    items = [(1, " ".join(item)), (2, "Tiny item"), (3, "É seul"), (4, None), (5, "..."), (6, " ".join(item)), (7, "solo"), (10, "a " * 12)]
    texts = [
        (1, "x " + " ".join(item[5:20]).upper() + " y"),
        (2, " ".join(item[:9]) + " z " + " ".join(item[9:18])),
        (3, "a tiny, ITEM. solo"),
        (4, "é seul"),
        (5, "É seul"),
        (6, None),
        (7, ""),
        (8, "a " * 40),
        (9, " ".join(item * 3)),
        (9, " ".join(item * 3)),
    ]
    found = contamination(keyed(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {i: (n, names) for i, n, names in rows(found)} == hits(texts, items)


def test_documents_without_passages_stay(spark):
    docs = documents(spark, [(1, prose(1, 20)), (2, prose(2, 20)), (None, None)])
    items = spark.createDataFrame([(1, prose(1, 20), 0)], "item_id long, text string, doc_id long")
    assert [r[0] for r in rows(without_contaminated(docs, items).select("doc_id"))] == [2, None]
    assert without_contaminated(docs, items.limit(0)).count() == 3
    assert without_contaminated(docs.limit(0), items).count() == 0


def test_licence_places(spark):
    texts = [(1, "All rights reserved, all RIGHTS reserved"), (2, "cc-by"), (3, "General public\nlicense"), (4, "all rights"), (5, None), (None, "cc by"), (2, "cc-by"), (6, "ALL rights Reserved " * 3000)]
    expected = set()
    for i, text in texts:
        w = words(text)
        for phrase, label in PHRASES.items():
            p = phrase.split()
            expected |= {(i, label, at) for at in range(len(w)) if w[at : at + len(p)] == p}
    found = licence_places(keyed(spark, texts), PHRASES).select("id", "label", "start")
    assert rows(found) == sorted(expected, key=repr)
    assert licence_places(keyed(spark, texts).limit(0), PHRASES).count() == 0
