"""Every report on a small folder of tables with odd rows, column by column against plain versions, and on empty tables."""

import base64
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curdflow.llm import (
    archives, collocations, decontaminate, exact_copies, fluency, languages, licences, near_copies, packing, repeated_lines, toxicity,
)
from plain import documents, prose, rows, words

REPORTS = [
    archives.archive_report, collocations.collocation_report, decontaminate.contamination_report, exact_copies.copies_report,
    fluency.fluency_report, languages.language_report, licences.licence_report, near_copies.near_copy_report,
    packing.packing_report, repeated_lines.line_report, toxicity.toxicity_report, corpus_pipeline.run,
]

#: Notices and excerpts of public licences, with what they are and without what they only resemble.
NOTICES = {
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "gpl,lgpl,lgpl-2.1",
    "the GNU General Public License as published by the Free Software Foundation; either\n * version 2 of the License": "gpl,gpl-2.0",
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007": "agpl,agpl-3.0,gpl",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "boost-1.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. Nothing else.": "",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright "
    "notice and this permission notice shall be included in all copies": "mit",
    "Redistribution and use in source and binary forms": "bsd",
    "Licensed under CC BY-NC 4.0. All rights reserved, cc by": "cc-by,cc-by-nc,reserved",
    "a general license for public apache rights": "",
}

ITEMS = [(1, prose(501, 14)), (2, "seven words"), (3, None), (3, prose(502, 10)), (10, prose(501, 14))]
TEXTS = [
    *enumerate(NOTICES, 100),
    (1, None), (2, ""), (3, "same"), (4, "same"), (5, prose(5, 30) + "\n" + ITEMS[0][1] + " end"), (6, "Seven WORDS, seven words"),
    (7, prose(7, 9000)), (8, prose(8, 60)), (9, prose(8, 60)), (10, ITEMS[3][1].upper()),
]
PAGES = [(1, "<p>é</p>"), (2, None), (3, "<p>é</p>"), (4, ""), (5, "x" * 70_000)]


def tables(spark, keep):
    """A folder of tables with a further column `id`, or of the same tables without rows."""
    folder = tempfile.mkdtemp(prefix="curdflow-reports-")
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i, _ in TEXTS], "doc_id long, quality int, toxic int")
    found = {
        "documents": documents(spark, TEXTS),
        "labels": labels,
        "benchmark": spark.createDataFrame(ITEMS, "item_id long, text string"),
        "pages": spark.createDataFrame([(i, "u", html) for i, html in PAGES], "page_id long, url string, html string"),
    }
    for name, table in found.items():
        table.where(F.lit(keep)).withColumn("id", F.lit(7)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return tables(spark, True)


@pytest.fixture(scope="module")
def empty(spark):
    return tables(spark, False)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_give_no_rows(spark, empty, report):
    assert report(spark, empty).count() == 0


@pytest.mark.parametrize("report", [r for r in REPORTS if r not in (archives.archive_report, collocations.collocation_report, corpus_pipeline.run)], ids=lambda report: report.__name__)
def test_every_document_is_reported(spark, folder, report):
    assert {row["doc_id"] for row in report(spark, folder).select("doc_id").collect()} == {i for i, _ in TEXTS}


def test_licences(spark, folder):
    expected = []
    for i, text in TEXTS:
        w, places = words(text), []
        for phrase, label in licences.PHRASES.items():
            p = phrase.split()
            places += [(at, label) for at in range(len(w)) if w[at : at + len(p)] == p]
        starts = [at for at, _ in places] or [None]
        base = ",".join(sorted({label for _, label in places}))
        expected.append((i, len(w), len(places), min(starts), max(starts), base, NOTICES.get(text, "")))
    found = licences.licence_report(spark, folder)
    assert rows(found.drop("score")) == sorted(expected, key=repr)
    assert found.where("score between 0 and 1 and (score > 0) = (labels != '' or n_base > 0)").count() >= len(TEXTS) - 1


def test_benchmark_passages(spark, folder):
    expected = []
    for i, text in TEXTS:
        w, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            p = words(passage)
            size = min(10, len(p))
            for window in {tuple(p[k : k + size]) for k in range(len(p) - size + 1) if size}:
                for at in range(len(w) - size + 1):
                    if tuple(w[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((i, len(w), len(hit), len(items), digest, bool(hit)))
    assert rows(decontaminate.contamination_report(spark, folder)) == sorted(expected, key=repr)


def test_exact_copies(spark, folder):
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(text or "", []).append(i)
    expected = [
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in TEXTS
    ]
    assert rows(exact_copies.copies_report(spark, folder)) == sorted(expected, key=repr)


def test_archived_pages(spark, folder):
    last = {html or "": i for i, html in PAGES}
    expected = []
    for i, html in PAGES:
        payload, home = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((i, len(payload), digest, *(("response", None) if i == home else ("revisit", home))))
    assert rows(archives.archive_report(spark, folder)) == sorted(expected, key=repr)


def test_packed_pieces_cover_every_document(spark, folder):
    pieces = {}
    for row in packing.packing_report(spark, folder).collect():
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["length"], row["doc_tokens"]))
    for found in pieces.values():
        at = 0
        for start, length, total in sorted(found):
            assert start == at
            at += length
        assert at == total


def test_pipeline_packs_what_its_stages_keep(spark, folder):
    docs = documents(spark, TEXTS).withColumn("id", F.lit(7))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        docs = left
    left = {row["doc_id"] for row in docs.collect()}
    # One of each group of copies stays; documents with a benchmark passage go.
    assert len(left & {8, 9}) == 1 and len(left & {3, 4}) == 1 and not left & {5, 6, 10} and 7 in left
    packed = {row["doc_id"] for row in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed <= {i for i, _ in TEXTS} and not packed & {5, 6, 10}
