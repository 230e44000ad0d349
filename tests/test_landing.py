"""Landed-line parsing against a plain-Python CSV parser."""

import csv
import datetime as dt
import re

import pytest

from compare import norm
from conftest import data_dir
from curdflow import jobs
from curdflow.schemas import LANDED

TYPES = {
    name: [type(f.dataType).__name__ for f in schema.fields] for name, schema in LANDED.items()
}


def _ok(value, kind):
    if value == "":
        return True
    if kind == "DateType":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if kind == "TimestampType":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value):
            return False
        try:
            dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    if kind == "LongType":
        return bool(re.fullmatch(r"[+-]?\d+", value)) and -(2**63) <= int(value) < 2**63
    if kind == "DoubleType":
        return bool(re.fullmatch(r"[+-]?(?:\d+\.?\d*|\.\d+)", value))
    return True


def brute_bad_lines(rows):
    bad = set()
    for r in rows:
        m = re.search(r"([^/]+)\.csv/", r["file_path"])
        name = m.group(1) if m else None
        if name not in LANDED or r["line_no"] <= 1 or not r["line"].strip():
            continue
        try:
            fields = next(csv.reader([r["line"]], strict=True))
        except csv.Error:
            bad.add((r["file_path"], r["line_no"]))
            continue
        kinds = TYPES[name]
        if len(fields) != len(kinds) or not all(_ok(v, k) for v, k in zip(fields, kinds)):
            bad.add((r["file_path"], r["line_no"]))
    return bad


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bad_lines_match_a_plain_parser(spark, sf):
    folder = data_dir(sf)
    rows = [r.asDict() for r in jobs._tables(spark, folder).landing_lines().collect()]
    got = {(r.file_path, r.line_no) for r in jobs.bad_lines_report(spark, folder).collect()}
    assert got == brute_bad_lines(rows)
    assert len(got) == jobs.bad_lines_report(spark, folder).count()


def test_staged_sales_equal_typed_rows(spark):
    folder = data_dir("sf0.01")
    t = jobs._tables(spark, folder)
    staged = jobs.load_sales(spark, folder, ds="2024-03-01")
    lines = [
        r.line
        for r in t.landing_lines().orderBy("file_path", "line_no").collect()
        if "data-2024-03-01/sales.csv/" in r.file_path and r.line_no > 1 and r.line.strip()
    ]
    expected = []
    for fields in csv.reader(lines, strict=True):
        ts = dt.datetime.strptime(fields[5], "%Y-%m-%d %H:%M:%S")
        expected.append((*[f or None for f in fields[:4]], int(fields[4]), ts))
    got = sorted(tuple(norm(x) for x in r) for r in staged.collect())
    assert got == sorted(tuple(norm(x) for x in e) for e in expected)
