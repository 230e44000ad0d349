"""Set-based catch-up, batch and stream, equals merging day by day."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import TARGET_COLS, merge_days
from compare import norm
from conftest import data_dir
from curdflow import jobs
from curdflow.sources.tables import LandedTables


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def multiset(rows):
    return Counter(tuple(norm(r[c]) for c in TARGET_COLS) for r in rows)


@pytest.fixture(scope="module")
def expected_small(spark):
    t = LandedTables(spark, data_dir("sf0.001"))
    target = as_dicts(t.target())
    purchases = as_dicts(t.landed("sales"))
    days = sorted({r["ds"] for r in purchases if r["ds"] is not None})
    rows, skipped = merge_days(
        target, days, purchases, as_dicts(t.landed("users")), as_dicts(t.landed("cheeses")), as_dicts(t.landed("utms"))
    )
    return multiset(rows), skipped


def test_backfill_equals_day_by_day(spark, expected_small):
    expected, _ = expected_small
    got = jobs.backfill_days(spark, data_dir("sf0.001"))
    assert multiset(as_dicts(got)) == expected


def test_stream_equals_batch(spark, expected_small):
    expected, _ = expected_small
    got = jobs.incremental_ingest(spark, data_dir("sf0.001"))
    assert multiset(as_dicts(got)) == expected


def test_stream_restart_equals_uninterrupted(spark, expected_small):
    expected, skipped = expected_small
    got = jobs.incremental_ingest_restart(spark, data_dir("sf0.001"), stop_day=dt.date(2024, 1, 20))
    assert multiset(as_dicts(got)) == expected


def test_catch_up_on_odd_rows(spark):
    folder = data_dir("odd")
    t = LandedTables(spark, folder)
    target = as_dicts(t.target())
    purchases = as_dicts(t.landed("sales").where(F.col("ds") <= dt.date(2024, 1, 20)))
    days = sorted({r["ds"] for r in purchases if r["ds"] is not None})
    rows, _ = merge_days(
        target, days, purchases, as_dicts(t.landed("users")), as_dicts(t.landed("cheeses")), as_dicts(t.landed("utms"))
    )
    got = jobs.backfill_days(spark, folder, to_day=dt.date(2024, 1, 20))
    assert multiset(as_dicts(got)) == multiset(rows)


def test_skipped_days_job_matches_day_by_day(spark, expected_small):
    _, skipped = expected_small
    got = jobs.backfill_skipped_days(spark, data_dir("sf0.001"))
    rows = got.collect()
    assert [r["ds"] for r in sorted(rows, key=lambda r: r["ds"])] == skipped
    assert all(r["reason"] for r in rows)


def test_stream_on_odd_rows_equals_day_by_day(spark):
    folder = data_dir("odd")
    t = LandedTables(spark, folder)
    target = as_dicts(t.target())
    purchases = as_dicts(t.landed("sales"))
    days = sorted({r["ds"] for r in purchases if r["ds"] is not None})
    rows, _ = merge_days(
        target, days, purchases, as_dicts(t.landed("users")), as_dicts(t.landed("cheeses")), as_dicts(t.landed("utms"))
    )
    got = jobs.incremental_ingest(spark, folder)
    assert multiset(as_dicts(got)) == multiset(rows)
