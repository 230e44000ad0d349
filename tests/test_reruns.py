"""Interrupted merges and stream batches, run again, give the uninterrupted result."""

import datetime as dt

import pytest

from compare import rows_of_spark
from conftest import data_dir
from curdflow import jobs
from curdflow.operators import enrich as E
from curdflow.plans.target import RevenueTable
from curdflow.session import new_work_dir
from curdflow.sources.tables import LandedTables

DAY = dt.date(2024, 1, 15)


class Stopped(RuntimeError):
    """Stands for the loss of the process."""


def interrupted(table, published):
    """Make the table's next publish stop after its first `published` days."""
    publish = table.publish

    def stop(prepared, days=None):
        publish(prepared, days=prepared.affected[:published])
        raise Stopped

    table.publish = stop


@pytest.mark.parametrize("published", [0, 1, 3])
def test_merge_runs_again_after_an_interrupted_publish(spark, published):
    t = LandedTables(spark, data_dir("sf0.001"))
    work = new_work_dir(spark, "test-rerun")
    source = E.merge_source(t.day("sales", DAY), t.day("users", DAY), t.day("cheeses", DAY), t.day("utms", DAY), DAY)
    tables = [RevenueTable(spark, f"{work}/{name}") for name in ("whole", "stopped")]
    for table in tables:
        table.overwrite_all(t.target())
    tables[0].merge(source, f"{work}/a")
    interrupted(tables[1], published)
    with pytest.raises(Stopped):
        tables[1].merge(source, f"{work}/b")
    again = RevenueTable(spark, tables[1].path)
    again.merge(source, f"{work}/c")
    assert rows_of_spark(again.read()) == rows_of_spark(tables[0].read())
    assert not again.finish_pending()


def test_runs_build_on_a_lasting_target(spark):
    folder, target = data_dir("sf0.001"), f"{new_work_dir(spark, 'test-lasting')}/revenue"
    RevenueTable(spark, target).overwrite_all(LandedTables(spark, folder).target())

    def december():
        return {file for file in RevenueTable(spark, target).read().inputFiles() if "sale_day=2023-12" in file}

    files = december()
    for day in (14, 15):
        got = jobs.transform_day(spark, folder, dt.date(2024, 1, day), target)
    expected = jobs.lasting_target(spark, folder, dt.date(2024, 1, 14), dt.date(2024, 1, 15))
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert files and files == december()


def test_late_sales_are_recovered_once(spark):
    folder, target = data_dir("sf0.001"), f"{new_work_dir(spark, 'test-late')}/revenue"
    stored = LandedTables(spark, folder).target()
    RevenueTable(spark, target).overwrite_all(stored)
    first = rows_of_spark(jobs.recover_late_sales(spark, folder, target))
    assert rows_of_spark(jobs.recover_late_sales(spark, folder, target)) == first
    assert not rows_of_spark(stored.select(*RevenueTable(spark, target).read().columns)) - first


@pytest.mark.parametrize("text", ["2024-01-155", "2024-01-15x", "2024-13-01", ""])
def test_malformed_run_dates_are_refused(text):
    with pytest.raises(ValueError):
        jobs.D.as_date(text)
