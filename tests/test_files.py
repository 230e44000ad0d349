"""CSV files: exact round trips, reruns of a landing day, and file staging."""

import datetime as dt

import pytest

from conftest import data_dir
from compare import rows_of_spark
from curdflow import jobs
from curdflow.plans.generate import land_batch
from curdflow.schemas import SALES, columns
from curdflow.session import new_work_dir
from curdflow.sources import csv_files
from curdflow.sources.landing import header_line


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up sales rows with quotes, commas, spaces, line breaks and nulls.
    rows = [
        ("s1", ' u "1", x ', "c1", "m1", 1, dt.datetime(2024, 1, 15, 0, 0, 0)),
        ("s2", "line\nbreak", "Gruyère", None, None, None),
        ("s2", "line\nbreak", "Gruyère", None, None, None),
    ]
    df = spark.createDataFrame(rows, SALES)
    path = f"{new_work_dir(spark, 'test-csv')}/sales.csv"
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, SALES)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_csv_empty_text_reads_back_as_null(spark):
    # Spark's CSV reader gives null for both an empty field and a quoted empty one.
    df = spark.createDataFrame([("s1", "", "c1", "m1", 1, None)], SALES)
    path = f"{new_work_dir(spark, 'test-csv-empty')}/sales.csv"
    csv_files.write_csv(df, path)
    (row,) = csv_files.read_csv(spark, path, SALES).collect()
    assert row.user_id is None and row.cheese_id == "c1"


def test_csv_sink_reads_back_the_day(spark):
    folder = data_dir("sf0.01")
    back = jobs.csv_sink(spark, folder)
    assert rows_of_spark(back) == rows_of_spark(jobs._tables(spark, folder).day("sales", jobs.RUN_DATE))


def test_landing_rerun_replaces_only_that_day(spark):
    folder = data_dir("sf0.001")
    root = f"{new_work_dir(spark, 'test-land')}/landing"
    first = {r.table_name: r.rows for r in jobs.land_daily_batch(spark, folder, "2024-01-14", root=root).collect()}
    again = {r.table_name: r.rows for r in jobs.land_daily_batch(spark, folder, "2024-01-15", root=root).collect()}
    rerun = {r.table_name: r.rows for r in jobs.land_daily_batch(spark, folder, "2024-01-15", root=root).collect()}
    assert again == rerun
    kept = csv_files.read_csv(spark, csv_files.table_path(root, "2024-01-14", "sales"), SALES).count()
    assert kept == first["sales"]


def test_jobs_share_a_lasting_target(spark):
    folder = data_dir("sf0.001")
    target = f"{new_work_dir(spark, 'test-target')}/table"
    one = jobs.merge_into_partitioned(spark, folder, "2024-01-14", target=target).count()
    both = rows_of_spark(jobs.daily_run_from_files(spark, folder, "2024-01-15", target=target))
    again = jobs.backfill_days(spark, folder, "2024-01-14", "2024-01-15", target=target)
    assert 0 < one < len(both) and rows_of_spark(again) == both


def test_complete_days_in_a_landing_folder(spark):
    folder = data_dir("sf0.001")
    root = f"{new_work_dir(spark, 'test-complete')}/landing"
    jobs.land_daily_batch(spark, folder, "2024-01-14", root=root).collect()
    jobs.land_daily_batch(spark, folder, "2024-01-15", root=root).collect()
    # A day with only sales landed is not complete.
    only_sales = jobs._tables(spark, folder).day("sales", "2024-01-16").select(*[f.name for f in SALES.fields])
    csv_files.write_csv(only_sales, csv_files.table_path(root, "2024-01-16", "sales"))
    got = sorted(r.ds for r in csv_files.complete_days(spark, root).collect())
    typed = jobs._tables(spark, folder)
    expected = [
        d for d in (dt.date(2024, 1, 14), dt.date(2024, 1, 15))
        if all(typed.day(name, d).count() > 0 for name in ("users", "cheeses", "utms", "sales"))
    ]
    assert got == expected


def test_users_of_faulty_days_are_passed_over(spark):
    # Made-up files: a birth date in another format, a missing sign-up date, then two good days.
    records = {
        "2024-05-01": ["u1,Ann,1980-12-31,2023-01-01,2024-05-01", "u2,Ben,31/12/1980,2023-01-01,2024-05-01"],
        "2024-05-02": ["u3,Cem,1980-12-31,,2024-05-02"],
        "2024-05-03": ["u4,Dea,,2023-01-01,2024-05-03", "u4,Dea,,2023-01-01,2024-05-03"],
        "2024-05-04": ["u5,Eli,1980-12-31,2023-01-01,2024-05-04"],
    }
    files = {f"data-{day}/users.csv/a.csv": [header_line("users"), *lines] for day, lines in records.items()}
    lines = [(path, no, line) for path, texts in files.items() for no, line in enumerate(texts, 1)]
    folder = new_work_dir(spark, "test-faulty-days")
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{folder}/landing_lines.parquet")
    dea = ("u4", "Dea", None, dt.date(2023, 1, 1), dt.date(2024, 5, 3))
    assert [tuple(row) for row in jobs.load_users(spark, folder).collect()] == [dea, dea]
