"""Plan shapes: pushed filters, pruned columns and partitions, no Python or cartesian steps."""

import contextlib
import datetime as dt
import io

import pytest

from conftest import data_dir
from curdflow import jobs
from curdflow.operators.enrich import star_join
from curdflow.sources.tables import LandedTables
from curdflow.session import new_work_dir
from curdflow.plans.target import RevenueTable
from curdflow.sources import landing as L

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_day_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.enrich_daily_sales(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ds), EqualTo(ds,2024-01-15)" in plan
    assert "GreaterThanOrEqual(sale_date," in plan and "LessThan(sale_date," in plan
    assert "ReadSchema: struct<user_id:string,user_name:string,ds:date>" in plan


def test_range_read_prunes_partitions(spark):
    plan = plan_of(jobs.read_target_days(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(sale_day,2024-01-10)" in plan
    table = RevenueTable(spark, f"{new_work_dir(spark, 'test-pruning')}/target")
    table.overwrite_all(LandedTables(spark, data_dir("sf0.001")).target())
    assert "PartitionFilters: [isnotnull(sale_day" in plan_of(table.read("2024-01-10", "2024-01-20"))
    assert "(sale_day#" in plan and ">= 2024-01-10" in plan and "<= 2024-01-20" in plan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_daily_sales", "orphan_sales", "duplicate_dimension_keys", "merge_upsert", "merge_cardinality_check",
        "duplicate_source_keys", "affected_days", "emptied_days", "bad_lines_report", "complete_batches",
        "gen_sales", "total_revenue", "csv_header_check", "required_check",
    ],
)
def test_no_python_or_cartesian_steps(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_line_parsing_stays_in_generated_code(spark):
    lines = jobs._tables(spark, data_dir("sf0.001")).landing_lines()
    df = L.parse_records(L.select_files(lines, "users"), "users")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "lambdafunction" not in plan
    projects = [line for line in plan.splitlines() if "Project [" in line]
    assert projects and all("*(" in line for line in projects)


def test_ids_are_shuffled_in_their_short_form(spark):
    uuid, day, noon = "0bdbacfa-a632-405f-875e-757deb56525d", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 12)
    keys = [(uuid, uuid), (uuid.upper(), ""), (None, uuid), (uuid, uuid.upper()), ("Žofie", uuid)]
    sales = spark.createDataFrame(
        [(day, f"s{i}", user, "c", utm, 2, noon) for i, (user, utm) in enumerate(keys)],
        "ds date, sale_id string, user_id string, cheese_id string, utm_id string, quantity long, sale_date timestamp",
    )
    users = spark.createDataFrame([(day, key, "N") for key in (uuid, uuid.upper(), "Žofie", None)], "ds date, user_id string, user_name string")
    cheeses = spark.createDataFrame([(day, "c", "X", "Other", 2.5)], "ds date, cheese_id string, cheese_name string, cheese_type string, price double")
    utms = spark.createDataFrame([(day, key, *"abcde") for key in (uuid, "")], "ds date, utm_id string, utm_source string, utm_medium string, utm_campaign string, utm_term string, utm_content string")
    joined = star_join(sales, users.hint("merge"), cheeses, utms.hint("merge"))
    assert {(row.sale_id, row.user_id) for row in joined.collect()} == {("s0", uuid), ("s1", uuid.upper()), ("s4", "Žofie")}
    # The plan lists its steps from the tables up.
    plan = plan_of(joined)
    assert plan.index("unhex(") < plan.index("hashpartitioning(") < plan.index("concat_ws(")
