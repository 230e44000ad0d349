"""A small landed day, staged from CSV lines and merged into a stored target."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curdflow.operators.merge import MergeCardinalityError
from curdflow.plans.target import RevenueTable
from curdflow.schemas import STORED_COLUMNS
from curdflow.session import new_work_dir

DS = dt.date(2024, 1, 15)

# Made-up landed files for the test; names include quotes and commas on purpose.
USERS = [
    "user_id,user_name,date_of_birth,sign_up_date,updated_at",
    "u1,Ada Moor,1980-02-29,2023-05-01,2024-01-15",
    'u2,"Kim ""KJ"" Roe, Jr.",,2022-11-30,2024-01-15',
]
CHEESES = [
    "cheese_id,cheese_name,cheese_type,price,updated_at",
    "c1,Gruyère,Swiss,12.5,2024-01-15",
    "c2,Brie,Other,5.1,2024-01-15",
]
UTMS = [
    "utm_id,utm_source,utm_medium,utm_campaign,utm_term,utm_content,updated_at",
    "m1,Google,CPC,Black_Friday,cheese,image1,2024-01-15",
    "m2,Twitter,social,Spring_Promo,dairy,,2024-01-15",
]
SALES = [
    "sale_id,user_id,cheese_id,utm_id,quantity,sale_date",
    "s1,u1,c1,m1,2,2024-01-15 00:00:00",
    "s2,u2,c2,m2,3,2024-01-15 23:59:59",
    "s3,u1,c1,m2,9,2024-01-15 12:00:00",
    "s4,u9,c1,m1,1,2024-01-15 00:00:00",
    "s5,u1,c9,m1,1,2024-01-15 00:00:00",
    "s6,u1,c1,m9,1,2024-01-15 00:00:00",
    "s7,u1,c1,m1,1,2024-01-16 00:00:00",
    "s0,u1,c1,m1,8,2024-01-14 23:59:59",
]

BEFORE = [
    ("s0", "u1", "Ada Moor", "Feta", "Other", 1, "2024-01-14 00:00:00", "Google", "CPC", "Black_Friday", "cheese", "image1", 7.0),
    ("s1", "u1", "Ada Moor", "Feta", "Other", 1, "2024-01-13 00:00:00", "Google", "CPC", "Black_Friday", "cheese", "image1", 7.0),
    ("s2", "u1", "Ada Moor", "Feta", "Other", 1, "2024-01-15 00:00:00", "Google", "CPC", "Black_Friday", "cheese", "image1", 7.0),
]
AFTER = {
    ("s0", "u1", "Ada Moor", "Feta", "Other", 1, "2024-01-14 00:00:00", "Google", "CPC", "Black_Friday", "cheese", "image1", 7.0),
    ("s1", "u1", "Ada Moor", "Gruyère", "Swiss", 2, "2024-01-15 00:00:00", "Google", "CPC", "Black_Friday", "cheese", "image1", 25.0),
    ("s2", "u2", 'Kim "KJ" Roe, Jr.', "Brie", "Other", 3, "2024-01-15 23:59:59", "Twitter", "social", "Spring_Promo", "dairy", None, 15.299999999999999),
    ("s3", "u1", "Ada Moor", "Gruyère", "Swiss", 9, "2024-01-15 12:00:00", "Twitter", "social", "Spring_Promo", "dairy", None, 112.5),
}


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def landed(spark, users=USERS, cheeses=CHEESES, utms=UTMS, sales=SALES):
    return lines_df(
        spark,
        {
            "data-2024-01-15/users.csv/part-0.csv": users,
            "data-2024-01-15/cheeses.csv/part-0.csv": cheeses,
            "data-2024-01-15/utms.csv/part-0.csv": utms,
            "data-2024-01-15/sales.csv/part-0.csv": sales,
        },
    )


def target_with(spark, rows):
    work = new_work_dir(spark, "test-example")
    table = RevenueTable(spark, f"{work}/target")
    df = spark.createDataFrame(
        rows,
        "sale_id string, user_id string, user_name string, cheese_name string, cheese_type string, quantity bigint, "
        "sale_date string, utm_source string, utm_medium string, utm_campaign string, utm_term string, "
        "utm_content string, total_revenue double",
    ).withColumn("sale_date", F.to_timestamp("sale_date"))
    table.overwrite_all(df)
    return table, work


def stored(table):
    return {
        tuple(str(v) if isinstance(v, dt.datetime) else v for v in r[:13])
        for r in table.read().select(*STORED_COLUMNS).collect()
    }


def test_ensure_creates_an_empty_table_once(spark):
    work = new_work_dir(spark, "test-ensure")
    table = RevenueTable(spark, f"{work}/target", database="retail_test")
    first = table.ensure()
    assert first.count() == 0 and first.columns == STORED_COLUMNS
    assert spark.catalog.tableExists("sales_transformed", "retail_test")
    table.overwrite_all(table.read().limit(0).unionByName(target_with(spark, BEFORE)[0].read()))
    again = table.ensure()
    assert again.count() == len(BEFORE)
