"""Scalar column functions: time zones, text forms and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curdflow.functions import dates as D
from curdflow.functions.columns import category_label, long_id, short_id, total_revenue


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_day_and_text_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        utc = dt.timezone.utc
        rows = [
            (dt.datetime(2024, 1, 15, 0, 0, 0, tzinfo=utc),),
            (dt.datetime(2024, 1, 15, 23, 59, 59, 999999, tzinfo=utc),),
            (dt.datetime(1969, 12, 31, 23, 0, 1, tzinfo=utc),),
            (None,),
        ]
        df = spark.createDataFrame(rows, "ts timestamp")
        got = df.select(D.utc_day(F.col("ts")).alias("d"), D.utc_text(F.col("ts")).alias("t")).collect()
        assert [(r.d, r.t) for r in got] == [
            (dt.date(2024, 1, 15), "2024-01-15 00:00:00"),
            (dt.date(2024, 1, 15), "2024-01-15 23:59:59"),
            (dt.date(1969, 12, 31), "1969-12-31 23:00:01"),
            (None, None),
        ]
        on_day = df.where(D.on_utc_day(F.col("ts"), "2024-01-15")).count()
        assert on_day == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_batch_date(spark):
    cases = {
        "2024-01-15": "2024-01-15 00:00:00",
        "2024-1-5": "2024-01-05 00:00:00",
        "2024-01-15 10:30:00": "2024-01-15 10:30:00",
        "2024-02-30": "2024-02-30",
        "junk": "junk",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.p for r in df.select("raw", D.parse_batch_date(F.col("raw")).alias("p")).collect()}
    assert got == cases


def test_revenue_is_not_rounded(spark):
    df = spark.createDataFrame([(12.5, 2), (5.1, 3), (None, 3), (5.0, None)], "price double, quantity bigint")
    got = [r[0] for r in df.select(total_revenue(F.col("price"), F.col("quantity"))).collect()]
    assert got == [25.0, 15.299999999999999, None, None]


def test_category_label_exact_names(spark):
    df = spark.createDataFrame([("Gruyère",), ("gruyère",), (" Gruyère",), ("L'Etivaz",), (None,)], "n string")
    got = [r[0] for r in df.select(category_label(F.col("n"), ["Gruyère", "L'Etivaz"])).collect()]
    assert got == ["Swiss", "Other", "Other", "Swiss", "Other"]


def test_short_ids_differ_and_give_the_text_back(spark):
    uuid = "0bdbacfa-a632-405f-875e-757deb56525d"
    odd = ["00000000-0000-0000-0000-000000000000", "", "\0", "\0" * 16, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "sixteen letters.", "Žofie", None]
    rows = spark.createDataFrame([(text,) for text in [uuid, *odd]], "id string").withColumn("short", short_id(F.col("id")))
    found = rows.select("id", "short", long_id(F.col("short")).alias("back")).collect()
    assert [row.back for row in found] == [uuid, *odd]
    assert len({row.short and bytes(row.short) for row in found}) == len(found)
    assert len(found[0].short) == 16
