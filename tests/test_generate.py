"""Generated batches: shapes, ranges, uniqueness, uniformity and repeatability."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from curdflow import jobs
from curdflow.functions.draws import Draws
from curdflow.functions.vocab import OTHER_CHEESES, SWISS_CHEESES, UTM_CONTENTS, UTM_SOURCES
from curdflow.plans import generate as G

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
DS = dt.date(2024, 1, 15)


def test_uuid_shape_distinct_and_partition_independent(spark):
    d = Draws(7, "t", DS)
    one = spark.range(0, 20000, 1, 1).select("id", d.uuid4("k").alias("u"))
    many = spark.range(0, 20000, 1, 13).select("id", d.uuid4("k").alias("u"))
    rows = dict(one.collect())
    assert rows == dict(many.collect())
    assert all(UUID4.match(u) for u in rows.values())
    assert len(set(rows.values())) == len(rows)


def test_users(spark):
    df = G.gen_users(spark, 20000, DS)
    rows = df.collect()
    assert len({r.user_id for r in rows}) == 20000
    assert all(len(r.user_name.split(" ")) >= 2 and r.user_name == r.user_name.strip() for r in rows)
    lo_b, hi_b = dt.date(1953, 1, 16), dt.date(2006, 1, 15)
    assert all(lo_b <= r.date_of_birth <= hi_b for r in rows)
    assert all(dt.date(2021, 1, 15) <= r.sign_up_date <= DS for r in rows)
    assert {r.updated_at for r in rows} == {DS}
    mid = lo_b + (hi_b - lo_b) / 2
    assert abs(sum(r.date_of_birth < mid for r in rows) / len(rows) - 0.5) < 0.02


def test_cheeses(spark):
    rows = G.gen_cheeses(spark, DS).collect()
    assert [r.cheese_name for r in rows] == SWISS_CHEESES + OTHER_CHEESES
    assert [r.cheese_type for r in rows] == ["Swiss"] * 15 + ["Other"] * 15
    assert all(5.0 <= r.price <= 25.0 and round(r.price * 100) == pytest.approx(r.price * 100) for r in rows)
    other_day = {r.cheese_id for r in G.gen_cheeses(spark, DS + dt.timedelta(days=1)).collect()}
    assert not other_day & {r.cheese_id for r in rows}


def test_utms_are_uniform(spark):
    rows = G.gen_utms(spark, 50000, DS).collect()
    content = Counter(r.utm_content for r in rows)
    assert set(content) == set(UTM_CONTENTS)
    assert all(abs(n / len(rows) - 0.2) < 0.02 for n in content.values())
    assert set(r.utm_source for r in rows) == set(UTM_SOURCES)


def test_sales_draw_from_given_rows(spark):
    t = jobs._tables(spark, data_dir("sf0.01"))
    users, cheeses, utms = t.day("users", DS), t.day("cheeses", DS), t.day("utms", DS)
    sales = G.gen_sales(spark, 100000, DS, users, cheeses, utms)
    rows = sales.collect()
    assert len(rows) == 100000 and len({r.sale_id for r in rows}) == 100000
    assert {r.user_id for r in rows} <= {r.user_id for r in users.collect()}
    per_cheese = Counter(r.cheese_id for r in rows)
    n_cheese_rows = cheeses.count()
    assert all(0.8 * 100000 / n_cheese_rows <= n <= 1.2 * 100000 / n_cheese_rows for n in per_cheese.values())
    assert all(abs(n / 100000 - 1 / 9) < 0.01 for n in Counter(r.quantity for r in rows).values())
    assert {r.sale_date for r in rows} == {dt.datetime(2024, 1, 15)}


def test_single_sale_takes_first_rows(spark):
    users = spark.createDataFrame([("u0",), ("u1",)], "user_id string")
    cheeses = spark.createDataFrame([("c0",), ("c1",)], "cheese_id string")
    utms = spark.createDataFrame([("m0",), ("m1",)], "utm_id string")
    (row,) = G.gen_sales(spark, 1, DS, users, cheeses, utms).collect()
    assert (row.user_id, row.cheese_id, row.utm_id) == ("u0", "c0", "m0")


@pytest.mark.parametrize("n,users", [(1, 1), (2, 1), (3, 2), (100, 75)])
def test_batch_sizes_and_integrity(spark, n, users):
    summary = {r.table_name: r for r in G.batch_summary(G.gen_daily_batch(spark, n, DS)).collect()}
    assert summary["users"].rows == users and summary["utms"].rows == users
    assert summary["cheeses"].rows == 30 and summary["sales"].rows == n
    assert all(r.rows == r.distinct_keys and r.dangling == 0 for r in summary.values())


def test_zero_sales_is_an_error(spark):
    with pytest.raises(ValueError):
        G.gen_daily_batch(spark, 0, DS)


def test_draw_jobs_ranges(spark):
    folder = data_dir("sf0.01")
    q = jobs.random_quantity(spark, folder).agg(F.min("quantity"), F.max("quantity"), F.avg("quantity")).first()
    assert q[0] == 1 and q[1] == 9 and abs(q[2] - 5) < 0.1
    p = jobs.uniform_price(spark, folder).agg(F.min("price"), F.max("price"), F.avg("price")).first()
    assert p[0] >= 5.0 and p[1] <= 25.0 and abs(p[2] - 15) < 0.2
    b = jobs.birth_date(spark, folder).agg(F.min("date_of_birth"), F.max("date_of_birth")).first()
    assert b[0] >= dt.date(1953, 1, 16) and b[1] <= dt.date(2006, 1, 15)
    d = jobs.date_between(spark, folder).agg(F.min("day"), F.max("day")).first()
    assert d[0] >= dt.date(2021, 1, 15) and d[1] <= DS
    names = jobs.person_name(spark, folder)
    assert names.count() == jobs._tables(spark, folder).landed("users").count()
    assert names.select("person_name").distinct().count() >= 500


def test_leap_day_birth_bounds(spark):
    d = Draws(1, "t", "2024-02-29")
    rows = spark.range(200000).select(d.birth_date(F.lit(dt.date(2024, 2, 29))).alias("b")).agg(F.min("b"), F.max("b")).first()
    assert rows[0] >= dt.date(1953, 3, 1) and rows[1] <= dt.date(2006, 2, 28)
