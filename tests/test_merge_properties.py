"""Upsert algebra on random small tables, and repair of interrupted publishes."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from compare import norm
from conftest import data_dir
from curdflow import jobs
from curdflow.operators import enrich as E
from curdflow.operators import merge as M
from curdflow.plans.target import RevenueTable
from curdflow.schemas import TARGET
from curdflow.session import new_work_dir

KEYS = ["k1", "k2", "k3", "k4", "k5"]
DAY = dt.datetime(2024, 1, 15, 8)


def row(key, q, day_offset):
    ts = None if day_offset is None else DAY - dt.timedelta(days=day_offset)
    return (key, "u", "n", "c", "Other", q, ts, "s", "m", "c", "t", None, float(q) * 1.1)


rows_st = st.lists(
    st.tuples(st.sampled_from(KEYS), st.integers(1, 9), st.one_of(st.none(), st.integers(0, 3))), max_size=8
)


def plain_upsert(target, source):
    by_key = {}
    for s in source:
        by_key.setdefault(s[0], []).append(s)
    keys = {t[0] for t in target}
    out = []
    for t in target:
        out.extend(by_key.get(t[0], [t]))
    for k, srcs in by_key.items():
        if k not in keys:
            out.extend(srcs)
    return Counter(tuple(norm(v) for v in r) for r in out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_st, source=rows_st)
def test_upsert_equals_plain_merge(spark, target, source):
    t = spark.createDataFrame([row(*r) for r in target], TARGET)
    s = spark.createDataFrame([row(k, q, 0) for k, q, _ in source], TARGET)
    counts = Counter(k for k, _, _ in source)
    ambiguous = {k for k, n in counts.items() if n >= 2} & {k for k, _, _ in target}
    got_bad = {r.sale_id for r in M.cardinality_violations(t, s).collect()}
    assert got_bad == ambiguous
    got = Counter(tuple(norm(v) for v in r) for r in M.upsert(t, s).collect())
    assert got == plain_upsert([row(*r) for r in target], [row(k, q, 0) for k, q, _ in source])
    if not ambiguous and all(n == 1 for n in counts.values()):
        once = M.upsert(t, s)
        twice = M.upsert(once, s)
        assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))


def _prepared(spark, folder):
    t = jobs._tables(spark, folder)
    work = new_work_dir(spark, "test-republish")
    table = RevenueTable(spark, f"{work}/target")
    table.overwrite_all(t.target())
    ds = jobs.RUN_DATE
    source = E.merge_source(t.day("sales", ds), t.day("users", ds), t.day("cheeses", ds), t.day("utms", ds), ds)
    return table, table.prepare_merge(source, f"{work}/scratch")


def _stored(table):
    return Counter(tuple(norm(v) for v in r) for r in table.read().collect())


def test_repair_from_any_interruption_point(spark):
    folder = data_dir("sf0.01")
    expected = Counter(tuple(norm(v) for v in r) for r in jobs.transform_day(spark, folder).collect())
    for cut in ("nothing", "some days", "all but emptied"):
        table, prepared = _prepared(spark, folder)
        if cut == "some days":
            table.publish(prepared, days=prepared.affected[: max(1, len(prepared.affected) // 2)])
        elif cut == "all but emptied":
            table.publish(prepared, days=[d for d in prepared.affected if d not in prepared.emptied])
        table.republish(prepared.scratch)
        assert _stored(table) == expected, cut
        table.republish(prepared.scratch)
        assert _stored(table) == expected, cut
