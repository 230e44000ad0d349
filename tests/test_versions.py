"""The versioned revenue table against a plain day-by-day merge."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from curdflow import jobs
from curdflow.operators import enrich as E
from curdflow.schemas import STORED_COLUMNS, TARGET_COLUMNS
from curdflow.session import new_work_dir
from curdflow.sources.tables import LandedTables

DAYS = [dt.date(2024, 1, day) for day in range(1, 7)]


def replay(stored, sources, days):
    """Merge (ds, 13 columns) rows day by day: the rows, the log of changes and the refused days."""
    rows, log, refused = list(stored), [], []
    for day in days:
        by_key = defaultdict(list)
        for source in sources:
            if source[0] == day:
                by_key[source[1]].append((*source[1:], day))
        held = {row[0] for row in rows}
        if any(len(found) > 1 and key in held for key, found in by_key.items()):
            refused.append(day)
            continue
        kept = []
        for row in rows:
            if row[0] in by_key:
                log += [(day, "before", *row[:13]), (day, "after", *by_key[row[0]][0][:13])]
                row = by_key[row[0]][0]
            kept.append(row)
        new = [row for key, found in by_key.items() if key not in held for row in found]
        log += [(day, "insert", *row[:13]) for row in new]
        rows = kept + new
    return Counter(rows), Counter(log), refused


def stored_rows(df):
    return Counter(map(tuple, df.select(*STORED_COLUMNS).collect()))


def refused(table):
    return [turn.ds for turn in table.version().turns if turn.status == "refused"]


def test_landed_days_and_totals(spark):
    folder = data_dir("sf0.001")
    t = LandedTables(spark, folder)
    source = E.multi_day_source(t.landed("sales"), t.landed("users"), t.landed("cheeses"), t.landed("utms"))
    sources = [tuple(row) for row in source.select("ds", *TARGET_COLUMNS).collect()]
    stored = [tuple(row) for row in t.target().collect()]
    days = jobs._landed_days(t)
    rows, log, _ = replay(stored, sources, days)
    assert Counter(map(tuple, jobs.target_changes(spark, folder).collect())) == log
    bad = dt.date(2024, 1, 15)
    assert stored_rows(jobs.undo_day(spark, folder, bad)) == replay(stored, sources, [day for day in days if day != bad])[0]
    by_day, shoppers = defaultdict(list), set()
    for row, count in rows.items():
        by_day[row[13]] += [row] * count
    found = {row["sale_day"]: row for row in jobs.running_totals(spark, folder).collect()}
    assert found.keys() == by_day.keys()
    for day in sorted(by_day, key=lambda day: (day is None, day)):
        held, total = by_day[day], found[day]
        assert (total["sales"], total["quantity"]) == (len(held), sum(row[5] or 0 for row in held))
        assert total["revenue"] == pytest.approx(sum(row[12] or 0 for row in held))
        shoppers |= {row[1] for row in held if row[1]}
        assert total["shoppers_to_date"] is None if day is None else total["shoppers_to_date"] == pytest.approx(len(shoppers), rel=0.05)


@pytest.mark.parametrize("most", [1000, 7])
def test_compaction_keeps_rows_and_finds_keys_in_few_files(spark, most):
    t = LandedTables(spark, data_dir("sf0.001"))
    table = jobs._versioned(t, new_work_dir(spark, "test-compact"))
    rows = stored_rows(t.target())
    table.compact(most)
    assert stored_rows(table.read()) == rows
    per_day, files = Counter(), defaultdict(list)
    for row, count in rows.items():
        per_day[row[13]] += count
    for file in sorted(table.files().collect(), key=lambda file: file["file_no"]):
        files[file["sale_day"]].append(file)
    assert files.keys() == per_day.keys()
    for day, found in files.items():
        assert len(found) == -(-per_day[day] // most) and max(file["rows"] for file in found) <= most
        assert all(one["last_sale_id"] <= two["first_sale_id"] for one, two in zip(found, found[1:]))
    key = max(rows)[0] if None not in {row[13] for row in rows} else next(iter(rows))[0]
    found = table.find(key)
    assert stored_rows(found) == Counter({row: count for row, count in rows.items() if row[0] == key})
    assert len(found.inputFiles()) <= 2
