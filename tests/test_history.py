"""Shopper history, orphan recovery, forgotten shoppers and the forecast, against plain versions."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

from compare import norm
from conftest import data_dir
from curdflow import jobs
from curdflow.operators import history
from curdflow.schemas import TARGET_COLUMNS
from curdflow.session import new_work_dir
from curdflow.sources.tables import LandedTables


def plain(df):
    return [row.asDict() for row in df.collect()]


def stored(rows):
    return Counter(tuple(norm(row[name]) for name in [*TARGET_COLUMNS, "sale_day"]) for row in rows)


def plain_periods(rows):
    """user_id, compared name, birth and sign-up date, first and last day of every period."""
    by_user, out = defaultdict(lambda: defaultdict(list)), []

    def key(row):
        name = row["user_name"]
        name = None if name is None else unicodedata.normalize("NFC", name).lower().strip(" ")
        return name, row["date_of_birth"], row["sign_up_date"]

    for row in rows:
        by_user[row["user_id"]][row["ds"]].append(key(row))
    for user, days in by_user.items():
        held, periods = (None, None, None), []
        for day in sorted(days):
            counted = max(days[day], key=lambda values: [(value is not None, value) for value in values])
            now = tuple(new if new is not None else old for new, old in zip(counted, held))
            if not periods or now != held:
                periods.append((day, now))
            held = now
        ends = [day - dt.timedelta(1) for day, _ in periods[1:]] + [None]
        out += [(user, *now, day, end) for (day, now), end in zip(periods, ends)]
    return Counter(out)


def test_periods_of_shoppers(spark):
    made_up = [
        ("a", " Zoé ", None, None, 1), ("a", "ZOÉ", dt.date(1990, 1, 1), None, 2), ("a", None, None, None, 3),
        ("a", "Zoé", dt.date(1990, 1, 2), None, 4), ("a", "Zoé", None, None, 4), ("b", None, None, None, 1), ("b", None, None, None, 5),
    ]
    schema = "user_id string, user_name string, date_of_birth date, sign_up_date date, ds date"
    small = spark.createDataFrame([(*row[:4], dt.date(2024, 1, row[4])) for row in made_up], schema)
    landed = LandedTables(spark, data_dir("sf0.001")).landed("users")
    for shoppers in (small, landed):
        found = plain(history.shopper_periods(shoppers))
        names = {row["user_name"] for row in plain(shoppers)}
        assert all(row["user_name"] in names for row in found)
        again = [{**row, "ds": row["valid_from"]} for row in found]
        compared = Counter()
        for row in again:
            name = row["user_name"] and unicodedata.normalize("NFC", row["user_name"]).lower().strip(" ")
            compared[row["user_id"], name, row["date_of_birth"], row["sign_up_date"], row["valid_from"], row["valid_to"]] += 1
        assert compared == plain_periods(plain(shoppers))


def test_orphans_are_recovered_once(spark):
    folder, target = data_dir("sf0.001"), f"{new_work_dir(spark, 'test-orphans')}/revenue"
    t = LandedTables(spark, folder)
    jobs._stored(spark, t, "", target).overwrite_all(t.target())
    first = stored(plain(jobs.recover_orphan_sales(spark, folder, target)))
    dimensions = {}
    for name, key in (("users", "user_id"), ("cheeses", "cheese_id"), ("utms", "utm_id")):
        rows = defaultdict(lambda: defaultdict(list))
        for row in plain(t.landed(name)):
            rows[row[key]][row["ds"]].append(row)
        dimensions[key] = rows
    before = plain(t.target())
    held, recovered, lost = {row["sale_id"] for row in before}, defaultdict(list), Counter()
    for sale in plain(t.landed("sales")):
        if sale["sale_date"] is None:
            continue
        last = {key: max((day for day in rows.get(sale[key], ()) if day <= sale["ds"]), default=None) for key, rows in dimensions.items()}
        if set(last.values()) == {sale["ds"]}:
            continue
        if None in last.values():
            lost[sale["sale_id"], sale["ds"], ", ".join(key for key, day in last.items() if day is None)] += 1
            continue
        for user in dimensions["user_id"][sale["user_id"]][last["user_id"]]:
            for cheese in dimensions["cheese_id"][sale["cheese_id"]][last["cheese_id"]]:
                for utm in dimensions["utm_id"][sale["utm_id"]][last["utm_id"]]:
                    revenue = None if None in (cheese["price"], sale["quantity"]) else cheese["price"] * sale["quantity"]
                    row = {**user, **cheese, **utm, **sale, "total_revenue": revenue, "sale_day": sale["sale_date"].date()}
                    recovered[sale["sale_id"]].append(row)
    new = [row for key, rows in recovered.items() if key not in held for row in rows if row["ds"] == max(r["ds"] for r in rows)]
    assert new and first == stored(before + new)
    assert stored(plain(jobs.recover_orphan_sales(spark, folder, target))) == first
    assert Counter(map(tuple, jobs.lost_orphan_sales(spark, folder).collect())) == lost


def test_idle_shoppers_are_forgotten(spark):
    folder, cutoff = data_dir("sf0.001"), dt.date(2024, 2, 1)
    t = LandedTables(spark, folder)
    before, sales = plain(t.target()), plain(t.landed("sales"))
    active = {row["user_id"] for row in before + sales if row["sale_date"] and row["sale_date"].date() >= cutoff}
    expected = [row if row["user_id"] is not None and row["user_id"] in active else {**row, "user_id": None, "user_name": None} for row in before]
    assert stored(plain(jobs.forget_shoppers(spark, folder, cutoff))) == stored(expected)


def test_forecast_beats_repeating_the_week_and_sees_no_later_day(spark):
    folder = data_dir("sf0.01")
    rows = plain(jobs.demand_forecast(spark, folder))
    assert len({(row["cheese_name"], row["day"]) for row in rows}) == len(rows) == 7 * len({row["cheese_name"] for row in rows})
    assert all(row["units"] >= 0 for row in rows)
    errors = plain(jobs.demand_forecast_errors(spark, folder))
    assert len(errors) == 4 and all(row["error"] <= 1.2 * row["error_of_repeating"] for row in errors)
