"""Per-row business expressions of the revenue table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curdflow.functions.dates import as_date

UUID = r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
# Follows the bytes of any other text, which so are never as few as a UUID's 16.
NO_UUID = bytes(17)


def total_revenue(price: Column, quantity: Column) -> Column:
    """Price times quantity in double precision, deliberately not rounded."""
    return (price * quantity.cast("double")).cast("double")


def stamp_batch_date(df: DataFrame, ds: dt.date | str, column: str = "updated_at") -> DataFrame:
    """Set ``column`` to the batch date on every row, replacing what was there."""
    return df.withColumn(column, F.lit(as_date(ds)))


def category_label(name: Column, swiss_names: Iterable[str]) -> Column:
    """'Swiss' when the name is exactly on the list, else 'Other' (null too)."""
    names = list(swiss_names)
    return F.when(name.isin(names), F.lit("Swiss")).otherwise(F.lit("Other"))


def short_id(text: Column) -> Column:
    """An id as binary, different for different texts: 16 bytes for a UUID, which takes 36 as text.

    For rows on their way through a shuffle; ``long_id`` gives the text back.
    """
    other = F.concat(text.cast("binary"), F.lit(NO_UUID))
    return F.when(text.rlike(UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(other)


def long_id(short: Column) -> Column:
    """The text that ``short_id`` was made of."""
    parts = [F.hex(F.substring(short, start, n)) for start, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    other = F.substring(short, F.lit(1), F.length(short) - len(NO_UUID)).cast("string")
    return F.when(F.length(short) == 16, F.lower(F.concat_ws("-", *parts))).otherwise(other)


def with_ids(rows: DataFrame, form: Callable[[Column], Column], *names: str) -> DataFrame:
    """The rows with the named ids in another form, ``short_id`` or ``long_id``."""
    return rows.withColumns({name: form(F.col(name)) for name in names})
