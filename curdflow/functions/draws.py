"""Repeatable random draws as native column expressions.

Every draw hashes (seed, table, batch date, column, row id) with ``xxhash64``.
The result depends only on those inputs, so a generated table is the same at
any partition count and any number of executors, and nothing runs in Python
per row.  ``rand(seed)`` and ``uuid(seed)`` are avoided because their values
change with the partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curdflow.functions.dates import as_date
from curdflow.functions.vocab import FAMILY_NAMES, GIVEN_NAMES


class Draws:
    """Hash-based draws for one generated table of one batch."""

    def __init__(self, seed: int, table: str, ds: dt.date | str, row_id: Column | str = "id"):
        self.seed = int(seed)
        self.table = table
        self.ds = str(as_date(ds))
        self.row_id = F.col(row_id) if isinstance(row_id, str) else row_id

    def hash(self, column: str, salt: int = 0) -> Column:
        """A 64-bit hash of the draw's inputs, as a signed bigint."""
        return F.xxhash64(
            F.lit(self.seed), F.lit(self.table), F.lit(self.ds), F.lit(column), F.lit(salt), self.row_id
        )

    def below(self, column: str, n: Column | int, salt: int = 0) -> Column:
        """An integer uniform on [0, n)."""
        bound = n if isinstance(n, Column) else F.lit(int(n))
        return F.pmod(self.hash(column, salt), bound.cast("long"))

    def uuid4(self, column: str) -> Column:
        """Version-4 UUID text: 8-4-4-4-12 lower-case hex, variant 8, 9, a or b."""
        hexes = F.lower(
            F.concat(
                F.lpad(F.hex(self.hash(column, 1)), 16, "0"),
                F.lpad(F.hex(self.hash(column, 2)), 16, "0"),
            )
        )
        variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (self.below(column, 4, 3) + 1).cast("int"))
        return F.concat_ws(
            "-",
            F.substring(hexes, 1, 8),
            F.substring(hexes, 9, 4),
            F.concat(F.lit("4"), F.substring(hexes, 14, 3)),
            F.concat(variant, F.substring(hexes, 18, 3)),
            F.substring(hexes, 21, 12),
        )

    def choice(self, column: str, values: Sequence[str | None]) -> Column:
        """A uniform pick from ``values``; a None entry yields null."""
        arr = F.array(*[F.lit(v).cast("string") for v in values])
        return F.element_at(arr, (self.below(column, len(values)) + 1).cast("int"))

    def person_name(self, column: str = "user_name") -> Column:
        """A given name and a family name, drawn independently."""
        return F.concat_ws(" ", self.choice(column + ":given", GIVEN_NAMES), self.choice(column + ":family", FAMILY_NAMES))

    def day_between(self, column: str, lo: Column, hi: Column) -> Column:
        """A day uniform on [lo, hi], both inclusive."""
        span = F.datediff(hi, lo) + 1
        return F.date_add(lo, self.below(column, span).cast("int"))

    def birth_date(self, as_of: Column, column: str = "date_of_birth") -> Column:
        """Birth date of someone aged 18 to 70 on ``as_of``."""
        lo = F.date_add(F.add_months(as_of, -71 * 12), 1)
        hi = F.add_months(as_of, -18 * 12)
        return self.day_between(column, lo, hi)

    def within_three_years(self, as_of: Column, column: str = "sign_up_date") -> Column:
        """A day from ``as_of`` minus three years to ``as_of``."""
        return self.day_between(column, F.add_months(as_of, -36), as_of)

    def price_cents(self, column: str = "price", lo_cents: int = 500, hi_cents: int = 2500) -> Column:
        """A whole number of cents, uniform on [lo, hi], as a double amount."""
        cents = F.lit(lo_cents) + self.below(column, hi_cents - lo_cents + 1)
        return (cents / F.lit(100.0)).cast("double")

    def quantity(self, column: str = "quantity") -> Column:
        """A sale quantity uniform on 1..9."""
        return (F.lit(1) + self.below(column, 9)).cast("long")
