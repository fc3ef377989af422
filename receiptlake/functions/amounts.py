"""Sums of money that do not depend on the order of the rows.

Amounts are doubles of any size.  Those that a decimal holds exactly are summed
as decimals; the few others (very large, or with very many decimal places) are
summed as doubles beside them.  Both parts always count.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Amounts below this leave room for more additions than a table has rows.
_LARGEST_EXACT = 1e12


def _sum(value: Column | str, over: WindowSpec | None) -> Column:
    return F.sum(value) if over is None else F.sum(value).over(over)


def amount_total(amount: str, quantity: str | None = None, over: WindowSpec | None = None) -> Column:
    """Aggregate: total of ``amount``, or of ``amount`` times an integer ``quantity``, in two parts."""
    value = F.col(amount)
    exact = value.try_cast("decimal(26,12)")
    fits = exact.cast("double") == value
    if quantity:
        exact = exact * F.col(quantity).cast("decimal(10,0)")
        value = value * F.col(quantity)
    fits = F.coalesce(fits & (F.abs(value) < _LARGEST_EXACT), F.lit(False))
    return F.struct(
        _sum(F.when(fits, exact).cast("decimal(38,12)"), over).alias("exact"),
        _sum(F.when(~fits, value), over).alias("other"),
    )


def combined_total(total: str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the total of totals made by ``amount_total``."""
    return F.struct(_sum(f"{total}.exact", over).alias("exact"), _sum(f"{total}.other", over).alias("other"))


def added(a: Column, b: Column) -> Column:
    """The total of two totals, either of which may have nothing."""

    def plus(part: str, kind: str) -> Column:
        x, y = a[part].cast(kind), b[part].cast(kind)
        return F.coalesce(x + y, x, y).alias(part)

    return F.struct(plus("exact", "decimal(37,12)"), plus("other", "double"))


def as_double(total: Column) -> Column:
    """A total as a double; NULL where nothing was added.

    The part summed as doubles is taken to 14 digits, so that equal amounts
    added in another order stay equal.
    """
    exact, other = total["exact"].cast("double"), F.format_string("%.13e", total["other"]).cast("double")
    return F.when(total["other"].isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + other)
