"""Number parsing, rounding and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import _col, strip

# Plain decimal numbers with an optional exponent; anything else ('12d',
# '1,499.00', '$5', '10%', 'inf', 'NaN', 'two', '') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(c: Column | str) -> Column:
    """NUMBER: the stripped text read as a double when it is a plain decimal
    number, else null. Values too large for a double are null as well.
    The text is matched once per value."""
    s = strip(c)
    d = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(d) != F.lit(float("inf"))), d)


def as_integer(num: Column) -> Column:
    """A parsed number truncated toward zero as a long (null stays null)."""
    return num.try_cast("long")


def integer(c: Column | str, default: int) -> Column:
    """INTEGER(x, d): NUMBER truncated toward zero, or ``default`` when null."""
    return F.coalesce(as_integer(number(c)), F.lit(default).cast("long"))


def round2(x: Column) -> Column:
    """Round to two decimals as rint(100 * x) / 100: ties go to the even cent
    after scaling, so 0.125 gives 0.12 and 1.015 gives 1.01."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def ratio2(total: Column, count: Column) -> Column:
    """rint(100 * total / count) / 100 in doubles: a cent-rounded average."""
    return F.rint(F.lit(100.0) * total / count.cast("double")) / F.lit(100.0)


def net_revenue(unit_price: Column, quantity: Column, discount_pct: Column) -> Column:
    """unit_price * quantity * (1 - discount_pct / 100), evaluated in that order
    in doubles, then rounded to cents."""
    v = unit_price * quantity.cast("double") * (F.lit(1.0) - discount_pct / F.lit(100.0))
    return round2(v)


def margin_pct(sell_price: Column, cost_price: Column) -> Column:
    """(sell - cost) / sell * 100 rounded to cents; null when sell is null or 0
    or cost is null."""
    m = F.try_divide(sell_price - cost_price, sell_price) * F.lit(100.0)
    return F.when((sell_price != 0) & cost_price.isNotNull(), round2(m))


def cents(x: Column | str) -> Column:
    """A cent-rounded money value as a whole number of cents, held in a double.

    Sums of whole doubles are exact, in any order, up to 2**53 cents (90
    trillion); beyond it they round like any double, but never overflow."""
    return F.rint(_col(x) * F.lit(100.0))


def from_cents(total: Column) -> Column:
    """Cents back to a double amount."""
    return total.cast("double") / F.lit(100.0)


def decimal_sum(x: Column | str) -> Column:
    """Exact sum of parsed amounts of up to six decimals as a double, 0 when
    the group has no value. Summed as decimal so the result does not depend
    on partitioning; a group with amounts too large for that is summed in
    doubles."""
    exact = _col(x).try_cast("decimal(38,6)")
    total = F.when(F.count(exact) == F.count(_col(x)), F.try_sum(exact)).cast("double")
    return F.coalesce(total, F.sum(_col(x)), F.lit(0.0))
