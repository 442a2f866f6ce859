"""Exact money arithmetic.

Prices are whole roubles and discounts whole percents, so every amount the
marts need is an integer number of 1/100 or 1/10000 roubles.  Amounts are
carried as ``decimal(38,0)`` counts of those units and converted to roubles
once, at the end, with halves rounded away from zero.  Nothing passes
through a double, so results do not depend on binary rounding.

Overflow never raises and never wraps: the ``try_`` forms give NULL, and an
amount too large for ``decimal(12,2)`` becomes NULL when it is stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.tables import MONEY, MONEY_SUM

WIDE = T.DecimalType(38, 0)
_ID = T.DecimalType(20, 0)


def _wide(col: Column) -> Column:
    return col.cast(_ID)


def percent_left(pct: Column) -> Column:
    """100 - pct as an exact decimal, a NULL percentage counting as 0."""
    return F.lit(100).cast(_ID) - _wide(F.coalesce(pct, F.lit(0)))


def discounted_price(price: Column, pct: Column) -> Column:
    """price × (100 − pct), that is the discounted price in hundredths of a rouble.

    The percentage is not limited to 0–100: 100 gives 0, above 100 a
    negative price, a negative one a mark-up.
    """
    return F.try_multiply(_wide(price), percent_left(pct))


def fulfilled_quantity(qty: Column, canceled: Column) -> Column:
    """Ordered minus canceled quantity, floored at 0."""
    return F.greatest(qty - canceled, F.lit(0))


def times(amount: Column, factor: Column) -> Column:
    """Exact product of an amount and a whole-number factor; NULL on overflow."""
    return F.try_multiply(amount, _wide(factor))


def apply_order_discount(hundredths: Column, pct: Column) -> Column:
    """An amount in hundredths of a rouble after an order discount, in 1/10000 rouble."""
    return F.try_multiply(hundredths, percent_left(pct))


def ten_thousandths_to_money(amount: Column, dtype: T.DecimalType = MONEY) -> Column:
    """1/10000-rouble units to roubles, rounded half away from zero to cents.

    NULL when the value does not fit ``dtype``.
    """
    roubles = F.try_multiply(amount, F.lit(Decimal("0.0001")))
    return F.round(roubles, 2).try_cast(dtype)


def hundredths_to_money(amount: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Hundredths of a rouble to roubles (exact, no rounding needed)."""
    return F.try_multiply(amount, F.lit(Decimal("0.01"))).try_cast(dtype)


def roubles_to_ten_thousandths(amount: Column) -> Column:
    """Whole roubles as 1/10000-rouble units."""
    return F.try_multiply(_wide(amount), F.lit(10000).cast(_ID))


def money_sum(col: Column) -> Column:
    """Exact sum of money values, NULLs skipped, as ``decimal(18,2)``."""
    return F.try_sum(col.cast(T.DecimalType(38, 2))).try_cast(MONEY_SUM)
