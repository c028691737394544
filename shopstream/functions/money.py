"""Money columns.

Amounts are decimals with two places. A floating-point input is rounded half
up to cents, on its shortest decimal spelling, so ``8.970000000000001`` is
``8.97``. Sums of decimals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import MONEY, PRICE


def to_price(value: Column) -> Column:
    """A unit price as ``decimal(12,2)``, rounded half up; null if it does not fit."""
    return value.try_cast(PRICE)


def to_money(value: Column) -> Column:
    """An amount as ``decimal(18,2)``, rounded half up; null if it does not fit."""
    return value.try_cast(MONEY)


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times unit price, exact, as ``decimal(18,2)``."""
    return (quantity.cast("decimal(10,0)") * price).try_cast(MONEY)


def money_total(amount: Column) -> Column:
    """Exact sum of amounts, typed back to ``decimal(18,2)``."""
    return F.sum(amount).try_cast(MONEY)
