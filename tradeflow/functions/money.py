"""Exact decimal money arithmetic.

Prices are ``decimal(18,2)`` and quantities integers, so ``quantity * unit_price`` is exact
(``decimal(29,2)``) and sums of it are ``decimal(38,2)``. Means are rounded half up once, at the
requested scale, by dividing the exact sum by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SUM = DecimalType(38, 2)


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact ``quantity * unit_price``; NULL when either side is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast(DecimalType(10, 0)) * p


def money_sum(col: str | Column) -> Column:
    """SUM of money as ``decimal(38,2)``; NULL over no non-NULL values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def mean_half_up(total: str | Column, count: str | Column, precision: int = 22) -> Column:
    """``total / count`` rounded half up once to ``decimal(precision, 6)``; NULL when count is 0.

    ``total`` is an exact decimal sum with two places and ``count`` the number of summed values.
    Dividing ``decimal(38,2)`` by ``decimal(20,0)`` yields scale 6 directly under Spark's decimal
    rules, so there is a single rounding step (``avg`` itself rounds twice).
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    quotient = t.cast(MONEY_SUM) / n.cast(DecimalType(20, 0))
    return F.when(n > 0, quotient).cast(DecimalType(precision, 6))
