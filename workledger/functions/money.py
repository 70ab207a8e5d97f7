"""Exact money arithmetic on decimal(19,4).

Money is never converted to floating point. A mean truncates toward zero
at four decimals; a product with a rate factor rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workledger.schema import MONEY

_SCALE = 10000


def truncated_mean(c: str | Column) -> Column:
    """Mean of a money column, NULLs ignored, truncated toward zero to 4 places.

    NULL when every value is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return truncated_ratio(F.sum(col), F.count(col))


def truncated_ratio(total: Column, n: Column) -> Column:
    """``total / n`` for a money total, truncated toward zero to 4 places.

    Computed as (total * 10^4) div n. `div` on decimals is exact and
    truncates toward zero; only the quotient (the mean in units of 0.0001)
    has to fit a long, whatever the size of the total. Lets callers combine
    partial sums and counts before dividing. NULL when n is 0 or NULL.
    """
    units = F.call_function("div", total * F.lit(_SCALE), F.when(n > 0, n))
    return (units.cast("decimal(38,0)") / F.lit(_SCALE)).cast(MONEY)


def round_money(c: Column) -> Column:
    """Round half up to 4 places and type as money."""
    return F.round(c, 4).cast(MONEY)
