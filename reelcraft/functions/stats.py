"""Aggregate expressions with exact arithmetic where ordering depends on them.

Means of doubles summed in floating point depend on summation order, so two
groups with the same true mean can differ in the last bit and swap places in
a ranking. Summing in a wide decimal is exact and associative, so partial
aggregation across any number of tasks gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for ~1e20 in magnitude with 18 fractional digits.
EXACT_DECIMAL = "decimal(38,18)"


def exact_sum(col: Column) -> Column:
    """Exact sum of a double column (as a decimal)."""
    return F.sum(col.cast(EXACT_DECIMAL))


def exact_mean(col: Column) -> Column:
    """Exact mean of a double column as a decimal; use it as a sort key."""
    return exact_sum(col) / F.count(col)



def floor_div(col: Column, divisor: int) -> Column:
    """Exact floor division of an integer column by a positive constant (also
    for negative values), without going through floating point."""
    return ((col - F.pmod(col, F.lit(divisor))) / divisor).cast("long")
