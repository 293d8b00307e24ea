"""Lenient casts from raw listing text to analysis types.

Raw numbers arrive as text such as ``1994.0``, ``1994`` or ``1994.5``, and
junk such as ``19xx`` or ``n/a``. A decimal number (optional sign and
fraction) is truncated toward zero; anything else, and out-of-range values,
becomes null. The casts never fail a job, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Exact intermediate type for truncating doubles to integers.
_EXACT = "decimal(38,10)"


def _integral(col: Column, source: DataType, target: str) -> Column:
    if isinstance(source, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col.try_cast(_EXACT).try_cast(target))
    if isinstance(source, NumericType):
        return col.try_cast(target)
    text = col.cast("string")
    # Only the digits before the point count, however long the fraction is.
    whole = F.concat(F.regexp_extract(text, "^([+-]?)", 1), F.lit("0"),
                     F.regexp_extract(text, "^[+-]?([0-9]*)", 1))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast(target))


def to_int(col: Column, source: DataType = StringType()) -> Column:
    """Truncating, null-on-junk cast to int."""
    return _integral(col, source, "int")


def to_long(col: Column, source: DataType = StringType()) -> Column:
    """Truncating, null-on-junk cast to bigint."""
    return _integral(col, source, "bigint")


def to_double(col: Column, source: DataType = StringType()) -> Column:
    """Null-on-junk cast to double; doubles (NaN included) pass through."""
    if isinstance(source, DoubleType):
        return col
    return col.try_cast("double")
