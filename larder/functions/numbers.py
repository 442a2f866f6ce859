"""Numeric coercions of feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def cut_to_bigint(col: Column, dtype: T.DataType) -> Column:
    """Cut toward zero to bigint: NaN, infinities and out-of-range values become NULL.

    Spark's cast from a fractional type truncates toward zero, as the
    export's loader does (59.9 gives 59, -9.9 gives -9).
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(col), col.try_cast(T.LongType()))
    if isinstance(dtype, T.LongType):
        return col
    return col.try_cast(T.LongType())


def outside_int32(col: Column, dtype: T.DataType) -> Column:
    """True where a value is not NULL or NaN but does not fit a 32-bit integer once cut.

    Infinite values violate; NaN and NULL do not.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = F.when(F.isnan(col), None).otherwise(F.expr("0") + col)
        return F.coalesce(
            (F.abs(whole) == float("inf")) | (whole <= float(INT32_MIN) - 1) | (whole >= float(INT32_MAX) + 1),
            F.lit(False),
        )
    wide = col.try_cast(T.DecimalType(38, 0))
    return F.coalesce((wide < INT32_MIN) | (wide > INT32_MAX), F.lit(False))
