"""Exact money and ratio arithmetic.

Money stays decimal end to end.  Ratios divide decimals (Spark keeps at
least 16 fractional digits for the operand sizes used here) and then round
half up, which is what ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MONEY, RATE


def money(col: Column) -> Column:
    """Cast an exact sum to the money type decimal(22,2)."""
    return col.cast(MONEY)


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def ratio(num: Column, den: Column, scale: int, precision: int = 12) -> Column:
    """num / den rounded half up to ``scale`` decimals; NULL when den is 0 or NULL."""
    exact = F.try_divide(num.cast("decimal(22,2)"), F.when(den != 0, den).cast("decimal(22,2)"))
    return F.round(exact, scale).cast(T.DecimalType(precision, scale))


def rate(num: Column, den: Column) -> Column:
    """A rate rounded half up to 4 decimals, decimal(12,4)."""
    return ratio(num, den, 4).cast(RATE)


def money_ratio(num: Column, den: Column) -> Column:
    """A money average rounded half up to 2 decimals, decimal(22,2)."""
    return ratio(num, den, 2, 22).cast(MONEY)


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean of integer or decimal values from their exact sum and count,
    rounded half up to ``scale`` decimals."""
    exact = F.try_divide(total.cast("decimal(30,2)"), F.when(count != 0, count).cast("decimal(20,0)"))
    return F.round(exact, scale).cast(T.DecimalType(precision, scale))


def round_cents_half_even(price: Column) -> Column:
    """price * 100 in double arithmetic, rounded half to even, / 100 as decimal(10,2)."""
    return (F.rint(price * F.lit(100.0)) / F.lit(100.0)).cast(T.DecimalType(10, 2))


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def half_up_sql(num: str, den: str, scale: int, out: str, num_scale: int = 2, den_scale: int = 2) -> str:
    """DuckDB text of num / den rounded half away from zero to ``scale``
    decimals, computed in 128-bit integers (DuckDB divides decimals as
    doubles).  ``num_scale`` and ``den_scale`` are the decimal scales of the
    operands; NULL when den is 0 or NULL."""
    a = f"CAST(ROUND(({num}) * {10 ** num_scale}) AS HUGEINT) * {10 ** (scale + den_scale)}"
    b = f"CAST(ROUND(({den}) * {10 ** den_scale}) AS HUGEINT) * {10 ** num_scale}"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = f"CAST('1e-{scale}' AS DECIMAL(38,{scale}))" if scale else "1"
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS {out}) END"
