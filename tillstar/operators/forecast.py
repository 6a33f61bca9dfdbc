"""Monthly demand by product: forecasts of coming months and of known ones.

A forecast is a weighted mean of the product's last months.  How fast the weights fall
is learnt from the lines before the months to forecast: each of ``DECAYS`` forecasts
the last known months from those before them, and the one with the smallest summed
error is used.  A decay of 0 repeats the last month, so that rule can always win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Star
from .marts import sale

#: Weight of a month against the one after it.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0)
#: Months that a mean may reach back to.
MEMORY = 12
SCHEMA = "product_key long, stock_code string, ym string, is_test int, actual_units long, forecast_units double"


def monthly_units(star: Star) -> DataFrame:
    """Units sold per product and month (numbered through the years), services left out."""
    per_day = star.fact_sales.where(sale()).groupBy("product_key", "date_key").agg(F.sum("quantity").alias("units"))
    goods = star.dim_product.where("is_service = 0").select("product_key", "stock_code")
    dated = per_day.join(F.broadcast(star.dim_date.select("date_key", "year", "month")), "date_key").join(goods, "product_key")
    return dated.groupBy("product_key", "stock_code", (F.col("year") * 12 + F.col("month") - 1).alias("month")).agg(
        F.sum("units").cast("long").alias("units"))


def _mean(before: int, decay: float):
    """Weighted mean of a product's units in the ``MEMORY`` months before ``before``,
    from its first month on; months without sales count as zero."""
    age = F.lit(before - 1) - F.col("month")
    weight = F.when(age == 0, 1.0).otherwise(F.pow(F.lit(decay), age.cast("double")))
    known = F.least(F.lit(before) - F.min("month"), F.lit(MEMORY))
    total = known.cast("double") if decay == 1 else (1 - F.pow(F.lit(decay), known.cast("double"))) / (1 - decay)
    return F.sum(F.when(age < MEMORY, F.col("units") * weight).otherwise(0.0)) / total


def _forecasts(units: DataFrame, before: int, decays: tuple[float, ...]) -> DataFrame:
    return units.where(F.col("month") < before).groupBy("product_key", "stock_code").agg(
        *[_mean(before, d).alias(f"_{i}") for i, d in enumerate(decays)])


def _best_decay(units: DataFrame, before: int, horizon: int) -> float:
    """The decay that would have served best for the ``horizon`` months before ``before``."""
    made = _forecasts(units, before - horizon, DECAYS)
    months = F.explode(F.sequence(F.lit(before - horizon), F.lit(before - 1))).alias("month")
    judged = made.select("*", months).join(units, ["product_key", "stock_code", "month"], "left")
    actual = F.coalesce("units", F.lit(0))
    errors = judged.agg(*[F.sum(F.abs(F.col(f"_{i}") - actual)) for i in range(len(DECAYS))]).first()
    return min(zip(errors, DECAYS))[1] if errors[0] is not None else DECAYS[0]


def forecast_demand(star: Star, horizon: int = 3) -> DataFrame:
    """Forecasts of the units of every product for ``horizon`` months from the last month
    on (which may be incomplete and is not used), and for the ``horizon`` months before
    it (``is_test`` 1), made only from lines before those and beside the actual units.
    """
    units = monthly_units(star).checkpoint()  # a row per product and month
    last = units.agg(F.max("month")).first()[0]
    if last is None:
        return units.sparkSession.createDataFrame([], SCHEMA)
    out = None
    for first, is_test in ((last - horizon, 1), (last, 0)):
        months = F.explode(F.sequence(F.lit(first), F.lit(first + horizon - 1))).alias("month")
        made = _forecasts(units, first, (_best_decay(units, first, horizon),)).select("*", months)
        rows = made.join(units, ["product_key", "stock_code", "month"], "left").select(
            "product_key", "stock_code",
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("ym"),
            F.lit(is_test).alias("is_test"), (F.coalesce("units", F.lit(0)) if is_test else F.lit(None)).cast("long").alias("actual_units"),
            F.col("_0").alias("forecast_units"))
        out = rows if out is None else out.unionByName(rows)
    return out
