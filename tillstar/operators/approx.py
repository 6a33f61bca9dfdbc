"""Sketch-based variants for very large facts.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), so each task keeps a fixed-size state and no exact distinct set or
full sort is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Star
from .marts import sale, with_calendar

QUANTILES = (0.2, 0.4, 0.6, 0.8)


def approx_customers_monthly(star: Star, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct buying customers (guests as one) per ym."""
    lines = with_calendar(star, "ym")
    return lines.groupBy("ym").agg(
        F.approx_count_distinct(F.when(sale(), F.col("customer_key")), rsd).cast("double").alias("customers_estimate")
    )


def approx_monetary_quintiles(rfm: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate cut points of positive monetary values; each cut is an
    actual value, within 1/accuracy in rank."""
    positive = rfm.filter(F.col("monetary") > 0)
    cuts = positive.agg(
        F.percentile_approx("monetary", list(quantiles), accuracy).alias("_cuts")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return cuts.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_cuts").alias("monetary_cut")))).select(
        F.col("quantile").cast("double"), F.col("monetary_cut").cast("decimal(22,2)")
    )
