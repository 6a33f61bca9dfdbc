"""How later loads of staging changed months that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money
from .staging import clean_staging


def restated_months(stg: DataFrame) -> DataFrame:
    """Revenue and returns of each month before and after every load that
    brought new lines for it.

    A line belongs to the earliest load that holds it, so a load that is appended
    twice changes nothing.  Lines are summed by load and month before anything is
    ordered; loads are numbered in one task, as there is one row for each.
    """
    loads = stg.select(F.col("_loaded_at").alias("loaded_at")).distinct()
    loads = loads.withColumn("load_no", F.row_number().over(Window.orderBy("loaded_at")))
    amount = F.round(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"), 2)
    lines = clean_staging(stg, keep=("_loaded_at",)).where(F.col("stock_code").isNotNull())
    brought = lines.groupBy(F.col("_loaded_at").alias("loaded_at"), F.date_format("invoice_ts", "yyyy-MM").alias("ym")).agg(
        F.count(F.lit(1)).alias("new_lines"),
        F.coalesce(F.sum(F.when(F.col("is_return") == 0, amount)), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("is_return") == 1, -amount)), F.lit(0)).alias("returns"),
    )
    so_far = Window.partitionBy("ym").orderBy("loaded_at")
    figures = []
    for name in ("revenue", "returns"):
        after = F.sum(name).over(so_far)
        figures += [money(after - F.col(name)).alias(f"{name}_before"), money(after).alias(f"{name}_after")]
    return brought.select("loaded_at", "ym", "new_lines", *figures).join(loads, "loaded_at").select(
        "load_no", "loaded_at", "ym", "new_lines", *[f"{n}_{w}" for n in ("revenue", "returns") for w in ("before", "after")])
