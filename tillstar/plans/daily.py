"""Stored daily tables behind the dashboard.

Both tables are kept by month.  A refresh computes only the months that late fact
lines fall in, from all lines of those months, so that an invoice with early and late
lines counts once; the files of other months are not written.  Slices read the stored
tables and need no fact line.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..operators.slices import daily_orders, daily_sales
from ..sources.tables import Star, read_table, table_path

SALES, ORDERS = "daily_sales", "daily_orders"


def _month(day: str):
    return (F.year(day) * 100 + F.month(day)).alias("month_key")


def _write(star: Star, location: str, mode: str) -> None:
    for name, daily in ((SALES, daily_sales(star)), (ORDERS, daily_orders(star))):
        # One file a month: a month has at most a few thousand rows a day.
        daily.withColumn("month_key", _month("full_date")).repartition("month_key").write.mode("overwrite").option(
            "partitionOverwriteMode", mode).partitionBy("month_key").parquet(table_path(location, name))


def store_daily_tables(star: Star, location: str) -> None:
    """Computes both tables from the whole fact and replaces those at ``location``."""
    _write(star, location, "static")


def refresh_daily_tables(star: Star, late: DataFrame, location: str) -> list[int]:
    """Brings the tables at ``location`` up to date with ``late`` fact lines, which
    ``star`` holds already.  Returns the months written (yyyymm); doing it again
    changes nothing."""
    in_month = F.floor(F.col("date_key") / 100).cast("int")
    # Months are few; their numbers let the scan of the fact skip all others.
    months = sorted(r["m"] for r in late.select(in_month.alias("m")).distinct().collect() if r["m"] is not None)
    if months:
        ranges = [F.col("date_key").between(m * 100, m * 100 + 99) for m in months]
        touched = ranges[0]
        for r in ranges[1:]:
            touched = touched | r
        _write(replace(star, fact_sales=star.fact_sales.where(touched)), location, "dynamic")
    return months


def read_daily_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The stored daily sales and daily orders, the inputs of every slice."""
    sales, orders = (read_table(spark, location, name) for name in (SALES, ORDERS))
    return sales.drop("month_key"), orders.drop("month_key")


def daily_tables_by_month(spark: SparkSession, location: str, dim_date: DataFrame, refreshed: list[int]) -> DataFrame:
    """Rows and sums of both stored tables by month, and whether a refresh wrote it."""
    sales, orders = read_daily_tables(spark, location)
    months = dim_date.groupBy("ym").agg(F.min("date_key").alias("_first"))
    per_sales = sales.groupBy("ym").agg(
        F.count(F.lit(1)).alias("sales_rows"), *[F.sum(c).alias(c) for c in ("revenue", "returns_amount", "units")])
    dated = orders.join(F.broadcast(dim_date.select("full_date", "ym")), "full_date")
    per_orders = dated.groupBy("ym").agg(F.count(F.lit(1)).alias("order_rows"), F.sum("orders").alias("orders"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    both = per_sales.join(per_orders, "ym", "full").join(months, "ym")
    return both.select(
        "ym", F.floor(F.col("_first") / 100).isin(*refreshed).cast("int").alias("refreshed"), zero("sales_rows"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"), money(F.coalesce("returns_amount", F.lit(0))).alias("returns_amount"),
        zero("units"), zero("order_rows"), zero("orders"))
