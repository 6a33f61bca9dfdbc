"""Dashboard slices: daily pre-aggregates and the filters applied to them.

The two daily tables are the only inputs of every slice; build them once and
persist them when serving many slices.  Semantics kept on purpose:

* an empty ``regions`` or ``categories`` list selects no sales rows, while
  for the top-products list an empty category list means *no* filter;
* categories reach orders only through the set of countries in the sales
  slice, so orders are kept even when none of their lines is in the chosen
  categories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..sources.tables import Star
from .marts import returned, sale, sale_orders


def within(star: Star, start: dt.date | None = None, end: dt.date | None = None,
           regions: Sequence[str] | None = None) -> Star:
    """The star with only the fact lines of a date range and of some regions,
    so that daily tables of a slice read no more than the slice."""
    fact = star.fact_sales
    if start is not None:
        fact = fact.where(F.col("date_key") >= int(f"{start:%Y%m%d}"))
    if end is not None:
        fact = fact.where(F.col("date_key") <= int(f"{end:%Y%m%d}"))
    if regions is not None:
        chosen = star.dim_country.where(F.col("region").isin(*regions) if regions else F.lit(False))
        fact = fact.join(chosen.select("country_key"), "country_key", "left_semi").select(*fact.columns)
    return replace(star, fact_sales=fact)


def daily_sales(star: Star) -> DataFrame:
    """Revenue, returns and units per day, country, region and category.

    Lines are first summed per (day, country, product), which absorbs most
    rows before the product join; the calendar is broadcast.
    """
    per_product = star.fact_sales.groupBy("date_key", "country_key", "product_key").agg(
        F.sum(F.when(sale(), F.col("gross_amount"))).alias("rev"),
        F.sum(F.when(returned(), -F.col("gross_amount"))).alias("ret"),
        F.sum(F.when(sale(), F.col("quantity"))).alias("qty"),
    )
    with_cat = per_product.join(star.dim_product.select("product_key", "category"), "product_key", "inner")
    cal = star.dim_date.select("date_key", "full_date", "ym")
    geo = star.dim_country.select("country_key", "country_name", "region")
    joined = with_cat.join(F.broadcast(cal), "date_key", "inner").join(geo, "country_key", "inner")
    return joined.groupBy("full_date", "ym", "country_name", "region", "category").agg(
        money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
        money(F.coalesce(F.sum("ret"), F.lit(0))).alias("returns_amount"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
    )


def daily_orders(star: Star) -> DataFrame:
    """Sale orders per day and country (0 when the day has only returns)."""
    cal = star.dim_date.select("date_key", "full_date")
    geo = star.dim_country.select("country_key", "country_name")
    lines = star.fact_sales.join(F.broadcast(cal), "date_key", "inner").join(geo, "country_key", "inner")
    return lines.groupBy("full_date", "country_name").agg(sale_orders().alias("orders"))


def slice_domains(daily: DataFrame) -> DataFrame:
    """Date range, sorted regions and sorted categories (the default filters)."""
    return daily.agg(
        F.min("full_date").alias("date_min"),
        F.max("full_date").alias("date_max"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )


def slice_sales(daily: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                regions: Sequence[str] | None = None, categories: Sequence[str] | None = None) -> DataFrame:
    """Daily sales rows in [start, end] with region and category in the lists.

    ``None`` means the default (the full domain, i.e. no filter); an empty
    list selects nothing.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("full_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("full_date") <= F.lit(end))
    if regions is not None:
        cond = cond & F.col("region").isin(*regions) if regions else F.lit(False)
    if categories is not None:
        cond = cond & F.col("category").isin(*categories) if categories else F.lit(False)
    return daily.filter(cond)


def slice_orders(orders: DataFrame, sliced: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    """Daily orders in [start, end] whose country occurs in the sales slice."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("full_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("full_date") <= F.lit(end))
    countries = sliced.select("country_name").distinct()
    kept = orders.filter(cond).join(countries, "country_name", "left_semi")
    return kept.select(*orders.columns)


def slice_kpis(sliced: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, returns, return %, orders, average order value, units; ratios
    are 0 on a zero divisor and an empty slice gives zeros."""
    s = sliced.agg(
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        money(F.coalesce(F.sum("returns_amount"), F.lit(0))).alias("returns"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
    )
    o = orders.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
    rev = F.col("revenue").cast("double")
    return s.crossJoin(o).select(
        "revenue",
        "returns",
        F.when(rev != 0, F.lit(100.0) * F.col("returns").cast("double") / rev).otherwise(F.lit(0.0)).alias("return_pct"),
        "orders",
        F.when(F.col("orders") != 0, rev / F.col("orders").cast("double")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        "units",
    )


def slice_by_month(sliced: DataFrame) -> DataFrame:
    return sliced.groupBy("ym").agg(money(F.sum("revenue")).alias("revenue"))


def slice_by_category(sliced: DataFrame) -> DataFrame:
    """Revenue per category, smallest first (ties by name)."""
    return (
        sliced.groupBy("category").agg(money(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").asc(), F.col("category").asc())
    )


def slice_top_countries(sliced: DataFrame, n: int = 10) -> DataFrame:
    return (
        sliced.groupBy("country_name").agg(money(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("country_name").asc())
        .limit(n)
    )


def slice_top_products(products: DataFrame, categories: Sequence[str] | None = None,
                       pool: int = 200, n: int = 15) -> DataFrame:
    """All-time top ``pool`` goods by revenue, then the category filter (an
    empty or missing list means no filter), then the first ``n``."""
    order = [F.col("revenue").desc(), F.col("stock_code").asc()]
    top = products.orderBy(*order).limit(pool)
    if categories:
        top = top.filter(F.col("category").isin(*categories))
    return top.orderBy(*order).limit(n).select("stock_code", "description", "category", "revenue", "units")
