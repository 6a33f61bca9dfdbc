"""What customers buy together and what they bring back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..rules import GUEST_KEY
from ..sources.tables import Star
from .marts import returned, sale


def basket_rules(star: Star, min_support: float = 0.01) -> DataFrame:
    """Ordered pairs of goods that share at least ``min_support`` of all
    baskets, with support, confidence and lift.

    A basket is an invoice with its distinct non-service goods.  A pair cannot
    be in more baskets than either of its goods, so rarer goods leave before
    baskets are paired with themselves.  The goods that stay number at most the
    mean basket size divided by ``min_support``, which bounds the pairs of even
    the largest basket.
    """
    goods = star.dim_product.filter(F.col("is_service") == 0).select("product_key", "stock_code")
    bought = star.fact_sales.filter(sale() & F.col("invoice_no").isNotNull()).select("invoice_no", "product_key").distinct()
    items = bought.join(goods, "product_key", "inner")
    total = items.agg(F.count_distinct("invoice_no").alias("n"))
    enough = lambda count: F.col(count) >= F.lit(Decimal(str(min_support))) * F.col("n")
    common = items.groupBy("product_key", "stock_code").agg(F.count(F.lit(1)).alias("own")).crossJoin(F.broadcast(total)).filter(enough("own"))
    kept = items.join(common.select("product_key"), "product_key", "left_semi").select("invoice_no", "product_key")
    pairs = kept.join(kept.select("invoice_no", F.col("product_key").alias("other")), "invoice_no").filter("product_key < other")
    counted = pairs.groupBy("product_key", "other").agg(F.count(F.lit(1)).alias("baskets"))
    both = counted.select("baskets", F.inline(F.array(
        F.struct(F.col("product_key").alias("a"), F.col("other").alias("b")),
        F.struct(F.col("other").alias("a"), F.col("product_key").alias("b")),
    )))
    first = common.select(F.col("product_key").alias("a"), "stock_code", F.col("own").alias("own_a"), "n")
    second = common.select(F.col("product_key").alias("b"), F.col("stock_code").alias("other_stock_code"), F.col("own").alias("own_b"))
    confidence = F.col("baskets") / F.col("own_a")
    return both.join(first, "a").join(second, "b").filter(enough("baskets")).select(
        F.col("a").cast("long").alias("product_key"), "stock_code",
        F.col("b").cast("long").alias("other_product_key"), "other_stock_code", "baskets",
        (F.col("baskets") / F.col("n")).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("own_b") / F.col("n"))).alias("lift"),
    )


def match_returns(star: Star) -> DataFrame:
    """Every return line with the latest earlier sale of the same product to
    the same customer; returns of guests and those without a sale keep NULLs.

    Lines are ordered within one day only.  The last sale of earlier days comes
    from a table with one row per customer, product and day, so a customer who
    buys one product all the time does not pile up in one task.
    """
    pair = ["customer_key", "product_key"]
    day = F.to_date("invoice_ts").alias("day")
    this_sale = F.when(sale() & F.col("invoice_ts").isNotNull(), F.struct("invoice_ts", "sales_key"))
    traced = F.coalesce((F.col("customer_key") != GUEST_KEY) & F.col("product_key").isNotNull() & F.col("invoice_ts").isNotNull(), F.lit(False))
    lines = star.fact_sales.select("sales_key", *pair, "invoice_ts", "gross_amount", "is_return", day)

    so_far = Window.partitionBy(*pair, "day").orderBy("invoice_ts", "is_return", "sales_key").rowsBetween(Window.unboundedPreceding, 0)
    same_day = lines.filter(traced).withColumn("today", F.last(this_sale, ignorenulls=True).over(so_far)).filter(returned())
    before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.filter(traced).groupBy(*pair, "day").agg(F.max(this_sale).alias("latest"))
    earlier = days.select(*pair, "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    found = same_day.join(earlier, [*pair, "day"], "left").withColumn("match", F.coalesce("today", "earlier"))
    untraced = lines.filter(returned() & ~traced)
    return found.unionByName(untraced, allowMissingColumns=True).select(
        "sales_key", F.col("customer_key").cast("long"), F.col("product_key").cast("long"), "invoice_ts",
        (-F.col("gross_amount")).cast("decimal(12,2)").alias("returned_amount"),
        F.col("match.sales_key").alias("sale_key"), F.col("match.invoice_ts").alias("sale_ts"),
        F.datediff("day", F.to_date("match.invoice_ts")).alias("days_to_return"),
    )
