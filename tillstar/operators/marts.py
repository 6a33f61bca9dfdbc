"""The six marts over the star: monthly revenue, products, countries,
customer RFM, monthly returns and cohort retention.

Conventions shared by all marts:

* a sale line has ``is_return = 0``; gross = sum of sale amounts, returns =
  sum of minus return amounts, both 0 (never NULL) for a group without such
  lines;
* fact lines whose key has no row in a dimension the mart reads are left
  out (inner joins);
* where a mart groups by a dimension key, the fact is aggregated first and
  the (much smaller) aggregate is joined to the dimension.  The calendar is a
  bounded domain and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money, money_ratio, rate, zero_if_null
from ..rules import GUEST_KEY
from ..session import checkpoint_root
from ..sources.tables import Star


def sale() -> Column:
    """True on sale lines."""
    return F.col("is_return") == 0


def returned() -> Column:
    """True on return lines."""
    return F.col("is_return") == 1


def gross_sum() -> Column:
    return money(zero_if_null(F.sum(F.when(sale(), F.col("gross_amount")))))


def returns_sum() -> Column:
    return money(zero_if_null(F.sum(F.when(returned(), -F.col("gross_amount")))))


def units_sum() -> Column:
    return zero_if_null(F.sum(F.when(sale(), F.col("quantity")))).cast("long")


def sale_orders() -> Column:
    return F.count_distinct(F.when(sale(), F.col("invoice_no"))).cast("long")


def with_calendar(star: Star, *columns: str) -> DataFrame:
    """Fact lines with calendar attributes; lines of unknown days are dropped."""
    cal = star.dim_date.select("date_key", *columns)
    return star.fact_sales.join(F.broadcast(cal), "date_key", "inner")


def revenue_monthly(star: Star) -> DataFrame:
    """Gross, returns, net, sale orders, customers, units and AOV per ym."""
    lines = with_calendar(star, "ym")
    agg = lines.groupBy("ym").agg(
        gross_sum().alias("gross_revenue"),
        returns_sum().alias("returns_amount"),
        money(F.sum("gross_amount")).alias("net_revenue"),
        sale_orders().alias("orders"),
        F.count_distinct(F.when(sale(), F.col("customer_key"))).cast("long").alias("customers"),
        units_sum().alias("units"),
    )
    return agg.withColumn("avg_order_value", money_ratio(F.col("gross_revenue"), F.col("orders")))


def returns_monthly(star: Star) -> DataFrame:
    """Returned amount, gross sales and the returns rate per ym."""
    lines = with_calendar(star, "ym")
    agg = lines.groupBy("ym").agg(returns_sum().alias("returns_amount"), gross_sum().alias("gross_revenue"))
    return agg.withColumn("returns_rate", rate(F.col("returns_amount"), F.col("gross_revenue")))


def product_sales(star: Star) -> DataFrame:
    """Revenue, units and invoices (returns included) per non-service product."""
    per_product = star.fact_sales.groupBy("product_key").agg(
        gross_sum().alias("revenue"),
        units_sum().alias("units"),
        F.count_distinct("invoice_no").cast("long").alias("invoices"),
    )
    goods = star.dim_product.filter(F.col("is_service") != 1).select(
        F.col("product_key"), "stock_code", "description", "category"
    )
    return per_product.join(goods, "product_key", "inner").select(
        F.col("product_key").cast("long"), "stock_code", "description", "category",
        "revenue", "units", "invoices",
    )


def country_sales(star: Star) -> DataFrame:
    """Revenue, sale orders and customers (all lines, guests as one) per country of the line."""
    per_country = star.fact_sales.groupBy("country_key").agg(
        gross_sum().alias("revenue"),
        sale_orders().alias("orders"),
        F.count_distinct("customer_key").cast("long").alias("customers"),
    )
    countries = star.dim_country.select("country_key", "country_name", "region")
    return per_country.join(countries, "country_key", "inner").select(
        F.col("country_key").cast("long"), "country_name", "region", "revenue", "orders", "customers"
    )


def customer_rfm(star: Star) -> DataFrame:
    """Recency (days from the customer's last line to the last line of the
    fact), frequency (sale orders) and monetary (gross sales) per known
    customer with at least one sale.

    Lines are aggregated per customer first; the global last timestamp is
    the maximum of the per-customer maxima of the customers that match the
    dimension, so guests (the hottest key) never enter a customer-keyed join
    as raw lines.  The per-customer table feeds both the rows and that
    maximum, so it is frozen with a checkpoint (customer-sized, written to
    the checkpoint folder) and the fact is scanned once.
    """
    checkpoint_root(star.fact_sales.sparkSession)
    per_customer = star.fact_sales.groupBy("customer_key").agg(
        F.max("invoice_ts").alias("last_ts"),
        sale_orders().alias("frequency"),
        gross_sum().alias("monetary"),
        F.count_if(sale()).alias("sale_lines"),
    )
    customers = star.dim_customer.select("customer_key", "customer_id", "country")
    matched = per_customer.join(customers, "customer_key", "inner").checkpoint()
    overall = matched.agg(F.max("last_ts").alias("fact_last_ts"))
    rfm = matched.filter((F.col("customer_key") != GUEST_KEY) & (F.col("sale_lines") > 0)).crossJoin(
        F.broadcast(overall)
    )
    return rfm.select(
        F.col("customer_key").cast("long"),
        F.col("customer_id").cast("long"),
        "country",
        F.datediff(F.to_date("fact_last_ts"), F.to_date("last_ts")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def cohort_retention(star: Star) -> DataFrame:
    """Active customers by first-sale month and whole months since it.

    Only sale lines of known customers count.  Distinct (customer, month)
    pairs are small per customer, so the per-customer window that finds the
    cohort never meets a hot group.
    """
    months = (
        star.fact_sales.filter(sale() & (F.col("customer_key") != GUEST_KEY))
        .select("customer_key", F.trunc(F.to_date("invoice_ts"), "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = months.withColumn("cohort", cohort)
    index = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    return with_cohort.groupBy(
        F.date_format("cohort", "yyyy-MM-01").alias("cohort_month"), index.alias("month_index")
    ).agg(F.count(F.lit(1)).cast("long").alias("active_customers"))


def country_month_sales(star: Star) -> DataFrame:
    """Gross revenue, sale orders and known buying customers per country of the
    line and ym.  Guests count in revenue and orders only."""
    buyer = F.when(sale() & (F.col("customer_key") != GUEST_KEY), F.col("customer_key"))
    per_month = with_calendar(star, "ym").groupBy("country_key", "ym").agg(
        gross_sum().alias("revenue"),
        sale_orders().alias("orders"),
        F.count_distinct(buyer).cast("long").alias("customers"),
    )
    countries = star.dim_country.select("country_key", "country_name", "region")
    return per_month.join(countries, "country_key", "inner").select(
        F.col("country_key").cast("long"), "country_name", "region", "ym", "revenue", "orders", "customers"
    )


def product_returns(star: Star) -> DataFrame:
    """Returned amount and units, gross revenue and the returns rate per
    product, service products included."""
    per_product = star.fact_sales.groupBy("product_key").agg(
        returns_sum().alias("returns_amount"),
        zero_if_null(F.sum(F.when(returned(), -F.col("quantity")))).cast("long").alias("returned_units"),
        gross_sum().alias("gross_revenue"),
    )
    products = star.dim_product.select("product_key", "stock_code", "description", "category")
    return per_product.join(products, "product_key", "inner").select(
        F.col("product_key").cast("long"), "stock_code", "description", "category",
        "returns_amount", "returned_units", "gross_revenue",
        rate(F.col("returns_amount"), F.col("gross_revenue")).alias("returns_rate"),
    )


def customer_lifetime(star: Star) -> DataFrame:
    """First and last sale, months with a sale and gross revenue per known
    customer.  Returns neither make a month active nor reduce the revenue."""
    per_customer = star.fact_sales.filter(sale() & (F.col("customer_key") != GUEST_KEY)).groupBy("customer_key").agg(
        F.min("invoice_ts").alias("first_sale"),
        F.max("invoice_ts").alias("last_sale"),
        F.count_distinct(F.trunc(F.to_date("invoice_ts"), "month")).cast("int").alias("active_months"),
        gross_sum().alias("gross_revenue"),
    )
    customers = star.dim_customer.select("customer_key", "customer_id")
    return per_customer.join(customers, "customer_key", "inner").select(
        F.col("customer_key").cast("long"), F.col("customer_id").cast("long"),
        "first_sale", "last_sale", "active_months", "gross_revenue",
    )
