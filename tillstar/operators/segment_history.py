"""How customers move between RFM segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..rules import GUEST_KEY
from ..session import checkpoint_root
from ..sources.tables import Star
from .customers import rfm_scores, rfm_segments
from .marts import gross_sum, sale


def _activity(star: Star) -> DataFrame:
    """What each customer did in each quarter: sums that add up over quarters.
    An order counts in the quarter of its first sale line."""
    quarter = (F.year("invoice_ts") * 4 + F.quarter("invoice_ts") - 1).alias("quarter_no")
    orders = star.fact_sales.groupBy("customer_key", "invoice_no", quarter).agg(
        F.max("invoice_ts").alias("last_ts"), gross_sum().alias("monetary"), F.count_if(sale()).alias("sale_lines"))
    first = orders.where((F.col("sale_lines") > 0) & F.col("invoice_no").isNotNull()).groupBy("customer_key", "invoice_no").agg(
        F.min("quarter_no").alias("quarter_no"))
    parts = orders.drop("invoice_no").unionByName(
        first.select("customer_key", "quarter_no", F.lit(1).alias("frequency")), allowMissingColumns=True)
    summed = parts.groupBy("customer_key", "quarter_no").agg(
        F.max("last_ts").alias("last_ts"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("monetary", "sale_lines", "frequency")])
    return summed.join(star.dim_customer.select("customer_key", "customer_id", "country"), "customer_key")


def rfm_by_quarter(star: Star) -> DataFrame:
    """Recency, frequency and monetary value of every customer as they stood at
    the end of each quarter (``quarter_no`` = 4 x year + quarter - 1).

    Lines are summed once by customer and quarter; later quarters add up these
    sums, so history is not read again for each of them.
    """
    checkpoint_root(star.fact_sales.sparkSession)
    activity = _activity(star).checkpoint()
    so_far = Window.partitionBy("customer_key").orderBy("quarter_no")
    # A few rows: the last line known at the end of each quarter.
    ends = activity.groupBy("quarter_no").agg(F.max("last_ts").alias("end_ts"))
    last = ends.agg(F.max("quarter_no").alias("last_no"))
    in_order = Window.orderBy("quarter_no")
    ends = ends.select(
        "quarter_no", F.lead("quarter_no").over(in_order).alias("next_no"), F.max("end_ts").over(in_order).alias("end_ts"),
    ).select(F.explode(F.sequence("quarter_no", F.coalesce(F.col("next_no") - 1, "quarter_no"))).alias("quarter_no"), "end_ts")
    stand = activity.where(F.col("customer_key") != GUEST_KEY).select(
        "customer_key", "customer_id", "country", "quarter_no", F.lead("quarter_no").over(so_far).alias("next_no"),
        F.max("last_ts").over(so_far).alias("last_ts"),
        *[F.sum(c).over(so_far).alias(c) for c in ("monetary", "sale_lines", "frequency")],
    ).where("sale_lines > 0").crossJoin(F.broadcast(last))
    each = F.explode(F.sequence("quarter_no", F.coalesce(F.col("next_no") - 1, F.col("last_no"))))
    return stand.withColumn("quarter_no", each).join(F.broadcast(ends), "quarter_no").select(
        "quarter_no", F.col("customer_key").cast("long"), F.col("customer_id").cast("long"), "country",
        F.datediff(F.to_date("end_ts"), F.to_date("last_ts")).cast("int").alias("recency_days"), "frequency", "monetary")


def quarter_name(number: Column) -> Column:
    return F.concat(F.floor(number / 4).cast("string"), F.lit("-Q"), (number % 4 + 1).cast("string"))


def segment_history(star: Star) -> DataFrame:
    """Scores and segment of every customer at the end of each quarter, with the
    segment of the quarter before.  Customers stay when they stop buying."""
    scored = rfm_segments(rfm_scores(rfm_by_quarter(star), period="quarter_no"))
    in_time = Window.partitionBy("customer_key").orderBy("quarter_no")
    before = F.when(F.lag("quarter_no").over(in_time) == F.col("quarter_no") - 1, F.lag("segment").over(in_time))
    return scored.select(quarter_name(F.col("quarter_no")).alias("quarter"), "customer_key", "customer_id", "R", "F", "M",
                         "segment", before.alias("previous_segment"))
