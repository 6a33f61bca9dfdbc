"""Customer dimension with history: which country a customer bought from, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..rules import GUEST_KEY
from .ordering import surrogate_keys

UNKNOWN = "Unknown"


def customer_history(clean: DataFrame) -> DataFrame:
    """One row per customer and unbroken stretch of days with one country,
    plus the guest row.

    The last line of a day decides its country (equal times: the greatest
    name), and days without lines keep the one before.  Lines shrink to one row
    per customer and day before any window sees them.
    """
    days = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", F.to_date("invoice_date").alias("valid_from")).agg(
        F.max(F.struct("invoice_date", "country_name")).getField("country_name").alias("country"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = days.withColumn("before", F.lag("country").over(in_time)).filter(~F.col("country").eqNullSafe(F.col("before")))
    following = F.lead("valid_from").over(in_time)
    versions = starts.select(
        "customer_id", F.row_number().over(in_time).alias("version"), "country", "valid_from",
        F.date_sub(following, 1).alias("valid_to"), following.isNull().cast("int").alias("is_current"),
    )
    keyed = surrogate_keys(versions, [F.col("customer_id"), F.col("version")], "version_key").select(
        F.col("version_key").cast("long"), *versions.columns)
    guest = clean.sparkSession.range(1).select(
        F.lit(GUEST_KEY).cast("long").alias("version_key"), F.lit(None).cast("long").alias("customer_id"),
        F.lit(1).alias("version"), F.lit(UNKNOWN).alias("country"), F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(1).alias("is_current"),
    )
    return keyed.unionByName(guest)


def with_version(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean lines with the ``version_key`` valid on their day, guests with that of the guest row."""
    known = history.filter(F.col("customer_id").isNotNull()).select("customer_id", "version_key", "valid_from", "valid_to")
    day = F.to_date("invoice_date")
    valid = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    bought = clean.filter(F.col("customer_id").isNotNull()).join(known, "customer_id").filter(valid).drop("valid_from", "valid_to")
    return bought.unionByName(clean.filter(F.col("customer_id").isNull()).withColumn("version_key", F.lit(GUEST_KEY).cast("long")))
