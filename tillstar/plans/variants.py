"""Side-by-side row counts of the two rule profiles over the same raw lines.

The canonical profile deduplicates normalised values with the sheet in the
key; the staging profile deduplicates raw text by row hash without it, and
also differs in service codes, keywords, fractional quantities and missing
invoices.  Comparing the star table counts shows where the gap comes from.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.clean import clean_sales
from ..operators.dimensions import dim_country, dim_customer, dim_date, dim_product
from ..operators.fact import fact_sales
from ..operators.staging import (
    clean_staging, dim_customer_from_staging, dim_date_from_staging, dim_product_from_staging,
    fact_from_staging, stage_rows,
)
from ..rules import STAGING
from ..schemas import STAR_TABLES


def canonical_star(raw: DataFrame) -> dict[str, DataFrame]:
    clean = clean_sales(raw).persist(StorageLevel.MEMORY_AND_DISK)
    dims = {
        "dim_date": dim_date(clean), "dim_country": dim_country(clean),
        "dim_product": dim_product(clean), "dim_customer": dim_customer(clean),
    }
    dims = {k: v.checkpoint() for k, v in dims.items()}
    fact = fact_sales(clean, dims["dim_product"], dims["dim_customer"], dims["dim_country"])
    return {**dims, "fact_sales": fact, "_clean": clean}


def staging_star(stg: DataFrame) -> dict[str, DataFrame]:
    clean = clean_staging(stg).persist(StorageLevel.MEMORY_AND_DISK)
    dims = {
        "dim_date": dim_date_from_staging(stg), "dim_country": dim_country(clean, STAGING),
        "dim_product": dim_product_from_staging(clean), "dim_customer": dim_customer_from_staging(clean),
    }
    dims = {k: v.checkpoint() for k, v in dims.items()}
    fact = fact_from_staging(clean, dims["dim_product"], dims["dim_customer"], dims["dim_country"])
    return {**dims, "fact_sales": fact, "_clean": clean}


def table_counts(star: dict[str, DataFrame]) -> dict[str, int]:
    """Rows of each table.  The clean lines are released before another star needs the room."""
    try:
        return {name: star[name].count() for name in STAR_TABLES}
    finally:
        star["_clean"].unpersist()


def compare_etl_variants(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Per star table: canonical rows, staging-profile rows and the difference."""
    spark = raw.sparkSession
    stg = stage_rows(raw, loaded_at or dt.datetime(2000, 1, 1))
    canon = table_counts(canonical_star(raw))
    other = table_counts(staging_star(stg))
    rows = [(name, canon[name], other[name]) for name in STAR_TABLES]
    df = spark.createDataFrame(rows, "table_name string, canonical_rows long, staging_rows long")
    return df.withColumn("difference", F.col("staging_rows") - F.col("canonical_rows"))

