"""Reading the warehouse layers from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import STAR_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The five star tables.  Marts and analyses take a ``Star``."""

    dim_date: DataFrame
    dim_country: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def read_star(spark: SparkSession, folder: str) -> Star:
    """Load the star tables stored under ``folder``."""
    return Star(**{name: read_table(spark, folder, name) for name in STAR_TABLES})
