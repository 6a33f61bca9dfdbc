"""The analytics job: KPIs, trend, seasonality, ABC, countries, RFM with
clusters, and returns, written as fifteen named CSV result tables plus the
KPI record as JSON.

The monthly mart, the product mart, ABC rows and the customer tables feed
several results each, so they are persisted once.  Row counts are collected
with observations during the writes, not by extra passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import customers, geography, kpi, marts, products
from ..sources.files import write_csv_table, write_json_record
from ..sources.tables import Star

# Tables with one row per customer or product grow with the business; they
# are written as several part files (each with header and mark) instead of
# being funnelled through one task.
GROWING_TABLES = frozenset({"abc_products", "customer_rfm"})

REPORT_TABLES = (
    "kpi_summary", "revenue_monthly", "seasonality_by_month", "seasonality_by_dow", "abc_summary",
    "abc_products", "top20_products", "revenue_by_category", "top15_countries", "revenue_by_region",
    "customer_rfm", "rfm_segment_profile", "rfm_cluster_profile", "returns_monthly", "returns_by_category",
)


def report_tables(star: Star, keep: list[DataFrame]) -> dict[str, DataFrame]:
    """The fifteen result tables, lazily; shared inputs are persisted and
    appended to ``keep`` so the caller can release them."""

    def held(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(df)
        return df

    monthly = held(marts.revenue_monthly(star))
    abc = held(products.abc_products(marts.product_sales(star)))
    country = held(marts.country_sales(star))
    rfm = held(marts.customer_rfm(star))
    segments = held(customers.rfm_segments(customers.rfm_scores(rfm)))
    clusters = held(customers.rfm_clusters(segments, customers.rfm_features(rfm)))
    summary = held(kpi.kpi_summary(star, monthly))
    return {
        "kpi_summary": kpi.kpi_table(summary),
        "revenue_monthly": kpi.revenue_trend(monthly),
        "seasonality_by_month": kpi.seasonality_by_month(star),
        "seasonality_by_dow": kpi.seasonality_by_dow(star),
        "abc_summary": products.abc_summary(abc),
        "abc_products": abc,
        "top20_products": products.top_products(abc, 20),
        "revenue_by_category": products.revenue_by_category(abc),
        "top15_countries": geography.top_countries(country, 15),
        "revenue_by_region": geography.revenue_by_region(country),
        "customer_rfm": clusters,
        "rfm_segment_profile": customers.rfm_segment_profile(segments),
        "rfm_cluster_profile": customers.rfm_cluster_profile(clusters),
        "returns_monthly": marts.returns_monthly(star),
        "returns_by_category": products.returns_by_category(star),
        "_kpi_record": summary,
    }


def headline_results(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write the result tables, the chart points of the customer clusters and
    the cohort matrix under ``out_dir``; return the KPI table in Russian."""
    points, matrix, headline = (f"{out_dir}/{name}.parquet" for name in ("rfm_points", "cohort_matrix", "headline"))

    def more(tables: dict[str, DataFrame]) -> None:
        customers.rfm_points(tables["customer_rfm"]).write.mode("overwrite").parquet(points)
        customers.cohort_matrix(marts.cohort_retention(star)).write.mode("overwrite").parquet(matrix)
        kpi.kpi_table(tables["_kpi_record"], "ru").write.mode("overwrite").parquet(headline)

    analytics_reports(spark, star, out_dir, more)
    return spark.read.parquet(headline)


def analytics_reports(spark: SparkSession, star: Star, out_dir: str,
                      more: Callable[[dict[str, DataFrame]], None] | None = None) -> DataFrame:
    """Write the result tables under ``out_dir`` and return their row counts.
    ``more`` may write further results of the same tables."""
    keep: list[DataFrame] = []
    counts = []
    try:
        tables = report_tables(star, keep)
        if more:
            more(tables)
        write_json_record(tables.pop("_kpi_record"), f"{out_dir}/kpi_summary.json")
        for name in REPORT_TABLES:
            obs = Observation(f"rows_{name}")
            write_csv_table(
                tables[name].observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}.csv",
                single_file=name not in GROWING_TABLES,
            )
            counts.append((name, int(obs.get["rows"])))
    finally:
        for df in keep:
            df.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows long")
