"""Runnable jobs: each takes a session and the folder holding the warehouse
tables (``invoice_lines``, ``stg_invoice_lines`` and the five star tables
as ``<folder>/<name>.parquet``) and returns the job's result DataFrame.

Jobs that write (star builds, exports, refreshes) write under a fresh
folder below the session's checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    approx, baskets, clean, customers, forecast, geography, history, kpi, marts, products, quality, restatements, segment_history as segments,
    slices, staging,
)
from .operators.clean import clean_sales as _clean_sales
from .operators.dimensions import dim_country, dim_customer, dim_date, dim_product
from .plans import reports, star as star_plans, variants, warehouse
from .session import scratch_path
from .sources import files, jdbc, workbooks
from .sources.tables import Star, read_star, read_table

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def _stg(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stg_invoice_lines")


def _star(spark: SparkSession, folder: str) -> Star:
    return read_star(spark, folder)


# --- raw lines, cleaning and the canonical star -----------------------------

def profile_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality profile of the raw invoice lines."""
    return quality.profile_raw(_raw(spark, folder))


def clean_sales(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Canonically cleaned invoice lines, stored under ``location`` with a
    report of the lines removed beside them."""
    location = location or scratch_path(spark, "clean_sales")
    lines, audit = _clean_sales(_raw(spark, folder), audit=True)
    lines.write.mode("overwrite").parquet(f"{location}/clean_sales.parquet")
    files.write_report(spark, audit.report(), f"{location}/{star_plans.LOAD_REPORT}")
    return read_table(spark, location, "clean_sales")


def rejected_lines(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Quarantine of the raw lines that cleaning drops, with the reasons."""
    location = location or scratch_path(spark, "quarantine")
    clean.rejected_lines(_raw(spark, folder)).write.mode("overwrite").parquet(f"{location}/rejected_lines.parquet")
    return read_table(spark, location, "rejected_lines")


def build_customer_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Customer dimension with one row per stretch of one country, stored with
    the clean lines keyed to the version of their day."""
    location = location or scratch_path(spark, "customer_history")
    lines = _clean_sales(_raw(spark, folder))
    history.customer_history(lines).write.mode("overwrite").parquet(f"{location}/customer_history.parquet")
    versions = read_table(spark, location, "customer_history")
    history.with_version(lines, versions).write.mode("overwrite").parquet(f"{location}/versioned_sales.parquet")
    return versions


def clean_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning report: lines in, duplicates removed, lines kept and dropped."""
    return clean.clean_audit(_raw(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the clean lines."""
    return dim_date(_clean_sales(_raw(spark, folder)))


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country dimension over the clean lines."""
    return dim_country(_clean_sales(_raw(spark, folder)))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension over the clean lines."""
    return dim_product(_clean_sales(_raw(spark, folder)))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension over the clean lines."""
    return dim_customer(_clean_sales(_raw(spark, folder)))


def build_star(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Clean the raw lines, store the star and its load report under
    ``location`` and return the fact."""
    built = star_plans.build_star(_raw(spark, folder), location or scratch_path(spark, "star"), keep_clean_lines=False)
    return built.star.fact_sales


def sample_per_source(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first ``n`` raw lines of each source sheet, in stored order (so
    rows are numbered on the scan itself, before any redistribution)."""
    return workbooks.sample_per_source(read_table(spark, folder, "invoice_lines"), n)


def extract_raw_snapshot(spark: SparkSession, folder: str, force: bool = False, location: str | None = None) -> DataFrame:
    """Snapshot the raw lines once as Parquet, with the profile beside it.  A
    snapshot that ``location`` already holds is kept unless ``force``."""
    return extract_snapshot(_raw(spark, folder), location or scratch_path(spark, "raw_snapshot"), force)


def extract_snapshot(raw: DataFrame, location: str, force: bool = False) -> DataFrame:
    snap, written = files.parquet_snapshot(raw, f"{location}/raw.parquet", force)
    if written:
        files.write_json_record(quality.profile_raw(snap), f"{location}/profile.json")
    return snap


# --- staging and the second rule profile -------------------------------------

def stage_rows(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None,
               location: str | None = None, staging_on: bool = True) -> DataFrame:
    """Append the raw lines as text, with load time and row hash, to the
    staging table under ``location``.  Returns the appended rows: none with
    staging switched off."""
    rows = staging.stage_rows(_raw(spark, folder), loaded_at or dt.datetime.now())
    if not staging_on:
        return rows.limit(0)
    rows.write.mode("append").parquet(f"{location or scratch_path(spark, 'staging')}/{warehouse.STAGING_TABLE}.parquet")
    return rows


def dedup_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """One staging row per row hash."""
    return staging.dedup_by_hash(_stg(spark, folder))


def clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the staging rule profile."""
    return staging.clean_staging(_stg(spark, folder))


def dim_date_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar over every parseable staging date."""
    return staging.dim_date_from_staging(_stg(spark, folder))


def dim_product_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of the staging profile."""
    return staging.dim_product_from_staging(staging.clean_staging(_stg(spark, folder)))


def dim_customer_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the staging profile."""
    return staging.dim_customer_from_staging(staging.clean_staging(_stg(spark, folder)))


def star_from_staging(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Store the staging-profile star and its load report under ``location``
    and return the fact."""
    built = star_plans.build_star_from_staging(_stg(spark, folder), location or scratch_path(spark, "staging_star"))
    return built.star.fact_sales


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures before and after each load of staging that changed them."""
    return restatements.restated_months(_stg(spark, folder))


def compare_etl_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Star table row counts under both rule profiles."""
    return variants.compare_etl_variants(_raw(spark, folder))


# --- warehouse operations -----------------------------------------------------

def refresh_warehouse(spark: SparkSession, folder: str, reload: bool = False, staging_on: bool = True,
                      location: str | None = None) -> DataFrame:
    """Idempotent rebuild of staging and the star; table row counts.  A fact
    that ``location`` already holds is kept unless ``reload``."""
    return warehouse.refresh_warehouse(_raw(spark, folder), location or scratch_path(spark, "warehouse"), reload, staging_on)


def run_all(spark: SparkSession, folder: str, reload: bool = False, location: str | None = None) -> DataFrame:
    """From raw lines to results: fill the warehouse under ``location`` unless
    it holds facts, write every result table and return the headline figures."""
    location = location or scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(_raw(spark, folder), location, reload)
    return reports.headline_results(spark, warehouse.read_warehouse(spark, location), f"{location}/results")


def forecast_demand(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Units per product in coming months, with forecasts of known months to judge them by."""
    return forecast.forecast_demand(_star(spark, folder), horizon)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Register the star and mart views; their row counts."""
    return warehouse.publish_marts(spark, _star(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of staging and the five star tables."""
    s = _star(spark, folder)
    return quality.reconcile_counts({"stg_invoice_lines": _stg(spark, folder), **s.tables()})


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the warehouse schema rules."""
    return quality.check_constraints(_star(spark, folder).tables())


def jdbc_round_trip(spark: SparkSession, folder: str, url: str | None = None, mode: str = "overwrite",
                    batch_size: int = 10_000, ranges: int = 8) -> DataFrame:
    """Load the star into a database (dimensions first) and read the fact back
    in ``ranges`` of its keys, side by side.

    Without ``url`` an embedded Derby database in the scratch folder is used,
    which only this process can see.
    """
    s = _star(spark, folder)
    driver = None
    if url is None:
        url = f"jdbc:derby:{scratch_path(spark, 'derby').replace('file:', '')};create=true"
        driver = DERBY_DRIVER
    jdbc.load_star_jdbc(s.tables(), url, mode, batch_size, driver)
    keys = s.fact_sales.agg(F.min("sales_key").alias("low"), F.max("sales_key").alias("high")).first()
    fact = jdbc.read_jdbc(spark, url, "SELECT * FROM fact_sales", driver, *(
        ("sales_key", keys["low"], keys["high"], ranges) if keys["low"] is not None else ()))
    return fact.select([F.col(f.name).cast(f.dataType) for f in s.fact_sales.schema.fields])


# --- marts ---------------------------------------------------------------------

def revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue mart."""
    return marts.revenue_monthly(_star(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product mart."""
    return marts.product_sales(_star(spark, folder))


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Country mart."""
    return marts.country_sales(_star(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Customer recency, frequency and monetary value."""
    return marts.customer_rfm(_star(spark, folder))


def returns_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns mart."""
    return marts.returns_monthly(_star(spark, folder))


def country_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per country and month."""
    return marts.country_month_sales(_star(spark, folder))


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returned amount, units and returns rate per product."""
    return marts.product_returns(_star(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale, active months and revenue per customer."""
    return marts.customer_lifetime(_star(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with the sale that each most likely reverses."""
    return baskets.match_returns(_star(spark, folder))


def basket_rules(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Goods that are bought together, with support, confidence and lift."""
    return baskets.basket_rules(_star(spark, folder), min_support)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers by cohort month and month index."""
    return marts.cohort_retention(_star(spark, folder))


# --- KPIs and time analyses ----------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-record business summary."""
    return kpi.kpi_summary(_star(spark, folder))


def kpi_table(spark: SparkSession, folder: str, locale: str = "en") -> DataFrame:
    """The KPI summary as fifteen labelled text rows."""
    return kpi.kpi_table(kpi.kpi_summary(_star(spark, folder)), locale)


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with growth and a three-month moving average."""
    return kpi.revenue_trend(marts.revenue_monthly(_star(spark, folder)))


def seasonality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and invoices per calendar month number."""
    return kpi.seasonality_by_month(_star(spark, folder))


def seasonality_by_dow(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, invoices and revenue per invoice per weekday."""
    return kpi.seasonality_by_dow(_star(spark, folder))


def aov_by_dow(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per weekday over sale lines."""
    return kpi.aov_by_dow(_star(spark, folder))


def export_kpi_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the KPI record as JSON and read it back."""
    path = scratch_path(spark, "kpi_json")
    files.write_json_record(kpi.kpi_summary(_star(spark, folder)), path)
    return files.read_json_record(spark, path, kpi.KPI_SCHEMA)


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly mart as a CSV with BOM and header, and read it back."""
    monthly = marts.revenue_monthly(_star(spark, folder))
    path = scratch_path(spark, "result_csv")
    files.write_csv_table(monthly, path)
    return files.read_csv_table(spark, path, monthly.schema)


def analytics_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fifteen result tables and the KPI record; their row counts."""
    return reports.analytics_reports(spark, _star(spark, folder), scratch_path(spark, "reports"))


# --- products ------------------------------------------------------------------

def abc_products(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of sold goods by exact cumulative revenue share."""
    return products.abc_products(marts.product_sales(_star(spark, folder)))


def abc_products_compat(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes with shares rounded to five decimals before accumulating."""
    return products.abc_products_compat(marts.product_sales(_star(spark, folder)))


def abc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products and revenue per ABC class."""
    return products.abc_summary(products.abc_products(marts.product_sales(_star(spark, folder))))


def abc_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Top 30 products with a tie-sharing cumulative percentage."""
    return products.abc_ranked(marts.product_sales(_star(spark, folder)))


def pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Rank against cumulative revenue percentage."""
    return products.pareto_curve(products.abc_products(marts.product_sales(_star(spark, folder))))


def top_products(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Top products by gross revenue."""
    return products.top_products(products.abc_products(marts.product_sales(_star(spark, folder))), n)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, products and units per category of sold goods."""
    return products.revenue_by_category(products.abc_products(marts.product_sales(_star(spark, folder))))


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returns, gross revenue and returns rate per category."""
    return products.returns_by_category(_star(spark, folder))


# --- geography -----------------------------------------------------------------

def top_countries(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Top countries by gross revenue."""
    return geography.top_countries(marts.country_sales(_star(spark, folder)), n)


def top_export_countries(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top markets other than the home market."""
    return geography.top_export_countries(marts.country_sales(_star(spark, folder)), n=n)


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, customers and countries per region."""
    return geography.revenue_by_region(marts.country_sales(_star(spark, folder)))


def home_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Home-market share of revenue."""
    return geography.home_market_share(marts.country_sales(_star(spark, folder)))


# --- customers -----------------------------------------------------------------

def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """R, F and M quintile scores per customer."""
    return customers.rfm_scores(marts.customer_rfm(_star(spark, folder)))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Named RFM segments per customer."""
    return customers.rfm_segments(customers.rfm_scores(marts.customer_rfm(_star(spark, folder))))


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """RFM segment of every customer at the end of each quarter."""
    return segments.segment_history(_star(spark, folder))


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised log RFM features per customer."""
    return customers.rfm_features(marts.customer_rfm(_star(spark, folder)))


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means customer clusters with segments."""
    rfm = marts.customer_rfm(_star(spark, folder))
    return customers.rfm_clusters(customers.rfm_segments(customers.rfm_scores(rfm)), customers.rfm_features(rfm))


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean values per RFM segment."""
    return customers.rfm_segment_profile(rfm_segments(spark, folder))


def rfm_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean values per k-means cluster."""
    return customers.rfm_cluster_profile(rfm_clusters(spark, folder))


def monetary_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-count monetary groups with mean values."""
    return customers.monetary_quintiles(marts.customer_rfm(_star(spark, folder)))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention shares, 13 cohorts by 13 month indexes."""
    return customers.cohort_matrix(marts.cohort_retention(_star(spark, folder)))


def rfm_points(spark: SparkSession, folder: str, clusters: bool = False) -> DataFrame:
    """Customers with positive frequency and monetary value, with the names of
    their ``clusters`` if asked."""
    return customers.rfm_points(rfm_clusters(spark, folder) if clusters else marts.customer_rfm(_star(spark, folder)))


def approx_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated buying customers per month."""
    return approx.approx_customers_monthly(_star(spark, folder))


def approx_monetary_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based monetary quintile cut points."""
    return approx.approx_monetary_quintiles(marts.customer_rfm(_star(spark, folder)))


# --- dashboard slices ----------------------------------------------------------

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, returns and units per country and category."""
    return slices.daily_sales(_star(spark, folder))


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sale orders per country."""
    return slices.daily_orders(_star(spark, folder))


def slice_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Date range, regions and categories of the daily sales."""
    return slices.slice_domains(slices.daily_sales(_star(spark, folder)))


def slice_sales(spark: SparkSession, folder: str, start=None, end=None, regions=None, categories=None) -> DataFrame:
    """Daily sales inside the slice (default: everything)."""
    return slices.slice_sales(slices.daily_sales(slices.within(_star(spark, folder), start, end, regions)), start, end, regions, categories)


def slice_orders(spark: SparkSession, folder: str, start=None, end=None, regions=None, categories=None) -> DataFrame:
    """Daily orders inside the slice."""
    s = _star(spark, folder)
    sliced = slices.slice_sales(slices.daily_sales(slices.within(s, start, end, regions)), start, end, regions, categories)
    return slices.slice_orders(slices.daily_orders(slices.within(s, start, end)), sliced, start, end)


def slice_kpis(spark: SparkSession, folder: str, start=None, end=None, regions=None, categories=None) -> DataFrame:
    """Headline figures of the slice."""
    s = _star(spark, folder)
    sliced = slices.slice_sales(slices.daily_sales(slices.within(s, start, end, regions)), start, end, regions, categories)
    return slices.slice_kpis(sliced, slices.slice_orders(slices.daily_orders(slices.within(s, start, end)), sliced, start, end))


def slice_by_month(spark: SparkSession, folder: str, start=None, end=None, regions=None, categories=None) -> DataFrame:
    """Slice revenue per month."""
    return slices.slice_by_month(slice_sales(spark, folder, start, end, regions, categories))


def slice_by_category(spark: SparkSession, folder: str, start=None, end=None, regions=None,
                      categories=None) -> DataFrame:
    """Slice revenue per category, smallest first."""
    return slices.slice_by_category(slice_sales(spark, folder, start, end, regions, categories))


def slice_top_countries(spark: SparkSession, folder: str, start=None, end=None, regions=None, categories=None,
                        n: int = 10) -> DataFrame:
    """Top countries of the slice."""
    return slices.slice_top_countries(slice_sales(spark, folder, start, end, regions, categories), n)


def slice_top_products(spark: SparkSession, folder: str, categories=None) -> DataFrame:
    """All-time top 200 goods, category filter, first 15."""
    return slices.slice_top_products(marts.product_sales(_star(spark, folder)), categories)
