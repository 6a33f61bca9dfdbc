"""k-means clusters, standardised features, sketch-based estimates and the
shape of the physical plans."""

import random

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.operators import approx, marts
from tillstar.sources.tables import read_star


def _rfm(spark, rows):
    return spark.createDataFrame(
        rows, "customer_key long, customer_id long, country string, recency_days int, frequency long, "
              "monetary decimal(22,2)")


def test_approximate_customers_within_five_percent(spark, sf001):
    s = read_star(spark, sf001)
    exact = {r.ym: r.customers for r in marts.revenue_monthly(s).collect()}
    est = {r.ym: r.customers_estimate for r in approx.approx_customers_monthly(s).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    doubled = type(s)(s.dim_date, s.dim_country, s.dim_product, s.dim_customer, s.fact_sales.unionByName(s.fact_sales))
    assert {r.ym: r.customers_estimate for r in approx.approx_customers_monthly(doubled).collect()} == est


def test_approximate_quintile_cuts_bracket_their_ranks(spark, sf001):
    rfm = marts.customer_rfm(read_star(spark, sf001))
    values = sorted(r.monetary for r in rfm.filter(F.col("monetary") > 0).collect())
    n = len(values)
    cuts = approx.approx_monetary_quintiles(rfm).orderBy("quantile").collect()
    assert [c.quantile for c in cuts] == [0.2, 0.4, 0.6, 0.8]
    assert [c.monetary_cut for c in cuts] == sorted(c.monetary_cut for c in cuts)
    for c in cuts:
        assert c.monetary_cut in values
        le = sum(v <= c.monetary_cut for v in values) / n
        lt = sum(v < c.monetary_cut for v in values) / n
        assert lt - 0.01 <= c.quantile <= le + 0.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plans_stay_in_the_jvm(spark, sf001):
    for job in (jobs.revenue_monthly, jobs.customer_rfm, jobs.daily_sales, jobs.kpi_summary, jobs.rfm_scores):
        df = job(spark, sf001)
        df.collect()
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.revenue_monthly(spark, sf001)
    df.collect()
    schemas = [line for line in _plan(df).split("\n") if "fact_sales.parquet" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "unit_price" not in read and "sales_key" not in read and "product_key" not in read


def test_global_rank_keeps_rows_spread_over_partitions(spark):
    from tillstar.operators.ordering import with_global_rank

    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    old = [spark.conf.get(k) for k in keys]
    for k in keys:
        spark.conf.set(k, "16k")  # small partitions stand in for a large table
    try:
        df = spark.range(0, 20000).withColumn("v", F.col("id") % 3).repartition(8)
        ranked = with_global_rank(df, [F.col("v"), F.col("id")], "rank")
        sizes = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
        ranks = sorted(r["rank"] for r in ranked.select("rank").collect())
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 20000
    assert ranks == list(range(1, 20001))
