"""Stored daily tables and demand forecasts, on the given star and on made-up lines."""

import datetime as dt
import os
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from tillstar.operators import forecast, slices
from tillstar.plans import daily
from tillstar.sources.tables import read_star


def files(location):
    found = {}
    for folder, _, names in os.walk(location):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_late_lines_update_only_their_months(spark, tiny, workdir):
    star = read_star(spark, tiny)
    late = F.col("date_key").between(20230301, 20230331) & (F.col("sales_key") % 3 == 0)
    daily.store_daily_tables(replace(star, fact_sales=star.fact_sales.where(~late)), workdir)
    before = files(workdir)
    for _ in range(2):  # again changes nothing
        assert daily.refresh_daily_tables(star, star.fact_sales.where(late), workdir) == [202303]
        sales, orders = daily.read_daily_tables(spark, workdir)
        assert sorted(sales.collect()) == sorted(slices.daily_sales(star).collect())
        assert sorted(orders.collect()) == sorted(slices.daily_orders(star).collect())
    after = files(workdir)
    assert {f for f in before if after.get(f) != before[f]} == {f for f in before if "month_key=202303" in f}
    assert daily.refresh_daily_tables(star, star.fact_sales.limit(0), workdir) == []

    start, end = dt.date(2023, 2, 1), dt.date(2023, 4, 30)
    kpis = lambda s, o: slices.slice_kpis(c := slices.slice_sales(s, start, end), slices.slice_orders(o, c, start, end)).first()
    assert kpis(sales, orders) == kpis(slices.daily_sales(star), slices.daily_orders(star))


def test_forecasts_beat_repeating_the_last_month(spark, sf001):
    rows = forecast.forecast_demand(read_star(spark, sf001)).where("is_test = 1").collect()
    first = min(r.ym for r in rows)
    last_known = (dt.date.fromisoformat(first + "-01") - dt.timedelta(days=1)).strftime("%Y-%m")
    repeated = dict(duckdb.sql(f"""
        SELECT product_key, SUM(quantity) FROM '{sf001}/fact_sales.parquet' f JOIN '{sf001}/dim_date.parquet' d USING (date_key)
        WHERE is_return = 0 AND ym = '{last_known}' GROUP BY 1""").fetchall())
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error <= sum(abs(repeated.get(r.product_key, 0) - r.actual_units) for r in rows)
    assert all(r.forecast_units >= 0 for r in rows)


def test_forecast_of_an_empty_fact(spark, tiny):
    star = read_star(spark, tiny)
    assert forecast.forecast_demand(replace(star, fact_sales=star.fact_sales.limit(0))).count() == 0
