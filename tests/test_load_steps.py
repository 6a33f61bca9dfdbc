"""Steps that jobs take besides returning rows: reports, appended tables, kept builds."""

import datetime as dt
import json
import os

from tillstar import jobs
from tillstar.sources.workbooks import read_workbooks, sample_per_source

from .helpers import line, raw_lines
from .test_sources_and_sinks import _workbook


def _report(location: str) -> dict:
    parts = [f for f in os.listdir(f"{location}/load_report.json") if f.startswith("part-")]
    with open(f"{location}/load_report.json/{parts[0]}") as f:
        return json.loads(f.readline())


def test_loads_report_what_they_removed(spark, workdir):
    rows = [line(), line(), line(invoice="2", qty=0), line(invoice="3", price=None), line(invoice="4")]
    raw_lines(spark, rows).write.parquet(f"{workdir}/invoice_lines.parquet")
    assert jobs.clean_sales(spark, workdir, f"{workdir}/clean").count() == 2
    expected = {"rows_in": 5, "duplicates_removed": 1, "rows_kept": 2, "rows_dropped": 3, "dropped_share": 0.6}
    assert _report(f"{workdir}/clean") == expected
    assert jobs.build_star(spark, workdir, f"{workdir}/star").count() == 2
    assert _report(f"{workdir}/star") == expected | {"clean_lines": 2, "fact_rows": 2, "dropped_missing_keys": 0}


def test_staging_star_counts_lines_without_a_code(spark, odd, workdir):
    fact = jobs.star_from_staging(spark, odd, workdir)
    report = _report(workdir)
    assert report["fact_sales"] == fact.count()
    assert report["clean_lines"] - report["dropped_missing_keys"] == report["fact_sales"]
    assert report["dropped_missing_keys"] == jobs.clean_staging(spark, odd).filter("stock_code is null").count()


def test_staging_appends_and_can_be_switched_off(spark, workdir):
    raw_lines(spark, [line(), line()]).write.parquet(f"{workdir}/invoice_lines.parquet")
    table = f"{workdir}/warehouse/stg_invoice_lines.parquet"
    first = dt.datetime(2024, 1, 1, 12)
    assert jobs.stage_rows(spark, workdir, first, f"{workdir}/warehouse", staging_on=False).count() == 0
    assert not os.path.exists(table)
    for loaded_at in (first, dt.datetime(2024, 1, 2, 12)):
        assert jobs.stage_rows(spark, workdir, loaded_at, f"{workdir}/warehouse").count() == 2
    assert spark.read.parquet(table).groupBy("_loaded_at").count().count() == 2


def test_blank_rows_between_data_rows_are_lines(spark, workdir):
    header = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    row = lambda i: [i, "10001", "RED BAG", 1, 44927.5, 1.5, 12345, "France"]
    with open(f"{workdir}/x.xlsx", "wb") as f:
        f.write(_workbook({"Only": [header, row("1"), [None] * 8, row("2"), [None] * 8]}))
    lines = read_workbooks(spark, workdir, row_numbers=True).orderBy("_row_number").collect()
    assert [(r.invoice, r.quantity, r._source_sheet) for r in lines] == [("1", 1, "Only"), (None, None, "Only"), ("2", 1, "Only")]


def test_large_samples_take_the_first_rows_over_several_files(spark, workdir):
    rows = spark.range(0, 40_000, numPartitions=7).selectExpr("id", "if(id % 4 = 0, 'S2', 'S1') as _source_sheet")
    rows.write.parquet(f"{workdir}/rows")
    stored = spark.read.parquet(f"{workdir}/rows")
    for out in (sample_per_source(rows, 5_000), sample_per_source(stored, 5_000, order_col="id")):
        got = sorted(r.id for r in out.collect())
        assert got == sorted([i for i in range(40_000) if i % 4][:5_000] + list(range(0, 20_000, 4)))
