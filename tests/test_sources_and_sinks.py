"""Round trips through the file and database sinks, and the workbook reader
on a hand-written workbook (its rows are made up for the test)."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from tillstar.schemas import RAW_LINES
from tillstar.sources.workbooks import read_workbooks, sample_per_source

from .helpers import line, raw_lines


def _local(path):
    return path[5:] if path.startswith("file:") else path


def _workbook(sheets):
    """A small .xlsx using a shared-strings table, numeric invoice cells and serial dates."""
    strings = []

    def sidx(s):
        if s not in strings:
            strings.append(s)
        return strings.index(s)

    sheet_parts = []
    for rows in sheets.values():
        xml = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="s"><v>{sidx(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml.append(f'<row r="{r}">' + "".join(cells) + "</row>")
        sheet_parts.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(xml) + "</sheetData></worksheet>")
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>" + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, part in enumerate(sheet_parts, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", part)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_workbooks_plain_and_zipped(spark, workdir):
    header = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    serial = 44927.5  # 2023-01-01 12:00
    book = _workbook({
        "Year A": [header, [536365, "85123A", "WHITE HEART", 6, serial, 2.55, 17850, "United Kingdom"],
                   ["C536379", "D", "Discount", -1, serial, None, None, " EIRE "]],
        "Year B": [header, [536366, 22633, None, 6, "not a date", 1.85, None, "France"]],
    })
    os.makedirs(os.path.join(workdir, "books", "more"))
    open(os.path.join(workdir, "books", "one.xlsx"), "wb").write(book)
    with zipfile.ZipFile(os.path.join(workdir, "books", "more", "two.zip"), "w") as z:
        z.writestr("inner.xlsx", book)
    out = read_workbooks(spark, os.path.join(workdir, "books"))
    assert out.schema == RAW_LINES
    rows = sorted(out.collect(), key=lambda r: (r.invoice, r._source_sheet))
    assert len(rows) == 6
    first = [r for r in rows if r.invoice == "536365"][0]
    assert (first.stock_code, first.quantity, first.invoice_date, first.price, first.customer_id) == (
        "85123A", 6, dt.datetime(2023, 1, 1, 12, 0), 2.55, 17850.0)
    other = [r for r in rows if r.invoice == "536366"][0]
    assert (other.stock_code, other.description, other.invoice_date, other._source_sheet) == (
        "22633", None, None, "Year B")
    ret = [r for r in rows if r.invoice == "C536379"][0]
    assert ret.price is None and ret.country == " EIRE "


def test_sample_keeps_first_rows_of_each_sheet(spark):
    rows = [line(invoice=str(i), sheet="S1" if i % 3 else "S2") for i in range(30)]
    df = raw_lines(spark, rows).coalesce(1)
    out = sample_per_source(df, 4)
    counts = {r._source_sheet: r["count"] for r in out.groupBy("_source_sheet").count().collect()}
    assert counts == {"S1": 4, "S2": 4}
    assert sample_per_source(df, 0).count() == 30


def test_workbook_row_numbers_follow_each_sheet(spark, workdir):
    header = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    rows = [[str(i), "10001", "RED BAG", 1, 44927.5, 1.5, 12345, "France"] for i in range(5)]
    book = _workbook({"Only": [header] + rows})
    os.makedirs(os.path.join(workdir, "b"))
    open(os.path.join(workdir, "b", "x.xlsx"), "wb").write(book)
    out = read_workbooks(spark, os.path.join(workdir, "b"), row_numbers=True)
    assert sorted((r.invoice, r._row_number) for r in out.collect()) == [(str(i), i + 1) for i in range(5)]
    first = sample_per_source(out, 2, order_col="_row_number")
    assert sorted(r.invoice for r in first.collect()) == ["0", "1"]
