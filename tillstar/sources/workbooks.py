"""Spreadsheet workbooks (.xlsx, optionally inside .zip archives) as raw lines.

A workbook cannot be split, so parallelism comes from the number of files:
Spark lists the folder as binary files and every task decodes its files with
the standard library (``zipfile`` + streaming ``xml.etree.iterparse``),
emitting Arrow batches.  Shared strings, inline strings, sparse cells and
serial dates are handled; Invoice and StockCode stay text exactly as stored.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import chain, repeat
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import with_global_rank
from ..schemas import RAW_LINES
from ..session import ship_by_value

# Sheet header -> column name of the raw lines.
HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
TEXT_COLUMNS = ("invoice", "stock_code", "description", "country")
BATCH_ROWS = 50_000

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out: list[str] = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == _NS + "si":
                out.append("".join(t.text or "" for t in el.iter(_NS + "t")))
                el.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and the 1904 date flag."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for _, el in iterparse(fh):
            if el.tag == _PKG_REL + "Relationship":
                target = el.get("Target", "")
                target = target.lstrip("/")
                rels[el.get("Id")] = target if target.startswith("xl/") else "xl/" + target
    sheets, date1904 = [], False
    with zf.open("xl/workbook.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == _NS + "workbookPr":
                date1904 = el.get("date1904", "0") in ("1", "true")
            elif el.tag == _NS + "sheet":
                sheets.append((el.get("name"), rels[el.get(_REL_NS + "id")]))
    return sheets, date1904


def _cell_value(el, strings: list[str]):
    kind = el.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in el.iter(_NS + "t"))
    v = el.find(_NS + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return v.text == "1"
    if kind == "e":
        return None
    return float(v.text)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return repr(v)


def _as_number(v):
    if v is None:
        return None
    if isinstance(v, str):
        try:
            return float(v.strip()) if v.strip() else None
        except ValueError:
            return None
    return float(v)


def _as_timestamp(v, date1904: bool):
    if v is None:
        return None
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(v.strip())
        except ValueError:
            return None
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    try:
        return base + dt.timedelta(milliseconds=round(float(v) * 86_400_000))
    except (OverflowError, ValueError):
        return None


def _convert(rows: list[dict], sheet: str, date1904: bool, first_row: int) -> pd.DataFrame:
    cols = {c: [r.get(c) for r in rows] for c in HEADERS.values()}
    out = pd.DataFrame({
        "invoice": [_as_text(v) for v in cols["invoice"]],
        "stock_code": [_as_text(v) for v in cols["stock_code"]],
        "description": [_as_text(v) for v in cols["description"]],
        "quantity": pd.array(
            [None if (x := _as_number(v)) is None else int(x) for v in cols["quantity"]], dtype="Int32"
        ),
        "invoice_date": pd.Series([_as_timestamp(v, date1904) for v in cols["invoice_date"]], dtype="datetime64[us]"),
        "price": pd.array([_as_number(v) for v in cols["price"]], dtype="Float64"),
        "customer_id": pd.array([_as_number(v) for v in cols["customer_id"]], dtype="Float64"),
        "country": [_as_text(v) for v in cols["country"]],
        "_source_sheet": sheet,
        "_row_number": pd.array(range(first_row, first_row + len(rows)), dtype="Int64"),
    })
    return out


def _sheet_batches(zf: zipfile.ZipFile, part: str, sheet: str, strings: list[str],
                   date1904: bool) -> Iterator[pd.DataFrame]:
    """Data rows below the header.  Blank rows between data rows count as
    rows; those after the last data row are only the sheet's formatting."""
    header: dict[int, str] | None = None
    rows: list[dict] = []
    done = last = blank = 0
    with zf.open(part) as fh:
        for _, el in iterparse(fh):
            if el.tag != _NS + "row":
                continue
            values = {}
            for i, c in enumerate(el.iter(_NS + "c")):
                ref = c.get("r")
                values[_col_index(ref) if ref else i] = _cell_value(c, strings)
            # A row without any cell may be left out of the sheet altogether.
            at = int(el.get("r") or last + 1)
            blank, last = blank + at - last - 1, at
            el.clear()
            if header is None:
                blank = 0
                header = {i: HEADERS[str(v).strip()] for i, v in values.items() if str(v).strip() in HEADERS}
                continue
            row = {header[i]: v for i, v in values.items() if i in header}
            if all(v is None or v == "" for v in row.values()):
                blank += 1
                continue
            for line in chain(repeat({}, blank), [row]):
                rows.append(line)
                if len(rows) >= BATCH_ROWS:
                    yield _convert(rows, sheet, date1904, done + 1)
                    done += len(rows)
                    rows = []
            blank = 0
    if rows:
        yield _convert(rows, sheet, date1904, done + 1)


def _workbook_batches(data: bytes) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        if "xl/workbook.xml" in names:
            strings = _shared_strings(zf)
            sheets, date1904 = _sheets(zf)
            for name, part in sheets:
                yield from _sheet_batches(zf, part, name, strings, date1904)
            return
        for member in sorted(names):
            low = member.lower()
            if low.endswith(".xlsx") or low.endswith(".zip"):
                yield from _workbook_batches(zf.read(member))


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for content in files["content"]:
            yield from _workbook_batches(bytes(content))


def read_workbooks(spark: SparkSession, folder: str, row_numbers: bool = False) -> DataFrame:
    """Every sheet of every workbook (.xlsx or zipped) under ``folder`` as
    typed raw lines tagged with the sheet name.  With ``row_numbers`` each
    line also carries ``_row_number``, its 1-based position among the data
    rows of its sheet (what ``sample_per_source`` orders by)."""
    ship_by_value(sys.modules[__name__])
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .filter(F.lower("path").endswith(".xlsx") | F.lower("path").endswith(".zip"))
        .select("content")
    )
    schema = T.StructType(RAW_LINES.fields + [T.StructField("_row_number", T.LongType())])
    lines = files.mapInPandas(_decode, schema=schema)
    return lines if row_numbers else lines.drop("_row_number")


def sample_per_source(raw: DataFrame, n: int, order_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each source sheet (0 keeps all).

    Rows are taken in stored order, or in that of ``order_col``.  Counting the
    rows of each sheet per input partition tells how many each partition has to
    give, so rows are only numbered within a partition and never gathered by
    sheet.  ``raw`` must come in the same partitions twice, as files do; for
    ``order_col`` it is sorted into such partitions first.
    """
    if n <= 0:
        return raw
    part, position = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    if order_col:
        ranked = with_global_rank(raw.withColumn("_stored", F.monotonically_increasing_id()),
                                  [F.col("_source_sheet"), F.col(order_col), F.col("_stored")], "_pos").drop("_stored")
        tagged = ranked.withColumn("_part", F.floor(F.col("_pos") / BATCH_ROWS).cast("int"))
    else:
        tagged = raw.select("*", part, position)
    earlier = Window.partitionBy("_source_sheet").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("_source_sheet", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    wanted = counts.select("_part", F.col("_source_sheet").alias("_sheet"),
                           (F.lit(n) - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_share")).filter("_share > 0")
    giving = tagged.join(wanted, (tagged["_part"] == wanted["_part"]) & tagged["_source_sheet"].eqNullSafe(wanted["_sheet"])).drop(wanted["_part"])
    number = F.row_number().over(Window.partitionBy("_source_sheet", "_part").orderBy("_pos"))
    return giving.withColumn("_number", number).filter("_number <= _share").select(*raw.columns)
