"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from tillstar.schemas import  RAW_LINES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def raw_lines(spark, rows):
    """Raw invoice lines from tuples in RAW_LINES column order."""
    return spark.createDataFrame(rows, RAW_LINES)


def line(invoice="500001", code="10001", desc="RED BAG", qty=1, when="2023-01-02 10:00:00", price=2.5,
         customer=20001.0, country="United Kingdom", sheet="S1"):
    return (invoice, code, desc, qty, ts(when) if when else None, price, customer, country, sheet)

