"""Work that must not repeat or pile up as tables grow (rows are made up)."""

import glob

import pyarrow.parquet as pq

from tillstar.functions.numeric import round_cents_half_even
from tillstar.functions.text import WHITESPACE, strip_ws


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_outer_white_space_is_stripped(spark):
    texts = ["", " ", "a", "a b", *[f"{w}é a{w}" for w in WHITESPACE], "a　", " b", "é", "~", "!"]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string").select("t", strip_ws("t").alias("s")).collect()
    assert all(r.s == (None if r.t is None else r.t.strip()) for r in rows)


def test_prices_are_rounded_without_dividing_decimals(spark):
    prices = spark.createDataFrame([(p,) for p in (0.125, 0.375, 2.5, 1234567.891, None)], "p double")
    rounded = prices.select(round_cents_half_even(prices["p"]).alias("r"))
    assert [r and str(r) for r, in rounded.collect()] == ["0.12", "0.38", "2.50", "1234567.89", None]
    assert _plan(rounded).count("as decimal") == 1
