"""Queries without reference SQL, checked against brute-force Python
computations over the collected inputs."""

import numpy as np
import pytest

from tillstar import jobs
from tillstar.sources.tables import read_star


def test_features_equal_numpy(spark, sf001):
    rfm = [r for r in jobs.customer_rfm(spark, sf001).collect() if r.monetary > 0]
    raw = np.array([[-np.log1p(r.recency_days), np.log1p(r.frequency), np.log1p(float(r.monetary))] for r in rfm])
    sd = raw.std(axis=0)
    z = np.where(sd > 0, (raw - raw.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    want = {r.customer_key: z[i] for i, r in enumerate(rfm)}
    got = {r.customer_key: np.array([r.f_recency, r.f_frequency, r.f_monetary]) for r in
           jobs.rfm_features(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(float(np.abs(got[k] - want[k]).max()) for k in got) < 1e-9


def _money(v):
    return "" if v is None else f"£{v:,.0f}"


def _rate(v):
    return "" if v is None else f"{(v * 100):.1f}%"


def test_dedup_by_hash_keeps_one_row_per_hash(spark, sf001):
    stg = [r.asDict() for r in read_star(spark, sf001).fact_sales.sparkSession.read.parquet(
        f"{sf001}/stg_invoice_lines.parquet").collect()]
    by_hash = {}
    for r in stg:
        by_hash.setdefault(r["_row_hash"], []).append(r)
    out = jobs.dedup_by_hash(spark, sf001).collect()
    assert len(out) == len(by_hash)
    business = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")
    for r in out:
        group = by_hash[r._row_hash]
        assert any(all(r[c] == g[c] for c in business + ("_source_sheet", "_loaded_at")) for g in group)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set(key, n)
            results.append([
                sorted(jobs.revenue_monthly(spark, sf001).collect()),
                sorted(jobs.abc_products(spark, sf001).collect()),
                sorted(jobs.rfm_scores(spark, sf001).collect()),
                sorted(jobs.build_dim_product(spark, sf001).collect()),
            ])
    finally:
        spark.conf.set(key, old)
    assert results[0] == results[1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_equals_pandas(spark, request, folder):
    import pandas as pd

    path = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{path}/invoice_lines.parquet")
    p = jobs.profile_raw(spark, path).first()
    assert p.rows == len(raw) and p.columns == list(raw.columns)
    assert dict(p.null_counts) == {c: int(raw[c].isna().sum()) for c in raw.columns}
    assert p.full_duplicates == int(raw.duplicated(keep="first").sum())
    assert (p.date_min, p.date_max) == (raw.invoice_date.min().to_pydatetime(), raw.invoice_date.max().to_pydatetime())
    assert p.returns_rows == int(raw.invoice.str.startswith("C", na=False).sum())
    assert p.missing_customer_rows == int(raw.customer_id.isna().sum())
    q, pr = raw.quantity.dropna(), raw.price.dropna()
    assert (p.quantity_min, p.quantity_max, p.quantity_le_zero) == (int(q.min()), int(q.max()), int((q <= 0).sum()))
    assert (p.price_min, p.price_max, p.price_le_zero) == (float(pr.min()), float(pr.max()), int((pr <= 0).sum()))
    assert p.distinct_invoices == raw.invoice.nunique(dropna=False)
    assert p.distinct_stock_codes == raw.stock_code.nunique()
    assert p.distinct_customers == raw.customer_id.nunique()
    assert p.distinct_countries == raw.country.nunique()


def test_staging_text_and_hash_equal_python(spark, sf001):
    import datetime as dt
    import hashlib
    import math

    import pandas as pd
    import pyarrow.parquet as pq

    def num(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return repr(float(v))

    raw = pd.read_parquet(f"{sf001}/invoice_lines.parquet").rename(columns={"_source_sheet": "sheet"})
    # pandas has one value for a missing price and for one that is no number.
    prices = pq.read_table(f"{sf001}/invoice_lines.parquet", columns=["price"])["price"].to_pylist()
    want = {}
    for r, price in zip(raw.itertuples(index=False), prices):
        texts = [
            r.invoice, r.stock_code, r.description,
            None if pd.isna(r.quantity) else str(int(r.quantity)),
            None if pd.isna(r.invoice_date) else r.invoice_date.strftime("%Y-%m-%d %H:%M:%S"),
            "nan" if price is not None and math.isnan(price) else num(price), num(r.customer_id), r.country,
        ]
        texts = [None if (t is None or (isinstance(t, float) and math.isnan(t))) else t for t in texts]
        digest = hashlib.sha1("|".join(t or "" for t in texts).encode("utf-8")).hexdigest()
        key = (tuple(texts), r.sheet, digest)
        want[key] = want.get(key, 0) + 1
    got = {}
    for r in jobs.stage_rows(spark, sf001, loaded_at=dt.datetime(2024, 1, 1)).collect():
        key = ((r.invoice, r.stock_code, r.description, r.quantity, r.invoice_date, r.price, r.customer_id,
                r.country), r._source_sheet, r._row_hash)
        got[key] = got.get(key, 0) + 1
    assert got == want


def test_sample_equals_first_rows_per_sheet(spark, sf001):
    import math

    import pandas as pd

    raw = pd.read_parquet(f"{sf001}/invoice_lines.parquet")
    want = raw.groupby("_source_sheet", sort=False).head(1000)

    def key(row):
        return tuple("missing" if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else str(v)
                     for v in row)

    got = sorted(key(r) for r in jobs.sample_per_source(spark, sf001).collect())
    exp = sorted(key(r) for r in want.itertuples(index=False))
    assert got == exp
