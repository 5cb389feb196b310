"""Jobs without a SQL statement, checked against brute force in pandas.

pandas reads the Parquet file in row order, which is the arrival order the
jobs use; the brute-force versions loop over rows the obvious way.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from ledgerlens.plans import customer_jobs, quality_jobs


def _txns(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/card_transactions.parquet")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dedupe_keeps_last_arrival(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = _txns(data_dir)
    expected = raw.drop_duplicates("transaction_id", keep="last").set_index("transaction_id")
    out = customer_jobs.run_dedupe_transactions(spark, data_dir).toPandas().set_index("transaction_id")
    assert len(out) == len(expected) == raw.transaction_id.nunique()
    joined = out.join(expected, rsuffix="_e")
    for c in ["customer_id", "amount", "location", "investigation_status", "transaction_date"]:
        a, e = joined[c], joined[f"{c}_e"]
        assert ((a == e) | (a.isna() & e.isna())).all(), c


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_arrivals_running_maximum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = _txns(data_dir)
    ts = raw.transaction_date.to_numpy()
    prior = np.maximum.accumulate(ts)
    max_seen = np.concatenate([[np.datetime64("NaT")], prior[:-1]])
    lag = max_seen - ts
    late = lag > np.timedelta64(3600, "s")
    expected = sorted(
        (tid, int(l // np.timedelta64(1, "s")))
        for tid, l, is_late in zip(raw.transaction_id, lag, late)
        if is_late
    )
    small_chunks = customer_jobs.arrival.late_arrivals(
        customer_jobs._read(spark, data_dir, "card_transactions"), chunk_rows=997
    )
    for df in (customer_jobs.run_late_arrivals(spark, data_dir), small_chunks):
        got = sorted((r.transaction_id, r.lag_seconds) for r in df.collect())
        assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_amount_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = _txns(data_dir).dropna(subset=["merchant_category", "amount"])
    groups = {k: np.sort(g.amount.to_numpy()) for k, g in raw.groupby("merchant_category")}
    out = customer_jobs.run_approx_amount_quantiles(spark, data_dir).collect()
    assert {r.merchant_category for r in out} == set(groups)
    for r in out:
        vals = groups[r.merchant_category]
        n = len(vals)
        assert r.amount_count == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(vals == est)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_distinct_customers_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = _txns(data_dir).dropna(subset=["merchant_category"])
    raw["day"] = raw.transaction_date.dt.date
    exact = raw.groupby(["merchant_category", "day"]).agg(
        n=("customer_id", "size"), d=("customer_id", "nunique")
    )
    out = customer_jobs.run_approx_distinct_customers(spark, data_dir).toPandas()
    out = out.set_index(["merchant_category", "day"]).join(exact)
    assert (out.txn_count == out.n).all()
    err = (out.approx_customers - out.d).abs() / out.d.clip(lower=1)
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.99


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_quality_report_agrees_outside_band(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = quality_jobs.run_quality_report(spark, data_dir).first()
    approx = quality_jobs.run_approx_quality_report(spark, data_dir).first()
    assert (approx.row_count, approx.column_count) == (exact.row_count, exact.column_count)
    assert approx.score == 100 - 5 * len(approx.issues)
    raw = _txns(data_dir)
    for c in raw.columns:
        if raw[c].dtype == object:
            ratio = raw[c].nunique() / len(raw)
            if not 0.93 <= ratio <= 0.97:
                flagged = f"High cardinality in {c}" in approx.issues
                assert flagged == (ratio > 0.95), c


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_clean_numeric_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/credit_applications.parquet")
    out = quality_jobs.run_approx_clean_numeric(spark, data_dir).toPandas()
    assert len(out) == len(raw)
    merged = raw.reset_index().merge(out, left_index=True, right_index=True, suffixes=("", "_c"))
    del merged
    for c in ["loan_amount", "annual_income", "debt_to_income_ratio", "credit_score"]:
        col = raw[c].astype(float)
        vals = np.sort(col.dropna().to_numpy())
        n, big_n = len(vals), len(col)
        filled_out = out[c].to_numpy()
        m_candidates = set(filled_out[col.isna().to_numpy()])
        assert len(m_candidates) <= 1
        if m_candidates:
            m = m_candidates.pop()
            ranks = np.nonzero(vals == m)[0] + 1
            assert min(abs(ranks - 0.5 * n)) <= 0.001 * n + 1
        cap = filled_out.max()
        filled = np.sort(np.where(col.isna(), m if not col.isna().all() else np.nan, col))
        ranks = np.nonzero(filled == cap)[0] + 1
        assert min(abs(ranks - 0.99 * big_n)) <= 0.001 * big_n + 1
