"""Customer segments and the composite score, checked by their definitions."""

from __future__ import annotations

import pandas as pd
import pytest

from ledgerlens.plans import customer_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segmentation_covers_every_customer_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = customer_jobs.run_customer_segmentation(spark, data_dir).toPandas()
    raw = pd.read_parquet(f"{data_dir}/card_transactions.parquet")
    assert out.customer_id.is_unique
    assert set(out.customer_id) == set(raw.customer_id.dropna())
    assert out.cluster.between(0, 4).all() and out.cluster.nunique() > 1
    counts = raw.groupby("customer_id").size()
    assert (out.set_index("customer_id").txn_count == counts.reindex(out.customer_id).values).all()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_composite_score_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = customer_jobs.run_composite_risk_score(spark, data_dir).toPandas()
    raw = pd.read_parquet(f"{data_dir}/card_transactions.parquet")
    assert len(out) == len(raw)
    parts = ["amount_component", "velocity_component", "location_component", "merchant_component"]
    assert out[parts].ge(0).all().all() and out[parts].le(1).all().all()
    weights = [0.3, 0.2, 0.25, 0.25]
    assert (out.risk_score - sum(w * out[p] for w, p in zip(weights, parts))).abs().max() < 1e-12
    raw["hour"] = raw.transaction_date.dt.floor("h")
    keyed = raw.dropna(subset=["customer_id"])
    per_hour = keyed.groupby(["customer_id", "hour"]).size().rename("n").reset_index()
    busy = keyed.merge(per_hour, on=["customer_id", "hour"])
    assert int((busy.n >= 10).sum()) == int((out.velocity_component == 1.0).sum())
