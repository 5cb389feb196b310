"""Buckets of several weeks, months, quarters and years, against pandas' own."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.fraud import velocity_metrics, velocity_side_by_side


@pytest.fixture(scope="module")
def cards():
    pick = np.random.default_rng(3)
    n = 400
    times = pd.Timestamp("2023-02-26 23:59:59") + pd.to_timedelta(pick.integers(0, 900 * 86_400, n), unit="s")
    return pd.DataFrame({
        "transaction_id": [f"t{i}" for i in range(n)],
        "customer_id": pick.choice(["a", "b", "c"], n),
        "transaction_date": times,
        "amount": pick.integers(1, 2_000, n).astype(float),
    })


@pytest.mark.parametrize("window,freq", [("2W", "2W"), ("5W", "5W"), ("M", "ME"), ("3M", "3ME"), ("Q", "QE"), ("2Q", "2QE"), ("Y", "YE"), ("2Y", "2YE")])
def test_buckets_equal_those_of_pandas(spark, cards, window, freq):
    want = cards.groupby(["customer_id", pd.Grouper(key="transaction_date", freq=freq)])["amount"].agg(["count", "sum"])
    found = velocity_metrics(spark.createDataFrame(cards), window).collect()
    got = {(r[0], pd.Timestamp(r[1])): (r.txn_count, r.amount_sum) for r in found}
    assert got == {key: (row["count"], row["sum"]) for key, row in want[want["count"] > 0].iterrows()}


def test_widths_side_by_side_hold_the_same_transactions(spark, cards):
    rows = spark.createDataFrame(cards)
    both = velocity_side_by_side(rows, ["2W", "Y"])
    for window, label in (("2W", "week_end"), ("Y", "year_end")):
        alone = {(r.customer_id, r[label], r.txn_count) for r in velocity_metrics(rows, window).collect()}
        assert {(r.customer_id, r.period_end, r.txn_count) for r in both.where(f"time_window = '{window}'").collect()} == alone
    with pytest.raises(ValueError):
        velocity_side_by_side(rows, ["1H"])
