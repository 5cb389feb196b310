"""History and investigation jobs agree with their SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import duckdb
import pytest
from ledgerlens.operators.investigations import new_fraud_types


@pytest.fixture
def large_tables(spark):
    """Spark plans joins as if every table were large."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_first_frauds_meet_transactions_in_place(spark, large_tables, capsys):
    day = datetime(2025, 1, 1)
    txns = spark.createDataFrame(
        [("Food ", "purchase", "Rome", day, 0), ("food", "purchase", "Rome", day + timedelta(1), 1), ("food", "refund", "Rome", day, 0)],
        "merchant_category string, transaction_type string, location string, transaction_date timestamp_ntz, fraud_flag int",
    )
    found = new_fraud_types(txns)
    found.explain()
    assert [tuple(r) for r in found.collect()] == [("food", "purchase", "Rome", day + timedelta(1), 1, 1, 1)]
    assert "SortMergeJoin" not in capsys.readouterr().out
