"""CSV feeds without a declared schema: inferred types, date and time text."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlens.operators.cleaning import parse_dates
from ledgerlens.plans.maintenance_jobs import run_untyped_csv_load
from ledgerlens.sources.csv import load_csv
from tests.compare import duckdb_rows


def test_types_come_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "whole,big,number,flag,text,none,mixed\n"
        "1,1,1,true,a,,1\nNA,99999999999999999999,2.5,FALSE,null,NA,true\n-3,2,Infinity,NaN,\"x,\ny\",\"\",2\n"
    )
    df = load_csv(spark, str(tmp_path), multi_line=True)
    assert dict(df.dtypes) == {
        "whole": "bigint", "big": "double", "number": "double", "flag": "boolean",
        "text": "string", "none": "double", "mixed": "string",
    }
    assert [r.whole for r in df.collect()] == [1, None, -3]
    assert [r.text for r in df.collect()] == ["a", None, "x,\ny"]


def test_time_text(spark):
    texts = ["2025-03-01", "\t2025-03-01 04:05:06.000007\n", " \t", None]
    df = parse_dates(spark.createDataFrame([(t,) for t in texts], "t string"), ["t"], times=True)
    assert [r.t for r in df.collect()] == [datetime(2025, 3, 1), datetime(2025, 3, 1, 4, 5, 6, 7), None, None]
    for bad in ("2025", "2025-02-30", "2025-03-01 25:00", "soon"):
        with pytest.raises(Exception, match="unparseable t"):
            parse_dates(spark.createDataFrame([(bad,)], "t string"), ["t"], times=True).collect()


def test_report_of_the_feeds(spark, odd_dir):
    rows = {(r.dataset, r.column_name): r for r in run_untyped_csv_load(spark, odd_dir).collect()}
    assert len(rows) == 12 + 8 + 11 + 11 + 10
    assert rows["profiles", "customer_age"].column_type == "bigint"
    assert rows["bureau", "credit_utilization"].column_type == "double"
    assert rows["transactions", "location"].column_type == "string"
    times = rows["transactions", "transaction_date"]
    _, expected = duckdb_rows(
        odd_dir, "SELECT count(*) - count(transaction_date), min(transaction_date), max(transaction_date) FROM card_transactions"
    )
    assert (times.column_type, times.missing_count, times.earliest, times.latest) == ("timestamp", *expected[0])
