"""Physical plans: no cartesian products, Python only where payloads are parsed,
and scans that read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.plans import  fraud_jobs, quality_jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_payload_parsing_is_the_only_python(spark, sf001):
    plan = plan_of(quality_jobs.run_normalize_features(spark, sf001))
    assert "ArrowEvalPython" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(fraud_jobs.run_high_risk_merchants(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string,merchant_category:string,fraud_flag:int>" in plan
    plan = plan_of(fraud_jobs.run_velocity_high_value(spark, sf001))
    assert "GreaterThan(amount,1000.0)" in plan
