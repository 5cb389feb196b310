"""Each report job agrees with its plain-SQL statement, run in DuckDB.

Both sides read the same Parquet tables: the regular data at one scale and
the small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import credit_jobs, fraud_jobs
from tests.compare import assert_matches_sql

CASES = [
    (fraud_jobs.run_preview_transactions, fraud_jobs.PREVIEW_TRANSACTIONS_SQL),
    (fraud_jobs.run_amount_histogram, fraud_jobs.AMOUNT_HISTOGRAM_SQL),
    (fraud_jobs.run_hourly_counts, fraud_jobs.HOURLY_COUNTS_SQL),
    (fraud_jobs.run_amount_anomalies, fraud_jobs.AMOUNT_ANOMALIES_SQL),
    (fraud_jobs.run_velocity_metrics, fraud_jobs.VELOCITY_METRICS_SQL),
    (fraud_jobs.run_velocity_high_value, fraud_jobs.VELOCITY_HIGH_VALUE_SQL),
    (fraud_jobs.run_velocity_weekly, fraud_jobs.VELOCITY_WEEKLY_SQL),
    (fraud_jobs.run_velocity_monthly, fraud_jobs.VELOCITY_MONTHLY_SQL),
    (fraud_jobs.run_velocity_long_windows, fraud_jobs.VELOCITY_LONG_WINDOWS_SQL),
    (fraud_jobs.run_velocity_counts, fraud_jobs.VELOCITY_COUNTS_SQL),
    (fraud_jobs.run_velocity_describe, fraud_jobs.VELOCITY_DESCRIBE_SQL),
    (fraud_jobs.run_geographic_patterns, fraud_jobs.GEOGRAPHIC_PATTERNS_SQL),
    (fraud_jobs.run_top_risk_locations, fraud_jobs.TOP_RISK_LOCATIONS_SQL),
    (fraud_jobs.run_high_risk_merchants, fraud_jobs.HIGH_RISK_MERCHANTS_SQL),
    (credit_jobs.run_detect_anomalies, credit_jobs.DETECT_ANOMALIES_SQL),
    (credit_jobs.run_risk_metrics, credit_jobs.RISK_METRICS_SQL),
    (credit_jobs.run_segment_analysis_purpose, credit_jobs.SEGMENT_ANALYSIS_PURPOSE_SQL),
    (credit_jobs.run_segment_analysis_employment, credit_jobs.SEGMENT_ANALYSIS_EMPLOYMENT_SQL),
    (credit_jobs.run_risk_correlation, credit_jobs.RISK_CORRELATION_SQL),
    (credit_jobs.run_default_rate_by_score_band, credit_jobs.DEFAULT_RATE_BY_SCORE_BAND_SQL),
    (
        credit_jobs.run_bureau_utilization_default_rates,
        credit_jobs.BUREAU_UTILIZATION_DEFAULT_RATES_SQL,
    ),
    (credit_jobs.run_credit_feature_correlations, credit_jobs.CREDIT_FEATURE_CORRELATIONS_SQL),
    (credit_jobs.run_approval_rates, credit_jobs.APPROVAL_RATES_SQL),
    (credit_jobs.run_application_vintage_defaults, credit_jobs.APPLICATION_VINTAGE_DEFAULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
