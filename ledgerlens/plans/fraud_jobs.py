"""Fraud reports over the raw card transactions of a data folder.

Each ``run_*`` function takes a Spark session and the folder holding the
raw tables and returns the report as a lazy DataFrame. The ``*_SQL``
constants state the same reports in plain SQL over tables registered under
their raw names; the test suite checks the Spark jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import fraud, profiling
from ledgerlens.plans import reports
from ledgerlens.sources.tables import TRANSACTIONS, read_raw

HIGH_VALUE_AMOUNT = 1000.0


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, TRANSACTIONS)


def run_preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the transaction table and its first five rows by id."""
    return profiling.preview(_transactions(spark, data_dir), ["transaction_id"], 5)


PREVIEW_TRANSACTIONS_SQL = """
SELECT *, (SELECT count(*) FROM card_transactions) AS total_rows, 10 AS total_columns
FROM card_transactions
ORDER BY transaction_id NULLS FIRST, customer_id NULLS FIRST, transaction_date NULLS FIRST,
  amount NULLS FIRST, merchant_category NULLS FIRST, transaction_type NULLS FIRST,
  location NULLS FIRST, device_info NULLS FIRST, fraud_flag NULLS FIRST,
  investigation_status NULLS FIRST
LIMIT 5
"""


def run_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amounts counted in 50 equal-width bins."""
    return profiling.histogram(_transactions(spark, data_dir), "amount", 50)


AMOUNT_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
         CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi
  FROM card_transactions),
g AS (SELECT amount AS x, lo, (hi - lo) / 50.0 AS w FROM card_transactions, b
      WHERE amount IS NOT NULL),
i0 AS (SELECT x, lo, w, least(greatest(CAST(floor((x - lo) / w) AS INTEGER), 0), 49) AS i FROM g),
i1 AS (SELECT x, lo, w, CASE WHEN i > 0 AND x < lo + i * w THEN i - 1 ELSE i END AS i FROM i0),
i2 AS (SELECT CASE WHEN i < 49 AND x >= lo + (i + 1) * w THEN i + 1 ELSE i END AS i FROM i1),
c AS (SELECT i, count(*) AS n FROM i2 GROUP BY i)
SELECT CAST(r.i AS INTEGER) AS bin, lo + r.i * ((hi - lo) / 50.0) AS bin_start,
       lo + (r.i + 1) * ((hi - lo) / 50.0) AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM range(50) r(i) CROSS JOIN b LEFT JOIN c ON c.i = r.i
WHERE b.lo IS NOT NULL
"""


def run_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per hour of the day."""
    return fraud.hourly_counts(_transactions(spark, data_dir))


HOURLY_COUNTS_SQL = """
SELECT CAST(hour(transaction_date) AS INTEGER) AS hour, count(*) AS txn_count
FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""


def run_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount is more than three std from the mean."""
    return fraud.amount_anomalies(_transactions(spark, data_dir), 3.0)


AMOUNT_ANOMALIES_SQL = """
WITH s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM card_transactions),
z AS (SELECT t.*, CASE WHEN s.sd <> 0 THEN abs(t.amount - s.m) / s.sd END AS amount_zscore
      FROM card_transactions t, s)
SELECT * FROM z WHERE amount_zscore > 3
"""


def run_velocity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-customer transaction count, amount sum and mean."""
    return fraud.velocity_metrics(_transactions(spark, data_dir), "1H")


VELOCITY_METRICS_SQL = """
SELECT customer_id, date_trunc('hour', transaction_date) AS window_start,
  count(transaction_id) AS txn_count, coalesce(sum(amount), 0.0) AS amount_sum,
  avg(amount) AS amount_mean
FROM card_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def run_velocity_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-customer velocity of transactions above 1,000."""
    return fraud.velocity_metrics(_transactions(spark, data_dir), "1H", HIGH_VALUE_AMOUNT)


VELOCITY_HIGH_VALUE_SQL = """
SELECT customer_id, date_trunc('hour', transaction_date) AS window_start,
  count(transaction_id) AS txn_count, coalesce(sum(amount), 0.0) AS amount_sum,
  avg(amount) AS amount_mean
FROM card_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 1000
GROUP BY 1, 2
"""


def run_velocity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer velocity per Monday-to-Sunday week."""
    return fraud.velocity_metrics(_transactions(spark, data_dir), "W")


VELOCITY_WEEKLY_SQL = """
SELECT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) + 6 AS week_end,
  count(transaction_id) AS txn_count, coalesce(sum(amount), 0.0) AS amount_sum,
  avg(amount) AS amount_mean
FROM card_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def run_velocity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer velocity per calendar month."""
    return fraud.velocity_metrics(_transactions(spark, data_dir), "M")


VELOCITY_MONTHLY_SQL = """
SELECT customer_id, last_day(transaction_date) AS month_end,
  count(transaction_id) AS txn_count, coalesce(sum(amount), 0.0) AS amount_sum,
  avg(amount) AS amount_mean
FROM card_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def run_velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-customer count and sum of non-null amounts."""
    return fraud.velocity_counts(_transactions(spark, data_dir), "1H")


VELOCITY_COUNTS_SQL = """
SELECT customer_id, date_trunc('hour', transaction_date) AS window_start,
  count(amount) AS amount_count, coalesce(sum(amount), 0.0) AS amount_sum
FROM card_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def run_velocity_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of hourly per-customer velocity."""
    counts = fraud.velocity_counts(_transactions(spark, data_dir), "1H")
    return fraud.describe(counts, ["amount_count", "amount_sum"])


VELOCITY_DESCRIBE_SQL = f"""
WITH v AS ({VELOCITY_COUNTS_SQL}),
s AS (SELECT
  count(amount_count) AS c1, avg(amount_count) AS m1, stddev_samp(amount_count) AS s1,
  min(amount_count) AS mn1, quantile_cont(amount_count, 0.25) AS a1,
  quantile_cont(amount_count, 0.5) AS b1, quantile_cont(amount_count, 0.75) AS d1,
  max(amount_count) AS mx1,
  count(amount_sum) AS c2, avg(amount_sum) AS m2, stddev_samp(amount_sum) AS s2,
  min(amount_sum) AS mn2, quantile_cont(amount_sum, 0.25) AS a2,
  quantile_cont(amount_sum, 0.5) AS b2, quantile_cont(amount_sum, 0.75) AS d2,
  max(amount_sum) AS mx2 FROM v)
SELECT 'count' AS stat, CAST(c1 AS DOUBLE) AS amount_count, CAST(c2 AS DOUBLE) AS amount_sum FROM s
UNION ALL SELECT 'mean', m1, m2 FROM s
UNION ALL SELECT 'std', s1, s2 FROM s
UNION ALL SELECT 'min', CAST(mn1 AS DOUBLE), mn2 FROM s
UNION ALL SELECT '25%', a1, a2 FROM s
UNION ALL SELECT '50%', b1, b2 FROM s
UNION ALL SELECT '75%', d1, d2 FROM s
UNION ALL SELECT 'max', CAST(mx1 AS DOUBLE), mx2 FROM s
"""


def run_geographic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location volume, amount mean and spread, and fraud rate."""
    return fraud.geographic_patterns(_transactions(spark, data_dir))


GEOGRAPHIC_PATTERNS_SQL = """
SELECT location, count(transaction_id) AS txn_count,
  round_even(avg(amount) * 1000, 0) / 1000 AS amount_mean,
  round_even(stddev_samp(amount) * 1000, 0) / 1000 AS amount_std,
  round_even(avg(fraud_flag) * 1000, 0) / 1000 AS fraud_rate
FROM card_transactions WHERE location IS NOT NULL GROUP BY location
"""


def run_top_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the highest rounded fraud rate."""
    return fraud.geographic_patterns(_transactions(spark, data_dir), top=5)


TOP_RISK_LOCATIONS_SQL = f"""
SELECT * FROM ({GEOGRAPHIC_PATTERNS_SQL}) ORDER BY fraud_rate DESC, location ASC LIMIT 5
"""


def run_high_risk_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant categories with >= 100 transactions and >= 10% fraud."""
    return fraud.high_risk_merchants(_transactions(spark, data_dir), 100, 0.1)


HIGH_RISK_MERCHANTS_SQL = """
SELECT merchant_category, count(transaction_id) AS txn_count, avg(fraud_flag) AS fraud_rate
FROM card_transactions WHERE merchant_category IS NOT NULL
GROUP BY merchant_category
HAVING count(transaction_id) >= 100 AND avg(fraud_flag) >= 0.1
ORDER BY fraud_rate DESC, merchant_category
"""


def run_fraud_notebook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud analysis end to end, as one long table of report sections.

    Loads and parses the transactions once, then computes the amount
    histogram, hourly counts, amount anomalies, hourly velocity with its
    summary, and the top risk locations. Each section's rows become
    ``(section, item, metric, value)`` rows so the whole notebook is one
    DataFrame that can be written or compared as a unit.
    """
    return reports.fraud_notebook_report(_transactions(spark, data_dir))


def run_velocity_long_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity per customer over fortnights, quarters and years, to show slow build-ups."""
    return fraud.velocity_side_by_side(_transactions(spark, data_dir), ["2W", "Q", "Y"])


VELOCITY_LONG_WINDOWS_SQL = """
WITH f AS (SELECT CAST(date_trunc('week', min(transaction_date)) AS DATE) + 6 AS d FROM card_transactions),
t AS (SELECT customer_id, amount, CAST(transaction_date AS DATE) AS day FROM card_transactions
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
p AS (
  SELECT '2W' AS time_window, customer_id, amount, d + 14 * CAST(ceil((day - d) / 14.0) AS INTEGER) AS period_end FROM t, f
  UNION ALL
  SELECT 'Q', customer_id, amount, CAST(date_trunc('quarter', day) + INTERVAL 3 MONTH AS DATE) - 1 FROM t
  UNION ALL
  SELECT 'Y', customer_id, amount, make_date(year(day), 12, 31) FROM t)
SELECT time_window, customer_id, period_end, count(*) AS txn_count, coalesce(sum(amount), 0) AS amount_sum,
  avg(amount) AS amount_mean
FROM p GROUP BY ALL
"""
