"""Customer, merchant-trend and alert jobs over the raw tables of a folder.

Each ``run_*`` function takes a Spark session and the data folder and
returns a lazy DataFrame; ``*_SQL`` states the same result in plain SQL
where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import alerts, approx, arrival, customers, scoring
from ledgerlens.sources.tables import (
    APPLICATIONS,
    BUREAU,
    PREDICTIONS,
    PROFILES,
    TRANSACTIONS,
    read_raw,
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, data_dir, table)


SEGMENTS_SQL = """
segs AS (SELECT customer_id, min(risk_segment) AS risk_segment FROM customer_profiles
         WHERE customer_id IS NOT NULL GROUP BY customer_id
         HAVING count(DISTINCT risk_segment) = 1)
"""


def run_segment_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, volume and mean amount per customer risk segment."""
    return customers.segment_fraud_rates(
        _read(spark, data_dir, PROFILES), _read(spark, data_dir, TRANSACTIONS)
    )


SEGMENT_FRAUD_RATES_SQL = f"""
WITH {SEGMENTS_SQL}
SELECT s.risk_segment, count(DISTINCT t.customer_id) AS customers, count(*) AS txn_count,
  avg(t.fraud_flag) AS fraud_rate, avg(t.amount) AS amount_mean
FROM card_transactions t JOIN segs s ON s.customer_id = t.customer_id
GROUP BY s.risk_segment
"""



def run_segment_velocity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90, p99 and peak hourly transaction counts per risk segment."""
    return customers.segment_velocity_baseline(
        _read(spark, data_dir, PROFILES), _read(spark, data_dir, TRANSACTIONS)
    )


SEGMENT_VELOCITY_BASELINE_SQL = f"""
WITH {SEGMENTS_SQL},
h AS (SELECT customer_id, date_trunc('hour', transaction_date) AS hr, count(*) AS c
      FROM card_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY 1, 2)
SELECT s.risk_segment, count(*) AS active_hours, quantile_cont(h.c, 0.5) AS hourly_p50,
  quantile_cont(h.c, 0.9) AS hourly_p90, quantile_cont(h.c, 0.99) AS hourly_p99,
  max(h.c) AS hourly_max
FROM h JOIN segs s ON s.customer_id = h.customer_id
GROUP BY s.risk_segment
"""

def run_dynamic_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact p99 transaction amount per customer risk segment."""
    return customers.dynamic_amount_thresholds(
        _read(spark, data_dir, PROFILES), _read(spark, data_dir, TRANSACTIONS)
    )


DYNAMIC_AMOUNT_THRESHOLDS_SQL = f"""
WITH {SEGMENTS_SQL}
SELECT s.risk_segment, count(t.amount) AS amount_count,
  quantile_cont(t.amount, 0.99) AS amount_p99
FROM card_transactions t JOIN segs s ON s.customer_id = t.customer_id
WHERE t.amount IS NOT NULL
GROUP BY s.risk_segment
"""


def run_customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profiled customer with activity across all five tables."""
    return customers.customer_activity_summary(
        _read(spark, data_dir, PROFILES),
        _read(spark, data_dir, BUREAU),
        _read(spark, data_dir, APPLICATIONS),
        _read(spark, data_dir, PREDICTIONS),
        _read(spark, data_dir, TRANSACTIONS),
    )


CUSTOMER_ACTIVITY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, count(*) AS n FROM bureau_records GROUP BY 1),
a AS (SELECT customer_id, count(*) AS n, sum(default_flag) AS d FROM credit_applications GROUP BY 1),
p AS (SELECT customer_id, count(*) AS n FROM model_predictions GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, sum(amount) AS amt, sum(fraud_flag) AS f
      FROM card_transactions GROUP BY 1)
SELECT ids.customer_id, coalesce(b.n, 0) AS bureau_rows, coalesce(a.n, 0) AS applications,
  CAST(coalesce(a.d, 0) AS BIGINT) AS defaults, coalesce(p.n, 0) AS predictions,
  coalesce(t.n, 0) AS transactions, coalesce(t.amt, 0.0) AS amount_total,
  CAST(coalesce(t.f, 0) AS BIGINT) AS frauds
FROM ids LEFT JOIN b USING (customer_id) LEFT JOIN a USING (customer_id)
  LEFT JOIN p USING (customer_id) LEFT JOIN t USING (customer_id)
"""


def run_geographic_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day: transactions and distinct locations."""
    return customers.geographic_dispersion(_read(spark, data_dir, TRANSACTIONS))


GEOGRAPHIC_DISPERSION_SQL = """
SELECT customer_id, CAST(transaction_date AS DATE) AS day, count(*) AS txn_count,
  count(DISTINCT location) AS location_count
FROM card_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def run_new_merchant_category_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """First use of each merchant category by each customer."""
    return customers.first_category_use(_read(spark, data_dir, TRANSACTIONS))


NEW_MERCHANT_CATEGORY_USE_SQL = """
WITH f AS (SELECT customer_id, merchant_category, min(transaction_date) AS first_seen,
                  count(*) AS txn_count
           FROM card_transactions
           WHERE customer_id IS NOT NULL AND merchant_category IS NOT NULL GROUP BY 1, 2)
SELECT f.customer_id, f.merchant_category, f.first_seen,
  (SELECT min(t.transaction_id) FROM card_transactions t
   WHERE t.customer_id = f.customer_id AND t.merchant_category = f.merchant_category
     AND t.transaction_date = f.first_seen) AS first_transaction_id,
  f.txn_count
FROM f
"""


def run_customer_time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: shares of transactions by part of the day."""
    return customers.time_of_day_profile(_read(spark, data_dir, TRANSACTIONS))


CUSTOMER_TIME_OF_DAY_PROFILE_SQL = """
SELECT customer_id, count(*) AS txn_count,
  avg(CASE WHEN hour(transaction_date) BETWEEN 0 AND 5 THEN 1.0 ELSE 0.0 END) AS night_share,
  avg(CASE WHEN hour(transaction_date) BETWEEN 6 AND 11 THEN 1.0 ELSE 0.0 END) AS morning_share,
  avg(CASE WHEN hour(transaction_date) BETWEEN 12 AND 17 THEN 1.0 ELSE 0.0 END) AS afternoon_share,
  avg(CASE WHEN hour(transaction_date) BETWEEN 18 AND 23 THEN 1.0 ELSE 0.0 END) AS evening_share
FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY 1
"""


def run_top_customers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most transactions, with total spend."""
    return customers.top_customers_by_volume(_read(spark, data_dir, TRANSACTIONS), 10)


TOP_CUSTOMERS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS rank,
  customer_id, count(*) AS txn_count, coalesce(sum(amount), 0.0) AS amount_sum
FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY rank LIMIT 10
"""


def run_merchant_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and fraud rate per merchant category, with the change."""
    return customers.merchant_category_trends(_read(spark, data_dir, TRANSACTIONS))


MERCHANT_CATEGORY_TRENDS_SQL = """
WITH m AS (SELECT merchant_category, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             count(*) AS txn_count, avg(fraud_flag) AS fraud_rate
           FROM card_transactions WHERE merchant_category IS NOT NULL GROUP BY 1, 2)
SELECT a.merchant_category, a.month, a.txn_count, a.fraud_rate,
  a.fraud_rate - b.fraud_rate AS rate_change
FROM m a LEFT JOIN m b ON b.merchant_category = a.merchant_category
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def run_fraud_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud count and rate over all transactions, with the change."""
    return customers.fraud_rate_drift(_read(spark, data_dir, TRANSACTIONS))


FRAUD_RATE_DRIFT_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             count(*) AS txn_count, CAST(coalesce(sum(fraud_flag), 0) AS BIGINT) AS fraud_count,
             avg(fraud_flag) AS fraud_rate
           FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.txn_count, a.fraud_count, a.fraud_rate, a.fraud_rate - b.fraud_rate AS rate_change
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def run_bureau_profile_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose bureau credit score differs from their profile's."""
    return customers.bureau_profile_mismatch(
        _read(spark, data_dir, PROFILES), _read(spark, data_dir, BUREAU)
    )


BUREAU_PROFILE_MISMATCH_SQL = """
SELECT DISTINCT p.customer_id, p.credit_score AS profile_score, b.credit_score AS bureau_score,
  b.credit_score - p.credit_score AS difference
FROM customer_profiles p JOIN bureau_records b ON b.customer_id = p.customer_id
WHERE p.credit_score IS NOT NULL AND b.credit_score IS NOT NULL AND p.credit_score <> b.credit_score
"""


def run_stepped_up_auth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that need stepped-up authentication, with the rules hit."""
    return alerts.stepped_up_auth_flags(_read(spark, data_dir, TRANSACTIONS))


FLAG_ROWS_SQL = """
WITH t AS (SELECT *, date_trunc('hour', transaction_date) AS h FROM card_transactions),
loc AS (SELECT location FROM t WHERE location IS NOT NULL GROUP BY location
        HAVING count(transaction_id) >= 100 AND avg(fraud_flag) >= 0.1),
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM t),
v AS (SELECT customer_id, h FROM t WHERE customer_id IS NOT NULL GROUP BY 1, 2
      HAVING count(transaction_id) > 10),
f AS (SELECT customer_id, merchant_category, min(transaction_date) AS first_seen FROM t
      WHERE customer_id IS NOT NULL AND merchant_category IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, min(transaction_date) AS first_txn FROM t
      WHERE customer_id IS NOT NULL GROUP BY 1),
flags AS (
  SELECT t.transaction_id, t.customer_id, t.transaction_date, t.fraud_flag,
    loc.location IS NOT NULL AS high_risk_location,
    coalesce(s.sd <> 0 AND abs(t.amount - s.m) / s.sd > 3, false) AS unusual_amount,
    v.customer_id IS NOT NULL AS velocity_breach,
    coalesce(t.transaction_date = f.first_seen AND c.first_txn < t.transaction_date, false)
      AS new_category
  FROM t CROSS JOIN s
  LEFT JOIN loc ON loc.location = t.location
  LEFT JOIN v ON v.customer_id = t.customer_id AND v.h = t.h
  LEFT JOIN f ON f.customer_id = t.customer_id AND f.merchant_category = t.merchant_category
  LEFT JOIN c ON c.customer_id = t.customer_id)
"""

STEPPED_UP_AUTH_FLAGS_SQL = FLAG_ROWS_SQL + """
SELECT transaction_id, customer_id, transaction_date, high_risk_location, unusual_amount,
  velocity_breach, new_category
FROM flags WHERE high_risk_location OR unusual_amount OR velocity_breach OR new_category
"""


def run_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: the version that arrived last."""
    return arrival.latest_version(_read(spark, data_dir, TRANSACTIONS), "transaction_id")


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that arrived more than an hour behind the newest seen."""
    return arrival.late_arrivals(_read(spark, data_dir, TRANSACTIONS))


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount median, p90 and p99 per merchant category."""
    return approx.amount_quantiles(_read(spark, data_dir, TRANSACTIONS))


def run_approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per merchant category and day."""
    return approx.distinct_customers(_read(spark, data_dir, TRANSACTIONS))


def run_customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clusters of customers from their transaction history."""
    return scoring.customer_segmentation(_read(spark, data_dir, TRANSACTIONS), _read(spark, data_dir, PROFILES))


def run_composite_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A combined amount, velocity, location and merchant risk score per transaction."""
    return scoring.composite_risk_score(_read(spark, data_dir, TRANSACTIONS))


def run_fraud_alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stepped-up authentication rule, the share of its flags that are fraud."""
    return alerts.alert_precision(_read(spark, data_dir, TRANSACTIONS))


FRAUD_ALERT_PRECISION_SQL = FLAG_ROWS_SQL + """,
r AS (SELECT 'high_risk_location' AS rule, high_risk_location AS hit, fraud_flag FROM flags
      UNION ALL SELECT 'unusual_amount', unusual_amount, fraud_flag FROM flags
      UNION ALL SELECT 'velocity_breach', velocity_breach, fraud_flag FROM flags
      UNION ALL SELECT 'new_category', new_category, fraud_flag FROM flags)
SELECT rule, count(*) FILTER (hit) AS flagged, CAST(coalesce(sum(fraud_flag) FILTER (hit), 0) AS BIGINT) AS frauds,
  avg(fraud_flag) FILTER (hit) AS precision
FROM r GROUP BY rule
"""
