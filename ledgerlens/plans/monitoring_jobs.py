"""Monthly monitoring jobs over the raw tables of a folder.

``*_SQL`` states a job's result in plain SQL over the same tables, where
``latest_transactions`` holds one row per transaction id, as last delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import monitoring
from ledgerlens.operators.arrival import latest_version
from ledgerlens.operators.cleaning import parse_dates
from ledgerlens.plans.history_jobs import NEW_FRAUD_TYPES_SQL
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import PREDICTIONS, TRANSACTIONS, read_raw


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dates(read_raw(spark, data_dir, PREDICTIONS), ["prediction_date"])


def run_monthly_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: changed patterns, new fraud types, score quality and false alarms."""
    folder = job_folder(spark, "monitoring")
    columns = ["transaction_date", "fraud_flag", "investigation_status", "merchant_category", "transaction_type", "location"]
    latest_version(read_raw(spark, data_dir, TRANSACTIONS), "transaction_id").select(columns).write.parquet(folder)
    return monitoring.monthly_report(spark.read.parquet(folder), _predictions(spark, data_dir))


MONTHLY_MONITORING_REPORT_SQL = rf"""
WITH t AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    lower(regexp_replace(merchant_category, '^\s+|\s+$', '', 'g')) AS category FROM latest_transactions),
activity AS (SELECT month, count(*) AS transactions, avg(fraud_flag) AS fraud_rate,
    count(*) FILTER (WHERE investigation_status = 'closed_false_positive') / nullif(count(*) FILTER (
      WHERE investigation_status IN ('closed_false_positive', 'closed_confirmed')), 0) AS false_positive_rate
  FROM t GROUP BY month),
share AS (SELECT month, category, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
  FROM t WHERE category IS NOT NULL GROUP BY month, category),
pairs AS (SELECT DISTINCT a.month, a.month - INTERVAL 1 MONTH AS previous
  FROM share a JOIN share b ON b.month = a.month - INTERVAL 1 MONTH),
shift AS (SELECT p.month, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS category_shift
  FROM pairs p CROSS JOIN (SELECT DISTINCT category FROM share) c
  LEFT JOIN share a ON a.month = p.month AND a.category = c.category
  LEFT JOIN share b ON b.month = p.previous AND b.category = c.category GROUP BY p.month),
appeared AS (SELECT CAST(date_trunc('month', first_fraud) AS DATE) AS month, count(*) AS new_fraud_types
  FROM ({NEW_FRAUD_TYPES_SQL}) GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', CAST(nullif(trim(prediction_date), '') AS DATE)) AS DATE) AS month,
    prediction_type AS kind,
    CASE prediction_type WHEN 'fraud' THEN fraud_probability WHEN 'credit_default' THEN risk_score END AS score,
    CASE WHEN actual_outcome IN ('fraud', 'defaulted') THEN 1
         WHEN actual_outcome IN ('legitimate', 'repaid') THEN 0 END AS label
  FROM model_predictions),
auc AS (SELECT a.month, a.kind,
    avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM p a JOIN p b ON a.month = b.month AND a.kind = b.kind AND a.label = 1 AND b.label = 0
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY a.month, a.kind)
SELECT month, coalesce(transactions, 0) AS transactions, fraud_rate, category_shift,
  coalesce(new_fraud_types, 0) AS new_fraud_types,
  (SELECT auc FROM auc WHERE kind = 'credit_default' AND auc.month = m.month) AS credit_auc,
  (SELECT auc FROM auc WHERE kind = 'fraud' AND auc.month = m.month) AS fraud_auc, false_positive_rate
FROM (SELECT month FROM t UNION SELECT month FROM p WHERE month IS NOT NULL) m
LEFT JOIN activity USING (month) LEFT JOIN shift USING (month) LEFT JOIN appeared USING (month)
"""


def run_model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, numeric input feature and month: drift from the first month.

    The payloads are parsed once and written before they are counted.
    """
    folder = job_folder(spark, "input-drift")
    monitoring.dated_payloads(_predictions(spark, data_dir)).write.parquet(folder)
    return monitoring.input_drift(spark.read.parquet(folder))
