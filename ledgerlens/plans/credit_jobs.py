"""Credit-risk reports over the raw loan applications of a data folder.

Each ``run_*`` function takes a Spark session and the folder holding the
raw tables and returns a lazy DataFrame; ``*_SQL`` states the same report
in plain SQL over tables registered under their raw names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators import credit, fraud
from ledgerlens.operators.correlation import pair_correlations
from ledgerlens.operators.joins import lookup_join
from ledgerlens.plans import reports
from ledgerlens.sources.tables import APPLICATIONS, BUREAU, PROFILES, read_raw

ANOMALY_FEATURES = ("loan_amount", "annual_income", "debt_to_income_ratio")


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, APPLICATIONS)


def run_detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with any loan feature more than three std from its mean."""
    return fraud.detect_anomalies(_applications(spark, data_dir), ANOMALY_FEATURES, 3.0)


DETECT_ANOMALIES_SQL = """
WITH s AS (SELECT avg(loan_amount) AS m1, stddev_samp(loan_amount) AS s1,
  avg(annual_income) AS m2, stddev_samp(annual_income) AS s2,
  avg(debt_to_income_ratio) AS m3, stddev_samp(debt_to_income_ratio) AS s3
  FROM credit_applications)
SELECT a.* FROM credit_applications a, s
WHERE coalesce(s.s1 <> 0 AND abs(a.loan_amount - s.m1) / s.s1 > 3, false)
   OR coalesce(s.s2 <> 0 AND abs(a.annual_income - s.m2) / s.s2 > 3, false)
   OR coalesce(s.s3 <> 0 AND abs(a.debt_to_income_ratio - s.m3) / s.s3 > 3, false)
"""


def run_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio default rate, mean score and high-risk share."""
    return credit.risk_metrics(_applications(spark, data_dir))


RISK_METRICS_SQL = """
SELECT avg(default_flag) AS default_rate, avg(credit_score) AS avg_credit_score,
  avg(CASE WHEN credit_score < 600 THEN 1.0 ELSE 0.0 END) AS high_risk_proportion
FROM credit_applications
"""


def run_segment_analysis_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan purpose: rounded default rate, mean score and mean amount."""
    return credit.segment_analysis(_applications(spark, data_dir), "loan_purpose")


def _segment_sql(column: str) -> str:
    return f"""
SELECT {column}, round_even(avg(default_flag) * 100, 0) / 100 AS default_rate,
  round_even(avg(credit_score) * 100, 0) / 100 AS avg_credit_score,
  round_even(avg(loan_amount) * 100, 0) / 100 AS avg_loan_amount
FROM credit_applications WHERE {column} IS NOT NULL GROUP BY {column}
"""


SEGMENT_ANALYSIS_PURPOSE_SQL = _segment_sql("loan_purpose")


def run_segment_analysis_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employment status: rounded default rate, mean score and amount."""
    return credit.segment_analysis(_applications(spark, data_dir), "employment_status")


SEGMENT_ANALYSIS_EMPLOYMENT_SQL = _segment_sql("employment_status")


def run_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the main credit risk features."""
    return credit.correlation_matrix(_applications(spark, data_dir), credit.RISK_FEATURES)


def _correlation_sql() -> str:
    feats = credit.RISK_FEATURES

    def cell(a: str, b: str) -> str:
        if a == b:
            r = f"CASE WHEN regr_sxx({a}, {b}) > 0 THEN 1.0 END"
        else:
            r = (
                f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN "
                f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
            )
        return f"CAST({r} AS DOUBLE) AS {b}"

    parts = [
        f"SELECT '{a}' AS feature, " + ", ".join(cell(a, b) for b in feats)
        + " FROM credit_applications"
        for a in feats
    ]
    return "\nUNION ALL\n".join(parts)


RISK_CORRELATION_SQL = _correlation_sql()


def run_default_rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per 50-point credit score band."""
    return credit.default_rate_by_score_band(_applications(spark, data_dir), 50)


DEFAULT_RATE_BY_SCORE_BAND_SQL = """
SELECT CAST(floor(credit_score / 50) * 50 AS INTEGER) AS band_start, count(*) AS applications,
  CAST(sum(default_flag) AS BIGINT) AS defaults, sum(default_flag) / count(*) AS default_rate
FROM credit_applications WHERE default_flag IS NOT NULL AND credit_score IS NOT NULL
GROUP BY 1
"""



def run_bureau_utilization_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of applications per bureau credit-utilization band of 0.1."""
    return credit.default_rate_by_utilization_band(
        _applications(spark, data_dir), read_raw(spark, data_dir, BUREAU), 10
    )


BUREAU_UTILIZATION_DEFAULT_RATES_SQL = """
WITH u AS (
  SELECT customer_id,
    CASE WHEN isnan(credit_utilization) THEN NULL
         WHEN credit_utilization >= 0 AND credit_utilization <= 1.5 THEN credit_utilization
         WHEN credit_utilization > 1.5 AND credit_utilization <= 150
           THEN credit_utilization / 100 END AS f
  FROM bureau_records WHERE customer_id IS NOT NULL),
b AS (
  SELECT customer_id,
    CASE WHEN min(floor(f * 10)) = max(floor(f * 10)) THEN min(floor(f * 10)) END AS band
  FROM u GROUP BY customer_id),
a AS (
  SELECT a.default_flag, b.band FROM credit_applications a
  LEFT JOIN b ON a.customer_id = b.customer_id WHERE a.default_flag IS NOT NULL)
SELECT band / 10 AS band_start, (band + 1) / 10 AS band_end, count(*) AS applications,
  CAST(sum(default_flag) AS BIGINT) AS defaults, sum(default_flag) / count(*) AS default_rate
FROM a GROUP BY band
"""

def run_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan purpose: applications, approvals and approval share."""
    return credit.approval_rates(_applications(spark, data_dir))


APPROVAL_RATES_SQL = """
SELECT loan_purpose, count(*) AS applications,
  CAST(sum(CASE WHEN application_status = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS approved,
  sum(CASE WHEN application_status = 'Approved' THEN 1 ELSE 0 END) / count(*) AS approval_rate
FROM credit_applications WHERE loan_purpose IS NOT NULL GROUP BY loan_purpose
"""


def run_application_vintage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application month: volume, approval rate and default rate."""
    return credit.application_vintage_defaults(_applications(spark, data_dir))


APPLICATION_VINTAGE_DEFAULTS_SQL = """
WITH a AS (SELECT *, CAST(nullif(trim(application_date), '') AS DATE) AS d
           FROM credit_applications)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS applications,
  CAST(sum(CASE WHEN application_status = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS approved,
  sum(CASE WHEN application_status = 'Approved' THEN 1 ELSE 0 END) / count(*) AS approval_rate,
  CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS defaults, avg(default_flag) AS default_rate
FROM a WHERE d IS NOT NULL GROUP BY 1
"""


def run_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit analysis end to end, as one long table of sections."""
    return reports.credit_report(_applications(spark, data_dir))


APPLICATION_MEASURES = ("loan_amount", "annual_income", "debt_to_income_ratio", "credit_score", "default_flag")
PROFILE_MEASURES = ("customer_age", "account_tenure", "product_holdings", "relationship_value", "behavioral_score")
BUREAU_MEASURES = (
    "credit_history_length",
    "number_of_accounts",
    "total_credit_limit",
    "credit_utilization",
    "payment_history",
    "public_records",
)


def run_credit_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly everything numeric that is known of an applicant moves together.

    Every loan application is matched to its customer's profile and bureau
    record; a customer with several records counts with their mean. One row per
    pair of features, over the applications that have both: features that say
    the same can be left out of a model, and those that move with
    ``default_flag`` deserve a place in it.
    """
    rows = read_raw(spark, data_dir, APPLICATIONS).select("customer_id", *APPLICATION_MEASURES)
    for table, measures in ((PROFILES, PROFILE_MEASURES), (BUREAU, BUREAU_MEASURES)):
        known = read_raw(spark, data_dir, table).where("customer_id IS NOT NULL").groupBy("customer_id")
        rows = lookup_join(rows, known.agg(*[F.avg(clean_double(m)).alias(m) for m in measures]), "customer_id")
    return pair_correlations(rows, [*APPLICATION_MEASURES, *PROFILE_MEASURES, *BUREAU_MEASURES])


def _credit_feature_correlations_sql() -> str:
    features = [*APPLICATION_MEASURES, *PROFILE_MEASURES, *BUREAU_MEASURES]
    pairs = ", ".join(
        f"{{'feature': '{a}', 'other': '{b}', 'n_rows': regr_count({a}, {b}), 'correlation': corr({a}, {b})}}"
        for i, a in enumerate(features)
        for b in features[i + 1 :]
    )
    means = [", ".join(f"avg({m}) AS {m}" for m in some) for some in (PROFILE_MEASURES, BUREAU_MEASURES)]
    return f"""
WITH p AS (SELECT customer_id, {means[0]} FROM customer_profiles GROUP BY 1),
b AS (SELECT customer_id, {means[1]} FROM bureau_records GROUP BY 1),
x AS (SELECT {", ".join(features)} FROM credit_applications LEFT JOIN p USING (customer_id) LEFT JOIN b USING (customer_id)),
r AS (SELECT unnest([{pairs}]) AS pair FROM x)
SELECT pair.feature, pair.other, pair.n_rows, pair.correlation FROM r
"""


CREDIT_FEATURE_CORRELATIONS_SQL = _credit_feature_correlations_sql()
