"""Data-quality, cleaning and integrity jobs over the raw tables of a folder.

Each ``run_*`` function takes a Spark session and the data folder and
returns a lazy DataFrame; ``*_SQL`` states the same result in plain SQL
where SQL can state it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, integrity, profiling
from ledgerlens.operators.conform import conform
from ledgerlens.sources.tables import (
    APPLICATIONS,
    BUREAU,
    DATASETS,
    PREDICTIONS,
    PROFILES,
    TRANSACTIONS,
    read_datasets,
    read_raw,
)
from ledgerlens.sources.warehouse_schema import TRANSACTIONS_TABLE


def run_raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each of the five raw datasets, as the extract step logs them."""
    raw = read_datasets(spark, data_dir)
    return profiling.row_counts(
        {short: raw[table] for short, table in DATASETS.items()}, name_column="dataset"
    )


RAW_ROW_COUNTS_SQL = """
SELECT 'profiles' AS dataset, count(*) AS row_count FROM customer_profiles
UNION ALL SELECT 'bureau', count(*) FROM bureau_records
UNION ALL SELECT 'applications', count(*) FROM credit_applications
UNION ALL SELECT 'predictions', count(*) FROM model_predictions
UNION ALL SELECT 'transactions', count(*) FROM card_transactions
"""

RANGE_COLUMNS = {
    "profiles": (PROFILES, ("behavioral_score", "credit_score", "customer_age")),
    "bureau": (BUREAU, ("credit_utilization", "payment_history")),
}


def run_data_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the profile and bureau columns that bound the load."""
    return profiling.column_ranges(
        {
            name: (read_raw(spark, data_dir, table), cols)
            for name, (table, cols) in RANGE_COLUMNS.items()
        }
    )


DATA_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM {table}"
    for name, (table, cols) in RANGE_COLUMNS.items()
    for c in cols
)


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the card transactions with exact distinct counts."""
    return profiling.quality_report(read_raw(spark, data_dir, TRANSACTIONS))


TRANSACTION_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_category",
    "transaction_type",
    "location",
    "device_info",
    "investigation_status",
)


def _quality_report_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN count(*) > 0 AND count(DISTINCT {c}) / count(*) > 0.95 "
        f"THEN 'High cardinality in {c}' END"
        for c in TRANSACTION_TEXT_COLUMNS
    )
    return (
        f"WITH f AS (SELECT count(*) AS row_count, "
        f"list_filter([{flags}], lambda x: x IS NOT NULL) AS issues FROM card_transactions) "
        f"SELECT row_count, 10 AS column_count, CAST(100 - 5 * len(issues) AS INTEGER) AS score, "
        f"issues FROM f"
    )


QUALITY_REPORT_SQL = _quality_report_sql()


def run_approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of the card transactions with HyperLogLog distinct counts.

    At a relative standard deviation of 0.4% (131,072 registers, about 64 KB
    per column per task, whatever the table size) an error of 2% is five
    standard deviations, so only columns whose true ratio lies within two
    points of the 0.95 cut-off can flip.
    """
    return profiling.quality_report(read_raw(spark, data_dir, TRANSACTIONS), approx_rsd=0.004)


def run_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values the declared warehouse types would reject."""
    return integrity.type_violations(read_datasets(spark, data_dir))


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys in each of the five raw tables."""
    return integrity.primary_key_violations(read_datasets(spark, data_dir))


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (
        (PROFILES, "customer_id"),
        (BUREAU, "customer_id"),
        (APPLICATIONS, "application_id"),
        (PREDICTIONS, "prediction_id"),
        (TRANSACTIONS, "transaction_id"),
    )
)


def run_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids of child tables that no customer profile has."""
    raw = read_datasets(spark, data_dir)
    return integrity.foreign_key_violations(raw, raw[PROFILES])


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, customer_id, count(*) AS row_count FROM {t} c "
    f"WHERE customer_id IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM customer_profiles p WHERE p.customer_id = c.customer_id) GROUP BY customer_id"
    for t in (BUREAU, APPLICATIONS, PREDICTIONS, TRANSACTIONS)
)


def run_normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature payloads of every prediction as JSON, with a validity flag."""
    return cleaning.normalize_features(read_raw(spark, data_dir, PREDICTIONS))


def run_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application dates parsed from text; blank text is missing."""
    apps = read_raw(spark, data_dir, APPLICATIONS).select("application_id", "application_date")
    return cleaning.parse_dates(apps, ["application_date"])


PARSE_DATES_SQL = """
SELECT application_id, CAST(nullif(trim(application_date), '') AS DATE) AS application_date
FROM credit_applications
"""


def run_clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan numbers with NULLs filled by the median and capped at the p99."""
    apps = read_raw(spark, data_dir, APPLICATIONS).select("application_id", *cleaning.LOAN_NUMBERS)
    return cleaning.clean_numeric(apps, cleaning.LOAN_NUMBERS)


def _clean_numeric_sql() -> str:
    cols = cleaning.LOAN_NUMBERS
    med = ", ".join(f"median({c}) AS m_{c}" for c in cols)
    cap = ", ".join(
        f"quantile_cont(coalesce({c}, m_{c}), 0.99) AS c_{c}" for c in cols
    )
    out = ", ".join(
        f"CASE WHEN coalesce({c}, m_{c}) > c_{c} THEN c_{c} "
        f"ELSE CAST(coalesce({c}, m_{c}) AS DOUBLE) END AS {c}"
        for c in cols
    )
    return (
        f"WITH m AS (SELECT {med} FROM credit_applications), "
        f"c AS (SELECT {cap} FROM credit_applications, m) "
        f"SELECT application_id, {out} FROM credit_applications, m, c"
    )


CLEAN_NUMERIC_SQL = _clean_numeric_sql()


def run_approx_clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill and p99 cap of loan numbers with approximate quantiles.

    ``percentile_approx`` at accuracy 10,000 keeps the rank error within
    0.01% of the rows with a fixed-size sketch per column.
    """
    apps = read_raw(spark, data_dir, APPLICATIONS).select("application_id", *cleaning.LOAN_NUMBERS)
    return cleaning.clean_numeric(apps, cleaning.LOAN_NUMBERS, approx_accuracy=10_000)


def run_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions coerced to the declared fact types, stamped now."""
    load_ts = datetime.now().replace(microsecond=0)
    return conform(read_raw(spark, data_dir, TRANSACTIONS), TRANSACTIONS_TABLE, load_ts)

