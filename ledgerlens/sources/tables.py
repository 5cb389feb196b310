"""The raw landing tables and how to read them.

Each raw table is one Parquet dataset named after the table under a data
folder, typed as the source CSV feed: money as DOUBLE, flags as INT and most
dates still text. Reading always applies the declared raw schema, so a file
with a drifted schema fails loudly instead of being inferred differently.
"""

from __future__ import annotations

import re
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROFILES = "customer_profiles"
BUREAU = "bureau_records"
APPLICATIONS = "credit_applications"
PREDICTIONS = "model_predictions"
TRANSACTIONS = "card_transactions"
PROFILE_UPDATES = "profile_updates"
CLOSURES = "account_closures"

# Raw table schemas, as the landing files carry them.
RAW_DDL = {
    PROFILES: (
        "customer_id STRING, customer_age INT, annual_income DOUBLE, employment_status STRING, "
        "account_tenure INT, product_holdings INT, relationship_value DOUBLE, risk_segment STRING, "
        "behavioral_score DOUBLE, credit_score INT, city STRING, last_activity_date STRING"
    ),
    BUREAU: (
        "customer_id STRING, credit_score INT, credit_history_length INT, number_of_accounts INT, "
        "total_credit_limit DOUBLE, credit_utilization DOUBLE, payment_history DOUBLE, "
        "public_records INT"
    ),
    APPLICATIONS: (
        "application_id STRING, customer_id STRING, application_date STRING, loan_amount DOUBLE, "
        "loan_purpose STRING, employment_status STRING, annual_income DOUBLE, "
        "debt_to_income_ratio DOUBLE, credit_score INT, application_status STRING, default_flag INT"
    ),
    PREDICTIONS: (
        "prediction_id STRING, model_version STRING, customer_id STRING, prediction_date STRING, "
        "prediction_type STRING, risk_score DOUBLE, fraud_probability DOUBLE, model_features STRING, "
        "prediction_explanation STRING, business_decision STRING, actual_outcome STRING"
    ),
    TRANSACTIONS: (
        "transaction_id STRING, customer_id STRING, transaction_date TIMESTAMP_NTZ, amount DOUBLE, "
        "merchant_category STRING, transaction_type STRING, location STRING, device_info STRING, "
        "fraud_flag INT, investigation_status STRING"
    ),
    PROFILE_UPDATES: (
        "update_id BIGINT, customer_id STRING, updated_at TIMESTAMP_NTZ, employment_status STRING, "
        "annual_income DOUBLE, risk_segment STRING, credit_score INT, city STRING"
    ),
    CLOSURES: "customer_id STRING, closed_at TIMESTAMP_NTZ, reason STRING",
}

#: More rows than any file holds; arrival numbers of different files are so far apart.
ROWS_IN_FILE = 2**40

# The five datasets of the warehouse load, parents first, with the short
# names the extract step reports them under.
DATASETS = {
    "profiles": PROFILES,
    "bureau": BUREAU,
    "applications": APPLICATIONS,
    "predictions": PREDICTIONS,
    "transactions": TRANSACTIONS,
}


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[table])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(data_dir, table))


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five load datasets, keyed by raw table name, parents first.

    A missing or unreadable table fails here, before any work is planned.
    """
    return {table: read_raw(spark, data_dir, table) for table in DATASETS.values()}


def _file_order(path: Column) -> Column:
    padded = F.regexp_replace(path, "([0-9]+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, "[0-9]*([0-9]{20})", "$1")


def arrival_position() -> Column:
    """The place of a row of a file-backed table in the order of arrival.

    A struct ``(file, row)``. Numbers in file names compare as numbers, so
    ``part-10`` comes after ``part-9``: each run of digits is brought to the
    same width.
    """
    return F.struct(_file_order(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row"))


def with_arrival_order(df: DataFrame, name: str = "_arrival") -> DataFrame:
    """Add the arrival position of each row of a file-backed table.

    Rows arrive in file order: files by name, then rows by their position in
    the file. The position is a struct ``(file, row)`` that sorts in arrival
    order; it is read from Parquet metadata, so it needs no shuffle and is
    the same however the files are split into tasks. Where the files' names
    already sort by their numbers, as those Spark writes do, they are taken as
    they are, which spares every row the padding of numbers.
    """
    files = df.inputFiles()
    if sorted(files) != sorted(files, key=lambda path: re.sub("[0-9]+", lambda n: n[0].zfill(20), path)):
        return df.withColumn(name, arrival_position())
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def with_arrival_number(df: DataFrame, name: str = "_arrival") -> DataFrame:
    """Add the arrival position of each row as one whole number.

    It sorts like the position of ``with_arrival_order``, but a number can be
    aggregated in place, where a struct with the file's path has to be sorted.
    """
    placed = df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    return number_rows(placed, _file_order(F.col("_file")), name).select(*df.columns, name)


def number_rows(placed: DataFrame, order: Column, name: str) -> DataFrame:
    """Number rows by their ``_file``, in the given order of files, and their ``_row`` there."""
    # One row per file, so a single task can number them.
    files = placed.groupBy("_file").agg(F.count(F.lit(1)))
    place = F.row_number().over(Window.orderBy(order, "_file")).cast("long")
    starts = files.select("_file", (place * F.lit(ROWS_IN_FILE)).alias("_start"))
    return placed.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row"))
