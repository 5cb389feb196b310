"""Table maintenance jobs: cascading deletes, profile merges, re-layout, CSV.

Every job writes its tables to a fresh folder under the shared checkpoint
root and reads the written files back, so results come from stored data,
an input is never overwritten while it is read, and a rerun after a stop
simply writes a new folder with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import month_start
from ledgerlens.functions.columns import parse_ymd_strict
from ledgerlens.operators import changes
from ledgerlens.operators.cleaning import parse_dates
from ledgerlens.operators.curve import along_curve, lookup_cost
from ledgerlens.operators.profiling import column_contents, row_counts
from ledgerlens.session import job_folder
from ledgerlens.sources.csv import load_csv, read_csv, write_csv
from ledgerlens.sources.tables import (
    APPLICATIONS,
    BUREAU,
    CLOSURES,
    DATASETS,
    PREDICTIONS,
    PROFILE_UPDATES,
    PROFILES,
    TRANSACTIONS,
    raw_schema,
    read_raw,
)
from ledgerlens.sources.warehouse import sorting_tasks

CASCADE_TABLES = (PROFILES, BUREAU, APPLICATIONS, PREDICTIONS, TRANSACTIONS)


def run_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove closed customers from all five tables; per-table counts.

    The surviving tables are written to a new folder and counted there.
    """
    out = job_folder(spark, "cascade-delete")
    inputs = {t: read_raw(spark, data_dir, t) for t in CASCADE_TABLES}
    closed = changes.closed_customers(read_raw(spark, data_dir, CLOSURES))
    survivors = changes.cascade_delete(inputs, closed)
    for name, df in survivors.items():
        df.write.parquet(f"{out}/{name}")
    remaining = row_counts({n: spark.read.parquet(f"{out}/{n}") for n in CASCADE_TABLES})
    before = row_counts(inputs).withColumnRenamed("row_count", "_before")
    return remaining.join(before, "table_name").select(
        "table_name",
        F.col("row_count").alias("remaining_rows"),
        (F.col("_before") - F.col("row_count")).alias("removed_rows"),
    )


CASCADE_DELETE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN "
    f"(SELECT customer_id FROM account_closures WHERE customer_id IS NOT NULL)) AS remaining_rows, "
    f"count(*) FILTER (WHERE customer_id IN "
    f"(SELECT customer_id FROM account_closures WHERE customer_id IS NOT NULL)) AS removed_rows "
    f"FROM {t}"
    for t in CASCADE_TABLES
)


def run_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the profile change feed into the profiles; the merged table."""
    out = job_folder(spark, "profile-upsert")
    merged = changes.upsert_profiles(
        read_raw(spark, data_dir, PROFILES), read_raw(spark, data_dir, PROFILE_UPDATES)
    )
    merged.write.parquet(out)
    return spark.read.parquet(out)


def _profile_upsert_sql() -> str:
    cols = [
        ("customer_id", "VARCHAR"), ("customer_age", "INTEGER"), ("annual_income", "DOUBLE"),
        ("employment_status", "VARCHAR"), ("account_tenure", "INTEGER"),
        ("product_holdings", "INTEGER"), ("relationship_value", "DOUBLE"),
        ("risk_segment", "VARCHAR"), ("behavioral_score", "DOUBLE"), ("credit_score", "INTEGER"),
        ("city", "VARCHAR"), ("last_activity_date", "VARCHAR"),
    ]
    upd = set(changes.PROFILE_UPDATE_COLUMNS)
    kept = ", ".join(
        f"CASE WHEN w.customer_id IS NOT NULL THEN w.{c} ELSE p.{c} END AS {c}" if c in upd else f"p.{c}"
        for c, _ in cols
    )
    new = ", ".join(
        f"w.{c}" if c in upd or c == "customer_id" else f"CAST(NULL AS {t})" for c, t in cols
    )
    return f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY updated_at DESC, update_id DESC) AS rn FROM profile_updates) WHERE rn = 1)
SELECT {kept}, w.updated_at FROM customer_profiles p LEFT JOIN w USING (customer_id)
UNION ALL
SELECT {new}, w.updated_at FROM w
WHERE w.customer_id NOT IN (SELECT customer_id FROM customer_profiles)
"""


PROFILE_UPSERT_SQL = _profile_upsert_sql()


FACT_DATES = {
    APPLICATIONS: ("application_date", "application_id"),
    PREDICTIONS: ("prediction_date", "prediction_id"),
    TRANSACTIONS: ("transaction_date", "transaction_id"),
}


def clustered_write(df: DataFrame, date_col: str, key: str, path: str) -> None:
    """Write a fact table partitioned by month, sorted by customer in each file.

    Date text is parsed strictly; NULL dates get their own partition. Range
    partitioning on ``(month, customer_id, key)`` lets one task write a
    contiguous run of rows and lets a busy customer span several tasks.
    """
    d = F.col(date_col)
    day = parse_ymd_strict(d, date_col) if dict(df.dtypes)[date_col] == "string" else F.to_date(d)
    (
        df.withColumn("month", month_start(day))
        .repartitionByRange(*sorting_tasks(df.sparkSession, df.count()), "month", "customer_id", key)
        .sortWithinPartitions("month", "customer_id")
        .write.partitionBy("month")
        .parquet(path)
    )


def run_cluster_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite facts by month and customer, profiles by city; rows per month."""
    out = job_folder(spark, "clustered")
    for table, (date_col, key) in FACT_DATES.items():
        clustered_write(read_raw(spark, data_dir, table), date_col, key, f"{out}/{table}")
    profiles = read_raw(spark, data_dir, PROFILES)
    tasks = sorting_tasks(spark, profiles.count())
    profiles.repartitionByRange(*tasks, "city", "customer_id").sortWithinPartitions("city").write.parquet(
        f"{out}/{PROFILES}"
    )
    parts = [
        spark.read.parquet(f"{out}/{t}")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "month", "row_count")
        for t in FACT_DATES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CLUSTER_FACT_TABLES_SQL = """
SELECT 'credit_applications' AS table_name,
  CAST(date_trunc('month', CAST(nullif(trim(application_date), '') AS DATE)) AS DATE) AS month,
  count(*) AS row_count FROM credit_applications GROUP BY 2
UNION ALL
SELECT 'model_predictions',
  CAST(date_trunc('month', CAST(nullif(trim(prediction_date), '') AS DATE)) AS DATE),
  count(*) FROM model_predictions GROUP BY 2
UNION ALL
SELECT 'card_transactions', CAST(date_trunc('month', transaction_date) AS DATE), count(*)
FROM card_transactions GROUP BY 2
"""


#: Rows of a file in the lookup layout, and the least number of files.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 16


def run_transaction_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store card transactions so that lookups by customer and by time both read few files.

    The monthly layout of the fact tables serves reports. Investigators instead
    ask for one customer over all time, or for all cards within an hour. Returns
    for either column how many of the files such a lookup opens on average.
    """
    out = job_folder(spark, "lookup-layout")
    txns = read_raw(spark, data_dir, TRANSACTIONS)
    columns = ["customer_id", "transaction_date"]
    files = max(LEAST_FILES, -(-txns.count() // ROWS_PER_FILE))
    along_curve(txns, columns, files).write.parquet(out)
    stored = spark.read.parquet(out)
    by_customer, by_time = (lookup_cost(stored, c) for c in columns)
    return by_customer.unionByName(by_time)


def run_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write card transactions as header CSV and read them back typed.

    The files are many parts written by many tasks, so reading them with
    ``multiLine`` (needed for quoted line breaks) still runs in parallel.
    """
    out = job_folder(spark, "csv-round-trip")
    write_csv(read_raw(spark, data_dir, TRANSACTIONS), out)
    return read_csv(spark, out, raw_schema(TRANSACTIONS), multi_line=True)


CSV_ROUND_TRIP_SQL = "SELECT * FROM card_transactions"


DATE_COLUMNS = ("last_activity_date", "application_date", "prediction_date", "transaction_date")


def run_untyped_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five feeds as CSV, load them without a schema and report each column."""
    out = job_folder(spark, "untyped-csv")
    reports = []
    for short, table in DATASETS.items():
        write_csv(read_raw(spark, data_dir, table), f"{out}/{table}")
        loaded = parse_dates(load_csv(spark, f"{out}/{table}", multi_line=True), DATE_COLUMNS, times=True)
        reports.append(column_contents(loaded).select(F.lit(short).alias("dataset"), "*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
