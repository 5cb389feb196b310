"""Sources and sinks: CSV with awkward text, JDBC into an in-process database."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from ledgerlens.sources import csv
from ledgerlens.sources.csv import read_csv, write_csv
from ledgerlens.sources.jdbc import export_warehouse, read_jdbc, write_jdbc
from tests.compare import assert_same_rows

SCHEMA = "id string, note string, at timestamp_ntz, amount double, flag int"


def _awkward_rows():
    # Made-up rows for the test: quotes, commas, line breaks, blanks, tokens.
    return [
        ("1", 'say "hi", then leave', datetime(2025, 1, 1, 0, 0, 0, 123456), 0.1 + 0.2, 1),
        ("2", "two\nlines", datetime(2025, 1, 2, 3, 4, 5, 6), 1e-7, 0),
        ("3", "  padded  ", None, None, None),
        ("4", "", datetime(2025, 6, 30, 23, 59, 59, 999999), -45.2, 1),
        ("5", None, datetime(2025, 3, 1), 12345678.25, 0),
    ]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(_awkward_rows(), SCHEMA)
    path = f"{tempfile.mkdtemp(prefix='csv-')}/out"
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, df.schema, multi_line=True)
    assert_same_rows([tuple(r) for r in back.collect()], _awkward_rows(), rel=0.0)


def test_csv_missing_tokens_become_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-tokens-")
    with open(f"{folder}/part.csv", "w") as f:
        f.write("id,note,at,amount,flag\nA,NA,null,NaN,N/A\nB,x,2025-01-01 00:00:00.000000,1.5,2\n")
    rows = sorted(tuple(r) for r in read_csv(spark, folder, spark.createDataFrame([], SCHEMA).schema).collect())
    assert rows == [("A", None, None, None, None), ("B", "x", datetime(2025, 1, 1), 1.5, 2)]


def test_jdbc_round_trip_in_process_database(spark):
    url = f"jdbc:derby:memory:ledgerlens{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame(
        [(f"T{i}", float(i) / 4, i % 2) for i in range(1000)], "id string, amount double, flag int"
    )
    write_jdbc(df, url, "FACTS", props, batch_size=1000, max_connections=4)
    back = read_jdbc(spark, url, "FACTS", props)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_export_fills_parents_before_the_tables_that_refer_to_them(spark):
    url = f"jdbc:derby:memory:ledgerlens{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    statement.execute("CREATE TABLE dim_customer_profiles (customer_id VARCHAR(20) PRIMARY KEY)")
    statement.execute(
        "CREATE TABLE fact_transactions (transaction_id VARCHAR(20) PRIMARY KEY, "
        "customer_id VARCHAR(20) REFERENCES dim_customer_profiles)"
    )
    connection.close()
    facts = spark.createDataFrame([("T1", "C1"), ("T2", "C2")], "transaction_id string, customer_id string")
    profiles = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    export_warehouse({"fact_transactions": facts, "dim_customer_profiles": profiles}, url, props)
    assert {tuple(r) for r in read_jdbc(spark, url, "fact_transactions", props).collect()} == {("T1", "C1"), ("T2", "C2")}
    assert read_jdbc(spark, url, "dim_customer_profiles", props).count() == 2


def test_csv_feeds_load_with_declared_types(spark, sf0001):
    from ledgerlens.sources.csv import CSV_FEED_FILES, load_csv_datasets
    from ledgerlens.sources.tables import read_raw

    prefix = tempfile.mkdtemp(prefix="feeds-")
    for table, name in CSV_FEED_FILES.items():
        write_csv(read_raw(spark, sf0001, table), f"{prefix}/{name}")
    feeds = load_csv_datasets(spark, prefix, multi_line=True)
    for table, df in feeds.items():
        original = read_raw(spark, sf0001, table)
        assert df.schema == original.schema
        assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in original.collect()], rel=0.0)


def test_csv_files_are_bounded_however_large_a_task_is(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(95).coalesce(1)
    csv.write_csv(rows, f"{tmp_path}/rows")
    assert len(list(tmp_path.glob("rows/*.csv"))) == 10
    assert csv.read_csv(spark, f"{tmp_path}/rows", rows.schema, multi_line=True).count() == 95
