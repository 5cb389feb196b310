"""Maintenance jobs: SQL statements, round trips and rerun laws."""

from __future__ import annotations

import pytest

from ledgerlens.operators import changes
from ledgerlens.plans import maintenance_jobs as mj
from ledgerlens.sources.tables import PROFILE_UPDATES, PROFILES, read_raw
from tests.compare import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (mj.run_cascade_delete, mj.CASCADE_DELETE_SQL),
    (mj.run_profile_upsert, mj.PROFILE_UPSERT_SQL),
    (mj.run_cluster_fact_tables, mj.CLUSTER_FACT_TABLES_SQL),
    (mj.run_csv_round_trip, mj.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    profiles = read_raw(spark, odd_dir, PROFILES)
    updates = read_raw(spark, odd_dir, PROFILE_UPDATES)
    once = changes.upsert_profiles(profiles, updates)
    twice = changes.upsert_profiles(once, updates)
    shuffled = changes.upsert_profiles(profiles, updates.orderBy("customer_id", "update_id"))
    rows = [tuple(r) for r in once.collect()]
    assert_same_rows([tuple(r) for r in twice.collect()], rows)
    assert_same_rows([tuple(r) for r in shuffled.collect()], rows)


def test_cascade_keeps_null_customers(spark):
    closures = spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")
    facts = spark.createDataFrame([("C1", 1), ("C2", 2), (None, 3), ("C2", 2)], "customer_id string, v int")
    out = changes.cascade_delete({"t": facts}, changes.closed_customers(closures))["t"]
    assert sorted((r.customer_id or "", r.v) for r in out.collect()) == [("", 3), ("C2", 2), ("C2", 2)]


def test_clustered_tables_keep_every_row(spark, sf0001):
    names, expected = duckdb_rows(sf0001, "SELECT count(*) FROM card_transactions")
    total = sum(r.row_count for r in mj.run_cluster_fact_tables(spark, sf0001).collect() if r.table_name == "card_transactions")
    assert total == expected[0][0]
