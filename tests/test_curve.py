"""The lookup layout keeps every row and lets lookups by any column skip files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.curve import along_curve, lookup_cost
from ledgerlens.plans.maintenance_jobs import run_transaction_lookup_layout


def files_opened(stored, column: str) -> float:
    """The mean number of files whose range holds a value, counted value by value."""
    name = F.col("_metadata.file_path").alias("file")
    ends = stored.groupBy(name).agg(F.min(column).alias("a"), F.max(column).alias("b")).where("a IS NOT NULL").collect()
    values = [r[0] for r in stored.select(column).distinct().collect() if r[0] is not None]
    return sum(e.a <= v <= e.b for v in values for e in ends) / len(values)


def test_rows_stay_and_both_lookups_skip_files(spark, tmp_path):
    busy = "CASE WHEN id % 3 = 0 THEN 'C5' WHEN id % 50 = 1 THEN NULL ELSE concat('C', pmod(hash(id), 900)) END AS customer"
    rows = spark.range(20_000).selectExpr(busy, "pmod(xxhash64(id), 5000) AS day", "id % 7 AS _v").repartition(4)
    along_curve(rows, ["customer", "day"], 64).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rows.collect()))
    for column in ("customer", "day"):
        cost = lookup_cost(stored, column).first()
        assert cost.files_per_lookup == pytest.approx(files_opened(stored, column))
        assert 40 <= cost.n_files <= 64 and cost.files_per_lookup < cost.n_files / 3
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < 4 * sum(sizes) / len(sizes)


def test_without_rows_or_values(spark, tmp_path):
    none = spark.createDataFrame([(None, 1), (None, 2)], "customer string, day int")
    for name, rows in (("nulls", none), ("empty", none.where("day > 9"))):
        along_curve(rows, ["customer", "day"], 4).write.parquet(str(tmp_path / name))
        stored = spark.read.parquet(str(tmp_path / name))
        assert stored.count() == rows.count()
        assert lookup_cost(stored, "customer").first().files_per_lookup is None


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_transaction_lookups_read_few_files(spark, request, folder):
    costs = run_transaction_lookup_layout(spark, request.getfixturevalue(folder)).collect()
    assert [c.column_name for c in costs] == ["customer_id", "transaction_date"]
    assert all(0 < c.files_per_lookup < 0.6 * c.n_files for c in costs)
