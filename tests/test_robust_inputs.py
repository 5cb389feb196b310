"""Odd payloads, dates and file names that jobs must live with."""

from datetime import date

from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_ymd_strict
from ledgerlens.sources.tables import with_arrival_order


def test_dates_within_any_white_space(spark):
    rows = spark.createDataFrame([("\t2025-01-02\n",), (" 2025-01-03 ",), ("\t",), (None,)], "d string")
    assert [r[0] for r in rows.select(parse_ymd_strict("d")).collect()] == [date(2025, 1, 2), date(2025, 1, 3), None, None]


def test_files_arrive_in_the_order_of_their_numbers(spark, tmp_path):
    for name in ("part-9", "part-10", "part-99999", "part-100000"):
        (tmp_path / "once").mkdir(exist_ok=True)
        spark.range(1).select(F.lit(name).alias("name")).coalesce(1).write.parquet(str(tmp_path / "once" / name))
        next((tmp_path / "once" / name).glob("part-*.parquet")).rename(tmp_path / f"{name}.parquet")
    rows = with_arrival_order(spark.read.parquet(f"{tmp_path}/part-*.parquet")).orderBy("_arrival").collect()
    assert [r.name for r in rows] == ["part-9", "part-10", "part-99999", "part-100000"]
