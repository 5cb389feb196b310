"""File layouts that serve lookups by any of several columns.

Sorting a table by customer and then date lets a customer lookup skip nearly
every file, but a date lookup none. Here rows follow a curve that fills the
space of all the columns: each column is cut into ranges of about equal row
counts, and the bits of a row's range numbers are interleaved into its place
on the curve. Files are consecutive parts of the curve, so each holds a small
range of every column, and Parquet's minima and maxima let a lookup by any
one of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import running_totals

#: Each column is cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 8
#: The ranges are estimated from so many rows. They decide where rows are stored, not which.
SAMPLED_ROWS = 20_000


def along_curve(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """The rows of ``df`` in ``files`` partitions that each hold small ranges of all ``columns``.

    Write the result as it is: each partition becomes a file, sorted along the
    curve. Rows are neither changed nor lost. NULLs sort first. Rows at the same
    place on the curve, as of one busy customer, can still be parted by their values.
    """
    place = _interleaved([_range_number(c, bounds) for c, bounds in _bounds(df, columns).items()])
    placed = df.withColumn("_place", place)
    return placed.repartitionByRange(files, "_place", *columns).sortWithinPartitions("_place", *columns).drop("_place")


def _bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Values that cut each column into ranges of about equal row counts, from rows chosen by hash."""
    chosen = df.select(*columns).orderBy(F.xxhash64(*columns, F.monotonically_increasing_id())).limit(SAMPLED_ROWS)
    sorted_values = chosen.agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in columns])
    steps = F.sequence(F.lit(1), F.lit((1 << RANGE_BITS) - 1))

    def cuts(c: str) -> Column:
        at = lambda i: F.get(F.col(c), F.floor(i * F.size(c) / (1 << RANGE_BITS)).cast("int"))
        return F.when(F.size(c) > 0, F.transform(steps, at)).alias(c)

    row = sorted_values.select(*[cuts(c) for c in columns]).first()
    return {c: row[c] or [] for c in columns}


def _range_number(column: str, bounds: list) -> Column:
    """How many bounds are at most the value, by halving."""
    if not bounds:
        return F.lit(0)
    values = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(RANGE_BITS))])
    found = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(values, n + step - 1) <= F.col(column), n + step).otherwise(n)
    )
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(found)


def _interleaved(numbers: Sequence[Column]) -> Column:
    place = F.lit(0).cast("long")
    for bit in range(RANGE_BITS):
        for i, number in enumerate(numbers):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(one, bit * len(numbers) + i))
    return place


def lookup_cost(stored: DataFrame, column: str) -> DataFrame:
    """How many files of a stored table a lookup of one value of ``column`` has to open.

    A file must be opened if the value lies between its smallest and its largest.
    Returns one row: ``column_name, n_values`` (distinct, without NULL),
    ``n_files`` and ``files_per_lookup``, the mean over all those values. It is
    found from the ranks of the files' ends among the values, not value by value.
    """
    known = stored.where(F.col(column).isNotNull()).select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file"))
    ends = known.groupBy("file").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    values = known.select(F.lit(0).alias("all"), "value", F.lit(1).alias("one")).distinct()
    ranks, _ = running_totals(values, ["all"], "value", "one")
    # Each file adds its largest value's rank, less the rank before its smallest.
    signed = ends.select(F.inline(F.array(
        F.struct(F.col("most").alias("value"), F.lit(1).alias("sign")),
        F.struct(F.col("least").alias("value"), F.lit(-1).alias("sign")),
    )))
    opened = ranks.join(signed, "value").agg(
        F.sum(F.col("sign") * F.col("_cum") + F.when(F.col("sign") < 0, 1).otherwise(0)).alias("opened"),
        F.coalesce(F.max("_group_total"), F.lit(0)).alias("n_values"),
    )
    files = stored.select(F.count_distinct("_metadata.file_path"))
    return opened.select(
        F.lit(column).alias("column_name"),
        "n_values",
        files.scalar().alias("n_files"),
        F.try_divide("opened", "n_values").alias("files_per_lookup"),
    )
