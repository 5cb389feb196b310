"""Exact quantiles without holding or sorting a column.

``F.percentile`` keeps every distinct value of a group in one aggregation
buffer, so a global quantile over a large table lands in a single task.
``exact_quantiles`` gives the same answer, linear interpolation at
position ``q * (n - 1)`` of the ascending values, with distributed steps:

1. A quantile sketch per group gives a narrow range of values around each
   wanted quantile. Values outside these ranges matter only by their number.
2. Count each distinct value within the ranges, and all values of each gap
   between them as one. The counts are combined map-side.
3. Range-partition the counted values into ordered buckets of about a million.
4. Per group and bucket, total the counts; a running sum over those few
   bucket rows gives each bucket's offset within its group.
5. Inside each bucket a running sum gives each value's cumulative count;
   with the offset it is the value's last 0-based rank in its group.
6. The value at rank ``r`` is the smallest value whose cumulative count
   exceeds ``r``: a plain ``min`` aggregate.

A sketch can be wrong, if very rarely. Then a wanted rank falls into a gap,
which step 6 notices, and the search is done again over all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators.joins import lookup_join
from ledgerlens.session import job_folder

BUCKET_ROWS = 1_000_000
#: Size parameter of the sketches: 90 KB each, with ranks off by about 0.1% of the values.
SKETCH_SIZE = 4096
#: Ranks searched on either side of a quantile, as a share of the values.
RANK_MARGIN = 0.005
#: Groups with fewer values are searched whole, since a single task sorts them in a moment.
LEAST_SKETCHED = 1_000_000
#: The ranges of so many groups are broadcast; those of more are joined by group.
BROADCAST_GROUPS = 10_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    amount: str,
    *,
    bucket_rows: int = BUCKET_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Running sum of ``amount`` within each group in ``order`` order, distributed.

    ``df`` holds one row per group and distinct ``order`` value. Returns the
    rows with ``_cum`` (the inclusive running sum) and ``_group_total``, and
    the per-group bucket totals (``keys, _bucket, _bucket_total``). The rows are
    written once and range-partitioned into buckets of about ``bucket_rows``, so
    each window holds one bucket of one group, and a running sum over the
    bucket rows of a group gives each bucket's offset.
    """
    keys = list(keys)
    folder = job_folder(df.sparkSession, "running-totals")
    ranged = _written(df, f"{folder}/rows")
    buckets = -(-ranged.count() // bucket_rows)
    if buckets > 1:
        # Written too, since a bucket must keep its rows when a task is repeated.
        parts = ranged.repartitionByRange(buckets, *keys, order).withColumn("_bucket", F.spark_partition_id())
        ranged = _written(parts, f"{folder}/buckets")
    else:
        ranged = ranged.withColumn("_bucket", F.lit(0))
    totals = ranged.groupBy(*keys, "_bucket").agg(F.sum(amount).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_total").over(Window.partitionBy(*keys)).alias("_group_total"),
    )
    running = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = (
        ranged.withColumn("_cum", F.sum(amount).over(running))
        .join(offsets, [*keys, "_bucket"])
        .withColumn("_cum", F.col("_cum") + F.col("_offset"))
        .drop("_offset")
    )
    return cumulative, totals


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    quantiles: Sequence[float],
    keys: Sequence[str] = (),
    *,
    weight: str | None = None,
    bucket_rows: int = BUCKET_ROWS,
    least_sketched: int = LEAST_SKETCHED,
) -> DataFrame:
    """One row per group: ``keys``, ``n`` and ``q0, q1, ...`` for ``quantiles``.

    NULL values are left out, as are groups with a NULL key or without values.
    ``weight`` counts a row as that many copies; such rows are usually counts
    already, so all their values are searched and no sketch is made.
    """
    out_keys = list(keys)
    keys = out_keys or ["_all"]
    if not out_keys:
        df = df.withColumn("_all", F.lit(0))
    v = clean_double(value) if isinstance(value, str) else value.cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    values = df.select(*keys, v.alias("_v"), w.alias("_w")).dropna(subset=[*keys, "_v"])
    if not weight:
        # Written once, since the values are read for the sketches and again for the counts.
        folder = job_folder(df.sparkSession, "quantiles")
        values = _written(values, f"{folder}/values")
    found = None
    if not weight and values.count() >= least_sketched:
        # Sketches are random, and every task must see the same ranges.
        ranges = _written(_ranges(values, quantiles, keys, least_sketched), f"{folder}/ranges")
        narrowed = _narrowed(values, ranges, len(quantiles), keys)
        found = _written(_at_ranks(narrowed, quantiles, keys, bucket_rows), f"{folder}/found")
        wrong = F.lit(False)
        for i in range(len(quantiles)):
            wrong = wrong | F.col(f"_lo{i}.gap") | F.col(f"_hi{i}.gap")
        if not found.where(wrong).isEmpty():
            found = None
    if found is None:
        whole = F.struct(F.col("_v").alias("value"), F.lit(False).alias("gap"))
        found = _at_ranks(values.withColumn("_at", whole), quantiles, keys, bucket_rows)

    def between(i: int) -> Column:
        low, high = F.col(f"_lo{i}.value"), F.col(f"_hi{i}.value")
        return F.when(low == high, low).otherwise(low + F.col(f"_frac{i}") * (high - low)).alias(f"q{i}")

    return found.select(*out_keys, "n", *[between(i) for i in range(len(quantiles))])


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranges(values: DataFrame, quantiles: Sequence[float], keys: list[str], least_sketched: int) -> DataFrame:
    """Per group, a range of values around each quantile that is all but sure to hold it."""
    small = F.kll_sketch_get_n_double("_sketch") < least_sketched

    def end(q: float, side: int) -> Column:
        rank = F.lit(min(1.0, max(0.0, q + side * RANK_MARGIN)))
        return F.when(small, F.col("_least" if side < 0 else "_most")).otherwise(
            F.kll_sketch_get_quantile_double("_sketch", rank)
        )

    return (
        values.groupBy(*keys)
        .agg(F.kll_sketch_agg_double("_v", SKETCH_SIZE).alias("_sketch"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
        .select(*keys, F.array(*[F.struct(end(q, -1).alias("low"), end(q, 1).alias("high")) for q in quantiles]).alias("_ranges"))
    )


def _narrowed(values: DataFrame, ranges: DataFrame, n_ranges: int, keys: list[str]) -> DataFrame:
    """Add ``_at``: the value if it is in a range, else the end of the range below it, marked as a gap."""
    if ranges.count() <= BROADCAST_GROUPS:
        ranged = values.join(F.broadcast(ranges), keys)
    else:
        ranged = lookup_join(values, ranges, keys, "inner")
    v, each = F.col("_v"), [F.col("_ranges")[i] for i in range(n_ranges)]
    near = F.lit(False)
    for r in each:
        near = near | v.between(r["low"], r["high"])
    below = F.greatest(F.lit(float("-inf")), *[F.when(r["high"] < v, r["high"]) for r in each])
    return ranged.withColumn("_at", F.struct(F.when(near, v).otherwise(below).alias("value"), (~near).alias("gap")))


def _at_ranks(values: DataFrame, quantiles: Sequence[float], keys: list[str], bucket_rows: int) -> DataFrame:
    """Per group, its size and the ``_at`` on either side of each quantile's position."""
    counts = values.groupBy(*keys, "_at").agg(F.sum("_w").alias("_c")).where("_c > 0")
    cumulative, _ = running_totals(counts, keys, "_at", "_c", bucket_rows=bucket_rows)
    ranked = cumulative.withColumnRenamed("_group_total", "n")
    aggs: list[Column] = []
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        aggs += [
            F.min(F.when(F.col("_cum") > F.floor(pos), F.col("_at"))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("_at"))).alias(f"_hi{i}"),
            F.first(pos - F.floor(pos)).alias(f"_frac{i}"),
        ]
    return ranked.groupBy(*keys, "n").agg(*aggs)
