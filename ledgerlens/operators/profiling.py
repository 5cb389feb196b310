"""Profiling: shapes, previews, ranges, histograms and the quality score."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.columns import clean_double


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, with the table's shape.

    Rows are ordered by ``order_by`` and then by every other column in
    table order, NULLs first, so ties have one answer. Each row carries
    ``total_rows`` (all rows) and ``total_columns``. Spark runs this as a
    per-task top-n followed by a merge of ``n`` rows per task.
    """
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    total = df.select(F.count(F.lit(1))).scalar()
    width = len(df.columns)
    return (
        df.orderBy(*keys)
        .limit(n)
        .select(*df.columns, total.alias("total_rows"), F.lit(width).alias("total_columns"))
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins between a column's min and max.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the maximum belongs to
    the last bin; a constant column spans ``value - 0.5`` to ``value + 0.5``.
    Empty bins have count 0; no non-null value gives no rows. The bounds are
    one aggregate row read once; bins are counted with a map-side combined
    aggregation, and the ``bins`` rows are completed from ``spark.range``.
    """
    x = clean_double(column)
    spark = df.sparkSession
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    schema = "bin int, bin_start double, bin_end double, row_count bigint"
    if bounds.lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds.lo), float(bounds.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(w)

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1))
    binned = df.filter(x.isNotNull()).select(x.alias("_x"), guess.cast("int").alias("_g"))
    # Correct the floor by one where rounding put a value on the wrong side
    # of an edge, so membership agrees with the edges reported.
    xv, g = F.col("_x"), F.col("_g")
    down = binned.select(
        "_x", F.when((g > 0) & (xv < edge(g)), g - 1).otherwise(g).alias("_g")
    )
    up = F.when((g < bins - 1) & (xv >= edge(g + 1)), g + 1).otherwise(g)
    counts = down.groupBy(up.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_start"),
            edge(F.col("bin") + 1).alias("bin_end"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
        .orderBy("bin")
    )


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """``COUNT(*)`` of each table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_ranges(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Min and max, as doubles, of listed columns of several datasets.

    ``tables`` maps a dataset name to its frame and columns. One pass per
    dataset computes every min and max; the result has one row per
    dataset and column.
    """
    parts = []
    for name, (df, columns) in tables.items():
        stats = df.agg(
            *[F.min(clean_double(c)).alias(f"min__{c}") for c in columns],
            *[F.max(clean_double(c)).alias(f"max__{c}") for c in columns],
        )
        rows = [
            F.struct(
                F.lit(name).alias("dataset"),
                F.lit(c).alias("column_name"),
                F.col(f"min__{c}").alias("min_value"),
                F.col(f"max__{c}").alias("max_value"),
            )
            for c in columns
        ]
        parts.append(stats.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hll_lg_k(rsd: float) -> int:
    """Register-count exponent of an HLL sketch with relative error ``rsd``.

    The relative standard error of HLL with ``2**k`` registers is about
    ``1.04 / sqrt(2**k)``; sketches allow ``k`` from 4 to 21.
    """
    k = math.ceil(math.log2((1.04 / rsd) ** 2))
    return min(max(k, 4), 21)


def quality_report(
    df: DataFrame,
    cardinality_limit: float = 0.95,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Score a table out of 100 and list its issues.

    A string column is flagged for high cardinality when its distinct
    non-null values divided by the row count exceed ``cardinality_limit``;
    each flag costs 5 points. ``issues`` lists ``High cardinality in COL``
    in column order. With ``approx_rsd`` the distinct counts are HyperLogLog
    estimates (DataSketches, one compact binary sketch per column) sized for
    that relative standard deviation, whose memory does not grow with the
    data; otherwise they are exact.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]

    def distinct(c: str) -> Column:
        if approx_rsd is None:
            return F.count_distinct(F.col(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), hll_lg_k(approx_rsd)))

    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[distinct(c).alias(f"d__{i}") for i, c in enumerate(strings)],
    )
    n = F.col("row_count")
    flags = [
        F.when(
            (n > 0) & (F.col(f"d__{i}") / n > F.lit(cardinality_limit)),
            F.lit(f"High cardinality in {c}"),
        )
        for i, c in enumerate(strings)
    ]
    issues = F.filter(F.array(*flags), lambda v: v.isNotNull()) if flags else F.array().cast(
        "array<string>"
    )
    return stats.select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        issues.alias("issues"),
    ).select(
        "row_count",
        "column_count",
        (F.lit(100) - F.lit(5) * F.size("issues")).cast("int").alias("score"),
        "issues",
    )


def column_contents(df: DataFrame) -> DataFrame:
    """Per column: its type, missing values, and the first and last time it holds."""
    none = F.lit(None).cast("timestamp_ntz")
    columns = []
    for name, kind in df.dtypes:
        c, timed = F.col(f"`{name}`"), kind == "timestamp_ntz"
        columns.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit("timestamp" if timed else kind).alias("column_type"),
                F.count_if(c.isNull()).alias("missing_count"),
                (F.min(c) if timed else none).alias("earliest"),
                (F.max(c) if timed else none).alias("latest"),
            )
        )
    return df.agg(F.array(*columns).alias("_columns")).select(F.inline("_columns"))
