"""Fraud analytics over card transactions.

All operators take a transactions DataFrame and return a new one; column
names are keyword arguments defaulting to the warehouse names. Group keys
that are NULL are left out, sums over no values are 0 and means over no
values are NULL, as analysts reading these reports expect.

Scale notes: every grouping here is algebraic (count, sum, mean, variance),
so Spark combines map-side before the shuffle and a hot customer or
location costs no more than any other key. Global statistics (mean and
standard deviation of a column) are one-row aggregates read back as
scalar subqueries, never a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import bucket_label, parse_width
from ledgerlens.functions.columns import clean_double, round_half_even, sum_or_zero
from ledgerlens.operators.quantiles import exact_quantiles


def _amount_filter(df: DataFrame, amount: str, threshold: float | None) -> DataFrame:
    # A threshold of 0 or None means "no filter". NaN is missing, not large;
    # the plain comparison is pushed down to the Parquet scan.
    if threshold:
        x = F.col(amount)
        return df.filter((x > F.lit(float(threshold))) & ~F.isnan(x.cast("double")))
    return df


def velocity_metrics(
    df: DataFrame,
    time_window: str = "1H",
    amount_threshold: float | None = None,
    *,
    customer: str = "customer_id",
    ts: str = "transaction_date",
    txn_id: str = "transaction_id",
    amount: str = "amount",
) -> DataFrame:
    """Per customer and time bucket: transaction count, amount sum and mean.

    Rows with a NULL customer or timestamp are left out. With a threshold
    only rows whose amount is above it take part. Buckets are half-open
    ``[start, end)`` and labelled by their start; those of calendar periods
    (``W``, ``M``, ``Q``, ``Y``) by their last day, weeks closing on Sunday.
    Buckets that begin with the data (``7H``, ``2W``) are the same for all
    customers, those without a name included. Only buckets holding a row appear.
    """
    width = parse_width(time_window)
    chosen = _amount_filter(df, amount, amount_threshold)
    rows = chosen.filter(F.col(customer).isNotNull() & F.col(ts).isNotNull())
    label = width.label
    x = clean_double(amount)
    return (
        rows.groupBy(F.col(customer).alias(customer), bucket_label(chosen, ts, width).alias(label))
        .agg(
            F.count(txn_id).alias("txn_count"),
            sum_or_zero(x).alias("amount_sum"),
            F.avg(x).alias("amount_mean"),
        )
    )


def velocity_counts(
    df: DataFrame,
    time_window: str = "1H",
    *,
    customer: str = "customer_id",
    ts: str = "transaction_date",
    amount: str = "amount",
) -> DataFrame:
    """Per customer and bucket: number of non-null amounts and their sum."""
    width = parse_width(time_window)
    rows = df.filter(F.col(customer).isNotNull() & F.col(ts).isNotNull())
    x = clean_double(amount)
    return rows.groupBy(
        F.col(customer).alias(customer), bucket_label(df, ts, width).alias(width.label)
    ).agg(F.count(x).alias("amount_count"), sum_or_zero(x).alias("amount_sum"))


def velocity_side_by_side(
    df: DataFrame,
    time_windows: Sequence[str],
    *,
    customer: str = "customer_id",
    ts: str = "transaction_date",
    amount: str = "amount",
) -> DataFrame:
    """Velocity over several widths of calendar periods, each row naming its width in ``time_window``.

    Every transaction is read once and counted in one bucket of each width:
    ``period_end`` (its last day), ``txn_count``, ``amount_sum`` and
    ``amount_mean``. Rows without customer or time are left out.
    """
    widths = {window: parse_width(window) for window in time_windows}
    if any(width.kind == "fixed" for width in widths.values()):
        raise ValueError("velocity_side_by_side takes weeks, months, quarters and years")
    x = clean_double(amount)
    buckets = F.array(
        *[F.struct(F.lit(w).alias("time_window"), bucket_label(df, ts, width).alias("period_end")) for w, width in widths.items()]
    )
    rows = df.filter(F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(customer, x.alias("_amount"), F.inline(buckets))
    return rows.groupBy("time_window", customer, "period_end").agg(
        F.count("*").alias("txn_count"), sum_or_zero(F.col("_amount")).alias("amount_sum"), F.avg("_amount").alias("amount_mean")
    )


DESCRIBE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of columns.

    Quartiles are exact and interpolated linearly at ``q * (n - 1)``, unlike
    ``DataFrame.summary``, which approximates them; they come from
    ``exact_quantiles``, which never holds a column in one task, run once
    for all columns stacked as ``(column, value)`` rows. Moments are one
    aggregate row. The eight statistics per column are read back (a fixed,
    small result) and returned as one row per statistic, in the usual order.
    """
    if not columns:
        raise ValueError("describe needs at least one column")
    spark = df.sparkSession
    xs = {c: clean_double(c) for c in columns}
    moments = df.agg(
        *[
            agg.alias(f"{stat}__{i}")
            for i, c in enumerate(columns)
            for stat, agg in (
                ("count", F.count(xs[c]).cast("double")),
                ("mean", F.avg(xs[c])),
                ("std", F.stddev_samp(xs[c])),
                ("min", F.min(xs[c])),
                ("max", F.max(xs[c])),
            )
        ]
    ).first()
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), xs[c].alias("_x")) for c in columns]))
    )
    quartiles = {
        r["_col"]: r for r in exact_quantiles(stacked, "_x", [0.25, 0.5, 0.75], ["_col"]).collect()
    }

    def value(stat: str, i: int, c: str) -> float | None:
        if stat in ("25%", "50%", "75%"):
            q = quartiles.get(c)
            return None if q is None else q[f"q{('25%', '50%', '75%').index(stat)}"]
        return moments[f"{stat}__{i}"]

    rows = [(stat, *[value(stat, i, c) for i, c in enumerate(columns)]) for stat in DESCRIBE_STATS]
    schema = ", ".join(["stat string", *[f"`{c}` double" for c in columns]])
    return spark.createDataFrame(rows, schema)


def _zscore(df: DataFrame, feature: str) -> Column:
    x = clean_double(feature)
    mean = df.select(F.avg(x)).scalar()
    std = df.select(F.stddev_samp(x)).scalar()
    return F.abs(F.try_divide(x - mean, std))


def detect_anomalies(
    df: DataFrame, features: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Rows where any feature lies more than ``threshold`` std from its mean.

    Mean and sample standard deviation are global, over each feature's
    non-null values. A NULL value, or a feature whose std is NULL or zero,
    never flags a row. Returns the input columns only.
    """
    if not features:
        raise ValueError("detect_anomalies needs at least one feature")
    flags = [F.coalesce(_zscore(df, f) > F.lit(float(threshold)), F.lit(False)) for f in features]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    return df.filter(any_flag)


def amount_anomalies(
    df: DataFrame, threshold: float = 3.0, *, amount: str = "amount"
) -> DataFrame:
    """Rows whose amount z-score exceeds ``threshold``, with ``amount_zscore``."""
    scored = df.withColumn("amount_zscore", _zscore(df, amount))
    return scored.filter(F.col("amount_zscore") > F.lit(float(threshold)))


def geographic_patterns(
    df: DataFrame,
    top: int | None = None,
    *,
    location: str = "location",
    txn_id: str = "transaction_id",
    amount: str = "amount",
    fraud: str = "fraud_flag",
    digits: int = 3,
) -> DataFrame:
    """Per location: count, mean and sample std of amounts, fraud rate.

    The three doubles are rounded to ``digits`` places, ties to even. With
    ``top`` only the locations with the highest rounded fraud rate are
    kept, ties broken by location.
    """
    x = clean_double(amount)
    out = (
        df.filter(F.col(location).isNotNull())
        .groupBy(location)
        .agg(
            F.count(txn_id).alias("txn_count"),
            round_half_even(F.avg(x), digits).alias("amount_mean"),
            round_half_even(F.stddev_samp(x), digits).alias("amount_std"),
            round_half_even(F.avg(clean_double(fraud)), digits).alias("fraud_rate"),
        )
    )
    if top is not None:
        out = out.orderBy(F.col("fraud_rate").desc_nulls_last(), F.col(location).asc()).limit(top)
    return out


def merchant_risk(
    df: DataFrame,
    *,
    merchant: str = "merchant_category",
    txn_id: str = "transaction_id",
    fraud: str = "fraud_flag",
) -> DataFrame:
    """Per merchant category: transaction count and unrounded fraud rate."""
    return (
        df.filter(F.col(merchant).isNotNull())
        .groupBy(merchant)
        .agg(
            F.count(txn_id).alias("txn_count"),
            F.avg(clean_double(fraud)).alias("fraud_rate"),
        )
    )


def high_risk_merchants(
    df: DataFrame,
    min_transactions: int = 100,
    risk_threshold: float = 0.1,
    *,
    merchant: str = "merchant_category",
    txn_id: str = "transaction_id",
    fraud: str = "fraud_flag",
) -> DataFrame:
    """Merchant categories meeting both limits (inclusive), riskiest first."""
    return (
        merchant_risk(df, merchant=merchant, txn_id=txn_id, fraud=fraud)
        .filter(
            (F.col("txn_count") >= min_transactions)
            & (F.col("fraud_rate") >= F.lit(float(risk_threshold)))
        )
        .orderBy(F.col("fraud_rate").desc(), F.col(merchant).asc())
    )


def hourly_counts(df: DataFrame, *, ts: str = "transaction_date") -> DataFrame:
    """Rows per hour of day (0-23); hours without rows are absent."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
