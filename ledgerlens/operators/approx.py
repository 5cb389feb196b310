"""Sketch-based summaries whose memory does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators.profiling import hll_lg_k


def amount_quantiles(
    txns: DataFrame, accuracy: int = 10_000, *, merchant: str = "merchant_category"
) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per merchant category.

    ``percentile_approx`` returns actual values of the group whose rank
    error is at most ``n / accuracy``; its sketch is merged map-side.
    """
    x = clean_double("amount")
    qs = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return (
        txns.filter(F.col(merchant).isNotNull())
        .groupBy(merchant)
        .agg(F.count(x).alias("amount_count"), qs.alias("_q"))
        .select(
            merchant,
            "amount_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_customers(
    txns: DataFrame, rsd: float = 0.01, *, merchant: str = "merchant_category"
) -> DataFrame:
    """Per merchant category and day: rows and HyperLogLog distinct customers.

    Each group keeps one DataSketches HLL sketch (a compact binary value
    merged map-side) sized for relative error ``rsd``.
    """
    return (
        txns.filter(F.col(merchant).isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(merchant, F.to_date("transaction_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", hll_lg_k(rsd))), F.lit(0)
            ).alias("approx_customers"),
        )
    )
