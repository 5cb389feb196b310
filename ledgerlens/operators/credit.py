"""Credit-risk analytics over loan applications.

Means skip NULLs, NULL segments are left out, rounding is ties-to-even on
the binary value. Every statistic is one map-side combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import month_start
from ledgerlens.functions.columns import (
    clean_double,
    flag_number,
    parse_ymd_strict,
    round_half_even,
)

RISK_FEATURES = (
    "credit_score",
    "debt_to_income_ratio",
    "annual_income",
    "loan_amount",
    "default_flag",
)


def risk_metrics(
    df: DataFrame,
    *,
    default: str = "default_flag",
    score: str = "credit_score",
    high_risk_below: float = 600,
) -> DataFrame:
    """Default rate, mean credit score and share of high-risk applications.

    A NULL score is not high risk but still counts in the denominator of
    ``high_risk_proportion``.
    """
    s = clean_double(score)
    return df.agg(
        F.avg(flag_number(default)).alias("default_rate"),
        F.avg(s).alias("avg_credit_score"),
        F.avg(F.when(s < F.lit(float(high_risk_below)), 1.0).otherwise(0.0)).alias(
            "high_risk_proportion"
        ),
    )


def segment_analysis(
    df: DataFrame,
    segment: str,
    *,
    default: str = "default_flag",
    score: str = "credit_score",
    loan_amount: str = "loan_amount",
    digits: int = 2,
) -> DataFrame:
    """Per value of ``segment``: mean default flag, credit score, loan amount."""
    return (
        df.filter(F.col(segment).isNotNull())
        .groupBy(segment)
        .agg(
            round_half_even(F.avg(flag_number(default)), digits).alias("default_rate"),
            round_half_even(F.avg(clean_double(score)), digits).alias("avg_credit_score"),
            round_half_even(F.avg(clean_double(loan_amount)), digits).alias("avg_loan_amount"),
        )
    )


def correlation_matrix(df: DataFrame, features: Sequence[str] = RISK_FEATURES) -> DataFrame:
    """Pairwise-complete Pearson correlation matrix.

    Each cell uses the rows where both columns are non-null. A cell is NULL
    when undefined: fewer than two rows or zero variance in either column
    (so a constant column has a NULL diagonal). One aggregation pass
    computes the upper triangle with the ``regr_*`` co-moments; the matrix
    is mirrored from it, one row per feature.
    """
    if not features:
        raise ValueError("correlation_matrix needs at least one feature")
    xs = {f: clean_double(f) for f in features}
    aggs: list[Column] = []
    for i, a in enumerate(features):
        for b in features[i:]:
            y, x = xs[a], xs[b]
            r = F.try_divide(
                F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
            )
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"r__{i}__{features.index(b)}"))
    stats = df.agg(*aggs)

    def cell(i: int, j: int) -> Column:
        lo, hi = min(i, j), max(i, j)
        return F.col(f"r__{lo}__{hi}")

    rows = [
        F.struct(
            F.lit(a).alias("feature"),
            *[cell(i, j).alias(b) for j, b in enumerate(features)],
        )
        for i, a in enumerate(features)
    ]
    return stats.select(F.inline(F.array(*rows)))


def default_rate_by_score_band(
    df: DataFrame, band: int = 50, *, default: str = "default_flag", score: str = "credit_score"
) -> DataFrame:
    """Default rate per credit-score band of width ``band``."""
    rows = df.filter(F.col(default).isNotNull() & F.col(score).isNotNull())
    band_start = (F.floor(F.col(score) / F.lit(band)) * F.lit(band)).cast("int")
    return rows.groupBy(band_start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.col(default).cast("long")).alias("defaults"),
        (F.sum(F.col(default).cast("double")) / F.count(F.lit(1))).alias("default_rate"),
    )



def utilization_fraction(
    c: str, *, fraction_up_to: float = 1.5, percent_up_to: float = 150.0
) -> Column:
    """Credit utilization as a fraction of the credit limit.

    Bureau feeds give most utilizations as fractions (0 to about 1.3) and a
    few in percent (45.2 for 0.452). Values up to ``fraction_up_to`` are read
    as fractions and values up to ``percent_up_to`` as percent; negative,
    NaN and larger values are unusable and become NULL. A percent value at or
    below ``fraction_up_to`` cannot be told from a fraction and is read as one.
    """
    x = clean_double(c)
    return F.when((x >= 0) & (x <= F.lit(fraction_up_to)), x).when(
        (x > F.lit(fraction_up_to)) & (x <= F.lit(percent_up_to)), x / F.lit(100.0)
    )


def default_rate_by_utilization_band(
    applications: DataFrame,
    bureau: DataFrame,
    bands_per_unit: int = 10,
    *,
    key: str = "customer_id",
    default: str = "default_flag",
    utilization: str = "credit_utilization",
) -> DataFrame:
    """Default rate of labelled applications per bureau utilization band.

    A band holds utilizations in ``[band_start, band_end)``, each
    ``1 / bands_per_unit`` wide. Applications are first summed per customer
    (combined map-side, so a busy customer or the NULL customer becomes one
    row), the bureau rows are reduced to one band per customer, and the two
    per-customer tables are joined. Both sides hold one row per key, so the
    join shuffle stays balanced however skewed the applications are.

    Customers without a bureau record, with only unusable utilizations, or
    whose repeated records fall in different bands land in the NULL band, so
    every labelled application is counted exactly once.
    """
    per_customer = (
        applications.filter(F.col(default).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_applications"),
            F.sum(F.col(default).cast("long")).alias("_defaults"),
        )
    )
    band = F.floor(utilization_fraction(utilization) * F.lit(bands_per_unit))
    bands = (
        bureau.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(band).alias("_lo"), F.max(band).alias("_hi"))
        .select(key, F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_band"))
    )
    return (
        per_customer.join(bands, key, "left")
        .groupBy("_band")
        .agg(
            F.sum("_applications").alias("applications"),
            F.sum("_defaults").alias("defaults"),
        )
        .select(
            (F.col("_band") / F.lit(bands_per_unit)).alias("band_start"),
            ((F.col("_band") + 1) / F.lit(bands_per_unit)).alias("band_end"),
            "applications",
            "defaults",
            (F.col("defaults") / F.col("applications")).alias("default_rate"),
        )
    )


def _approved(status: str, approved_value: str) -> Column:
    return F.coalesce((F.col(status) == F.lit(approved_value)).cast("long"), F.lit(0))


def approval_rates(
    df: DataFrame,
    *,
    purpose: str = "loan_purpose",
    status: str = "application_status",
    approved_value: str = "Approved",
) -> DataFrame:
    """Per loan purpose: applications, approvals and approval share."""
    approved = _approved(status, approved_value)
    return (
        df.filter(F.col(purpose).isNotNull())
        .groupBy(purpose)
        .agg(F.count(F.lit(1)).alias("applications"), F.sum(approved).alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("applications"))
    )


def application_vintage_defaults(
    df: DataFrame,
    *,
    date: str = "application_date",
    status: str = "application_status",
    default: str = "default_flag",
    approved_value: str = "Approved",
) -> DataFrame:
    """Per application month: volume, approval rate, defaults, default rate."""
    rows = df.withColumn("_date", parse_ymd_strict(date, date)).filter(F.col("_date").isNotNull())
    flag = flag_number(default)
    return (
        rows.groupBy(month_start(F.col("_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum(_approved(status, approved_value)).alias("approved"),
            F.coalesce(F.sum(F.col(default).cast("long")), F.lit(0)).alias("defaults"),
            F.avg(flag).alias("default_rate"),
        )
        .select(
            "month",
            "applications",
            "approved",
            (F.col("approved") / F.col("applications")).alias("approval_rate"),
            "defaults",
            "default_rate",
        )
    )
