"""End-to-end analysis reports as single long tables.

The fraud and credit analyses each chain several operators over one input.
A report stacks every section into ``section, item, metric, value`` rows so
the whole analysis is one DataFrame: one action computes it, one write
stores it, and sections can be filtered back out by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import credit, fraud, profiling


def to_long(df: DataFrame, section: str, item_cols: Sequence[str]) -> DataFrame:
    """Unpivot one report section into ``section, item, metric, value`` rows."""
    metrics = [c for c in df.columns if c not in item_cols]
    if item_cols:
        item = F.concat_ws(
            "|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item_cols]
        )
    else:
        item = F.lit("")
    return df.select(
        F.lit(section).alias("section"),
        item.alias("item"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ),
    )


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fraud_notebook_report(transactions: DataFrame) -> DataFrame:
    """Histogram, hourly counts, anomalies, velocity summary, top locations."""
    velocity = fraud.velocity_counts(transactions, "1H")
    anomalies = fraud.amount_anomalies(transactions, 3.0).select(
        "transaction_id", "amount", "amount_zscore"
    )
    return _stack(
        [
            to_long(profiling.histogram(transactions, "amount", 50), "amount_histogram", ["bin"]),
            to_long(fraud.hourly_counts(transactions), "hourly_counts", ["hour"]),
            to_long(anomalies, "amount_anomalies", ["transaction_id"]),
            to_long(fraud.describe(velocity, ["amount_count", "amount_sum"]), "velocity", ["stat"]),
            to_long(fraud.geographic_patterns(transactions, top=5), "top_risk_locations", ["location"]),
        ]
    )


def credit_report(applications: DataFrame) -> DataFrame:
    """Portfolio metrics, segment analyses and the correlation matrix."""
    return _stack(
        [
            to_long(credit.risk_metrics(applications), "risk_metrics", []),
            to_long(
                credit.segment_analysis(applications, "loan_purpose"),
                "segment_loan_purpose",
                ["loan_purpose"],
            ),
            to_long(
                credit.segment_analysis(applications, "employment_status"),
                "segment_employment_status",
                ["employment_status"],
            ),
            to_long(credit.correlation_matrix(applications), "risk_correlation", ["feature"]),
        ]
    )
