"""Outcomes of fraud investigations and the first appearance of fraud types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import month_start
from ledgerlens.functions.columns import WHITE_SPACE
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import written


def category_text() -> Column:
    """The merchant category in lower case without surrounding white space."""
    return F.lower(F.btrim("merchant_category", F.lit(WHITE_SPACE)))


def investigation_outcomes(txns: DataFrame) -> DataFrame:
    """Per month and merchant category, investigations by outcome.

    ``false_positive_rate`` is the share of false alarms among closed
    investigations, NULL when none is closed. ``txns`` has one row per
    transaction; months and categories without investigations are absent.
    """
    status = F.col("investigation_status")
    known = ["open", "under_review", "closed_confirmed", "closed_false_positive"]

    def count(*values: str) -> Column:
        return F.count(F.when(status.isin(*values), 1))

    return (
        txns.filter(status.isin(*known) & F.col("merchant_category").isNotNull())
        .groupBy(month_start(F.col("transaction_date")).alias("month"), category_text().alias("merchant_category"))
        .agg(
            count("open", "under_review").alias("pending"),
            count("closed_confirmed").alias("confirmed"),
            count("closed_false_positive").alias("false_positives"),
        )
        .withColumn(
            "false_positive_rate",
            F.try_divide(F.col("false_positives"), F.col("confirmed") + F.col("false_positives")),
        )
    )


def new_fraud_types(txns: DataFrame, days: int = 30) -> DataFrame:
    """Per kind of transaction with fraud: its first fraud, and what came before and after.

    A kind is a merchant category, transaction type and location; rows with a
    NULL in these or in the time are left out. ``txns`` has one row per
    transaction. The first frauds are written at once: there is one row per
    kind, so transactions needn't be shuffled to meet them.
    """
    kind = ["merchant_category", "transaction_type", "location"]
    at = F.col("transaction_date")
    rows = txns.select(category_text().alias(kind[0]), *kind[1:], "transaction_date", "fraud_flag").dropna(
        subset=[*kind, "transaction_date"]
    )
    fraud = F.col("fraud_flag") == 1
    firsts = rows.filter(fraud).groupBy(*kind).agg(F.min(at).alias("first_fraud"))
    soon = at < F.timestamp_add("DAY", F.lit(days), F.col("first_fraud"))
    return (
        rows.join(broadcast_if_small(written(firsts, "first-frauds")), kind)
        .groupBy(*kind, "first_fraud")
        .agg(
            F.count(F.when(at < F.col("first_fraud"), 1)).alias("clean_before"),
            F.count(F.when(fraud & soon, 1)).alias(f"fraud_count_{days}d"),
            F.count(F.when(fraud, 1)).alias("fraud_count"),
        )
    )
