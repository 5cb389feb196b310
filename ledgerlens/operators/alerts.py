"""Stepped-up authentication flags for card transactions.

A transaction needs stepped-up authentication when any rule fires:

* ``high_risk_location``: its location has at least ``min_transactions``
  transactions and a fraud rate of at least ``risk_threshold``;
* ``unusual_amount``: its amount z-score exceeds ``z_threshold``;
* ``velocity_breach``: its customer has more than ``max_per_hour``
  transactions in its clock hour;
* ``new_category``: it is the customer's first use of its merchant
  category, and the customer has transacted before.

NULLs make a rule false. Per-key statistics (per location, per customer
and hour, per customer and category, per customer) are algebraic
aggregates; each is joined back to the rows with ``lookup_join``, which
spreads hot keys over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators.joins import hot_keys, lookup_join


def stepped_up_auth_flags(
    txns: DataFrame,
    *,
    min_transactions: int = 100,
    risk_threshold: float = 0.1,
    z_threshold: float = 3.0,
    max_per_hour: int = 10,
    all_rows: bool = False,
) -> DataFrame:
    """The four rule flags per transaction; only flagged rows unless ``all_rows``."""
    risky_locations = (
        txns.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count("transaction_id").alias("_n"),
            F.avg(clean_double("fraud_flag")).alias("_rate"),
        )
        .filter((F.col("_n") >= min_transactions) & (F.col("_rate") >= risk_threshold))
        .select("location", F.lit(True).alias("high_risk_location"))
    )
    hour = F.window("transaction_date", "1 hour").start
    rows = txns.withColumn("_hour", hour)
    busy_hours = (
        rows.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "_hour")
        .agg(F.count("transaction_id").alias("_n"))
        .filter(F.col("_n") > max_per_hour)
        .select("customer_id", "_hour", F.lit(True).alias("velocity_breach"))
    )
    firsts = (
        rows.filter(F.col("customer_id").isNotNull() & F.col("merchant_category").isNotNull())
        .groupBy("customer_id", "merchant_category")
        .agg(F.min("transaction_date").alias("_first_seen"))
    )
    # A first use counts only when the customer transacted before it, in
    # any category or none. Both sides are already one row per key.
    customer_start = (
        rows.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("_customer_first"))
    )
    new_uses = (
        firsts.join(customer_start, "customer_id")
        .filter(F.col("_first_seen") > F.col("_customer_first"))
        .select("customer_id", "merchant_category", F.col("_first_seen").alias("_new_first"))
    )
    x = clean_double("amount")
    mean = txns.select(F.avg(x)).scalar()
    std = txns.select(F.stddev_samp(x)).scalar()
    zscore = F.abs(F.try_divide(x - mean, std))

    by_hour, by_category = ["customer_id", "_hour"], ["customer_id", "merchant_category"]
    hot_location, hot_hour, hot_category = hot_keys(rows, "location", by_hour, by_category)
    out = lookup_join(rows, risky_locations, "location", hot=hot_location)
    out = lookup_join(out, busy_hours, by_hour, hot=hot_hour)
    out = lookup_join(out, new_uses, by_category, hot=hot_category)
    flagged = out.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        *(["fraud_flag"] if all_rows else []),
        F.coalesce(F.col("high_risk_location"), F.lit(False)).alias("high_risk_location"),
        F.coalesce(zscore > F.lit(z_threshold), F.lit(False)).alias("unusual_amount"),
        F.coalesce(F.col("velocity_breach"), F.lit(False)).alias("velocity_breach"),
        F.coalesce(F.col("transaction_date") == F.col("_new_first"), F.lit(False)).alias(
            "new_category"
        ),
    )
    if all_rows:
        return flagged
    return flagged.filter(
        F.col("high_risk_location")
        | F.col("unusual_amount")
        | F.col("velocity_breach")
        | F.col("new_category")
    )


RULES = ("high_risk_location", "unusual_amount", "velocity_breach", "new_category")


def alert_precision(txns: DataFrame, **limits) -> DataFrame:
    """Per rule: transactions it flags, how many are fraud, and that share.

    One pass over the transactions unpivots the four rules, so each rule's
    counts are one algebraic aggregate; rows with an unknown fraud flag
    count as flagged but not in the share. A rule that flags nothing has no
    share.
    """
    flags = stepped_up_auth_flags(txns, all_rows=True, **limits)
    per_rule = flags.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("hit")) for r in RULES])
        ),
        clean_double("fraud_flag").alias("_fraud"),
    ).withColumn("_fraud", F.when(F.col("hit"), F.col("_fraud")))
    return per_rule.groupBy("rule").agg(
        F.count_if("hit").alias("flagged"),
        F.coalesce(F.sum("_fraud"), F.lit(0.0)).cast("long").alias("frauds"),
        F.avg("_fraud").alias("precision"),
    )
