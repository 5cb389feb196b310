"""What held at the time: facts matched to the latest earlier state of their customer.

A match looks back within the fact's own day first, and else takes what the
days before left behind. Only one row per customer and day is ever ordered
over the whole past; single rows are ordered within one customer's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_VALUES = ("risk_segment", "credit_score", "annual_income", "city")


def profile_at_time(txns: DataFrame, versions: DataFrame) -> DataFrame:
    """Every transaction with the customer profile that was valid when it happened.

    ``versions`` is the output of ``history.profile_versions``. A version
    counts from its very first instant on. The profile columns are NULL for
    transactions without a time or a customer, for unknown customers and
    before a customer's first version.
    """
    facts = ["transaction_id", "transaction_date", "amount", "fraud_flag"]
    profile = F.struct(F.col("version").alias("profile_version"), *PROFILE_VALUES)
    changes = versions.select("customer_id", F.col("valid_from").alias("_at"), profile.alias("_profile"))
    rows = txns.select("customer_id", F.col("transaction_date").alias("_at"), F.struct(*facts).alias("_fact"))
    events = changes.unionByName(rows, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    # The stored profile has no start: its NULL day comes before all others.
    earlier = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    changed = F.when(F.col("_profile").isNotNull(), F.struct("_at", "_profile.profile_version"))
    days = (
        events.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "_day")
        .agg(F.max_by("_profile", changed).alias("_last"))
        .select("customer_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    )
    in_day = (
        Window.partitionBy("customer_id", "_day")
        .orderBy("_at", F.col("_fact").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    own = events.withColumn("_own", F.last("_profile", ignorenulls=True).over(in_day)).where("_fact IS NOT NULL")
    valid = F.when(F.col("_at").isNotNull(), F.coalesce("_own", "_before"))
    return (
        own.join(days, ["customer_id", "_day"], "left")
        .withColumn("_valid", valid)
        .select("_fact.transaction_id", "customer_id", *[f"_fact.{c}" for c in facts[1:]], "_valid.*")
    )


def decision_overrides(applications: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per model version and advised decision, what became of the loan applications.

    Both tables have parsed dates. An application counts for the customer's
    latest credit prediction of its day or before; of predictions of one day the
    largest id counts. Exact repeats of an application count once. Left out are
    ids on different rows and applications without a customer, a date or an
    earlier prediction.
    """
    day = F.col("application_date").alias("_day")
    status, default = F.col("application_status"), F.col("default_flag")
    single = (
        applications.distinct()
        .groupBy("application_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct("customer_id", day, status, default)).alias("_row"))
        .where("_rows = 1")
        .select("_row.*")
    )
    applied = single.where("customer_id IS NOT NULL AND _day IS NOT NULL").groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count(F.when(status == "Approved", 1)).alias("approved"),
        F.count(F.when(status == "Rejected", 1)).alias("rejected"),
        F.sum(default).alias("_defaults"),
        F.count(default).alias("_known"),
    )
    advised = (
        predictions.where("prediction_type = 'credit_default' AND customer_id IS NOT NULL AND prediction_date IS NOT NULL")
        .groupBy("customer_id", F.col("prediction_date").alias("_day"))
        .agg(F.max_by(F.struct("model_version", "business_decision"), "prediction_id").alias("_advice"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = applied.join(advised, ["customer_id", "_day"], "full").withColumn(
        "_advice", F.last("_advice", ignorenulls=True).over(so_far)
    )
    return (
        matched.where("applications IS NOT NULL AND _advice IS NOT NULL")
        .groupBy("_advice.model_version", "_advice.business_decision")
        .agg(
            *[F.sum(c).alias(c) for c in ("applications", "approved", "rejected")],
            F.try_divide(F.sum("_defaults"), F.sum("_known")).alias("default_rate"),
        )
    )
