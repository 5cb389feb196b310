"""Monitoring over months: changed behaviour, score quality and model inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import month_start
from ledgerlens.functions.features import is_json_object, json_object_entries, normalize_features
from ledgerlens.operators.investigations import category_text, new_fraud_types
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.predictions import score_auc
from ledgerlens.operators.quantiles import running_totals


def category_shift(txns: DataFrame) -> DataFrame:
    """Per month, how far its mix of merchant categories is from the month before.

    The value is half the sum of the categories' absolute changes in share: 0
    for an equal mix, 1 if no category is left. Transactions without a category
    are left out; months without a month before are absent.
    """
    counts = (
        txns.select(month_start(F.col("transaction_date")).alias("month"), category_text().alias("category"))
        .dropna()
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "month").select("month", "category", (F.col("n") / F.col("total")).alias("share"))
    moved = shares.select(F.add_months("month", 1).alias("month"), "category", (-F.col("share")).alias("share"))
    both = totals.select("month").intersect(totals.select(F.add_months("month", 1).alias("month")))
    changes = shares.unionByName(moved).groupBy("month", "category").agg(F.sum("share").alias("change"))
    return changes.join(both, "month").groupBy("month").agg((F.sum(F.abs("change")) / 2).alias("category_shift"))


def monthly_report(txns: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per month with a transaction or a dated prediction.

    ``txns`` has one row per transaction, ``predictions`` a parsed
    ``prediction_date``. Counts are 0 and rates NULL where a month has no rows
    for them. AUCs cover all model versions of a kind together.
    """
    month = month_start(F.col("transaction_date")).alias("month")
    closed = [F.count(F.when(F.col("investigation_status") == s, 1)) for s in ("closed_false_positive", "closed_confirmed")]
    activity = txns.where("transaction_date IS NOT NULL").groupBy(month).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("fraud_flag").alias("fraud_rate"),
        F.try_divide(closed[0], closed[0] + closed[1]).alias("false_positive_rate"),
    )
    appeared = new_fraud_types(txns).groupBy(month_start(F.col("first_fraud")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_fraud_types")
    )
    dated = predictions.where("prediction_date IS NOT NULL").withColumn("month", month_start(F.col("prediction_date")))
    kind = F.col("prediction_type")
    quality = score_auc(dated, ["month", "prediction_type"]).groupBy("month").agg(
        F.max(F.when(kind == "credit_default", F.col("auc"))).alias("credit_auc"),
        F.max(F.when(kind == "fraud", F.col("auc"))).alias("fraud_auc"),
    )
    report = dated.select("month").distinct()
    for part in (activity, category_shift(txns), appeared, quality):
        report = report.join(part, "month", "full")
    return report.select(
        "month",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        "fraud_rate",
        "category_shift",
        F.coalesce("new_fraud_types", F.lit(0)).alias("new_fraud_types"),
        "credit_auc",
        "fraud_auc",
        "false_positive_rate",
    )


def dated_payloads(predictions: DataFrame) -> DataFrame:
    """Model version, month and features of each prediction with a date and a JSON object.

    ``predictions`` has a parsed ``prediction_date``; each id counts once.
    """
    row = F.struct("model_version", month_start(F.col("prediction_date")).alias("month"), "model_features")
    once = predictions.groupBy("prediction_id").agg(F.any_value(row).alias("_row")).select("_row.*")
    features = once.where("month IS NOT NULL").withColumn("features_json", normalize_features("model_features")["features_json"])
    return features.where(is_json_object("features_json")).select("model_version", "month", "features_json")


def input_drift(payloads: DataFrame) -> DataFrame:
    """Per model version, numeric input feature and month: how far its values moved.

    ``payloads`` is the output of ``dated_payloads``. ``drift`` is the largest
    difference between the cumulative shares of the month's values and of those
    of the first month in which the version has values for the feature (the
    two-sample Kolmogorov-Smirnov statistic). ``missing_share`` is the share of
    the month's payloads without a number under the key.

    Both distributions are reduced to counts per distinct value, weighted to
    the same total. Their difference is one running total of whole numbers.
    """
    version, feature = ["model_version", "month"], ["model_version", "feature_key"]
    entries = payloads.select(*version, F.explode(json_object_entries("features_json")).alias("feature_key", "_v"))
    text = F.to_json("_v")
    counts = (
        entries.select(*version, "feature_key", F.when(text.rlike("^-?[0-9]"), text).cast("double").alias("value"))
        .where("value IS NOT NULL")
        .groupBy(*feature, "month", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    months = counts.groupBy(*feature, "month").agg(
        F.sum("n").alias("value_count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value_mean")
    )
    # The calendar bounds the months of a feature, so they fit one row.
    sizes = months.groupBy(*feature).agg(F.sort_array(F.collect_list(F.struct("month", "value_count"))).alias("_months"))
    first, later = F.col("_months")[0], F.slice("_months", 2, F.greatest(F.size("_months") - 1, F.lit(0)))

    def weighted(size: Column) -> Column:
        return (F.col("n").cast("decimal(19,0)") * size.cast("decimal(19,0)")).cast("decimal(38,0)")

    against_first = F.when(
        F.col("month") == first["month"],
        F.transform(later, lambda m: F.struct(m["month"].alias("month"), (-weighted(m["value_count"])).alias("weight"))),
    ).otherwise(F.array(F.struct("month", weighted(first["value_count"]).alias("weight"))))
    differences = (
        lookup_join(counts, sizes, feature, "inner")
        .select(*feature, "value", F.inline(against_first))
        .groupBy(*feature, "month", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    running, _ = running_totals(differences, [*feature, "month"], "value", "weight")
    furthest = running.groupBy(*feature, "month").agg(F.max(F.abs("_cum")).cast("double").alias("_furthest"))
    totals = payloads.groupBy(*version).agg(F.count(F.lit(1)).alias("_payloads"))
    first_size = F.first("value_count").over(Window.partitionBy(*feature).orderBy("month"))
    return (
        months.withColumn("_first", first_size)
        .join(furthest, [*feature, "month"], "left")
        .join(totals, version)
        .select(
            *feature,
            "month",
            "value_count",
            (1 - F.col("value_count") / F.col("_payloads")).alias("missing_share"),
            "value_mean",
            F.coalesce(F.col("_furthest") / F.col("value_count") / F.col("_first"), F.lit(0.0)).alias("drift"),
        )
    )
