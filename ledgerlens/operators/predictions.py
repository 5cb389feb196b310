"""Analytics of stored model predictions: decisions, AUC, calibration, drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import month_start
from ledgerlens.functions.columns import clean_double, parse_ymd_strict
from ledgerlens.operators.quantiles import running_totals

POSITIVE_OUTCOMES = ("fraud", "defaulted")
NEGATIVE_OUTCOMES = ("legitimate", "repaid")


def outcome_matrix(df: DataFrame) -> DataFrame:
    """Per model version: predictions by business decision and known outcome.

    ``share`` divides each cell by the kept rows of its model version; the
    per-version totals are a window over the aggregated cells only.
    """
    kept = df.filter(
        F.col("model_version").isNotNull()
        & F.col("business_decision").isNotNull()
        & F.col("actual_outcome").isNotNull()
    )
    cells = kept.groupBy("model_version", "business_decision", "actual_outcome").agg(
        F.count(F.lit(1)).alias("predictions")
    )
    total = F.sum("predictions").over(Window.partitionBy("model_version"))
    return cells.withColumn("share", F.col("predictions") / total)


def score_auc(df: DataFrame, keys: Sequence[str] = ("model_version",)) -> DataFrame:
    """Per group of ``keys``: ROC AUC of the models' score against the known outcome.

    The score is ``fraud_probability`` for fraud models and ``risk_score``
    for credit models. AUC is the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half. Rows are first
    counted per group and distinct score (map-side combined); the count
    of negatives below each score is a bucketed running sum over those
    distinct scores (``running_totals``), so no group is held in one task.
    """
    score = F.when(F.col("prediction_type") == "fraud", clean_double("fraud_probability")).when(
        F.col("prediction_type") == "credit_default", clean_double("risk_score")
    )
    outcome = F.col("actual_outcome")
    labelled = df.select(
        *keys,
        score.alias("score"),
        F.when(outcome.isin(*POSITIVE_OUTCOMES), 1)
        .when(outcome.isin(*NEGATIVE_OUTCOMES), 0)
        .alias("label"),
    ).filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    per_score = labelled.groupBy(*keys, "score").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    )
    with_running, _ = running_totals(per_score, keys, "score", "neg")
    wins = with_running.withColumn("neg_below", F.col("_cum") - F.col("neg")).withColumn(
        "wins", F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    )
    return wins.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.try_divide(F.sum("wins"), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"),
    )


def calibration(df: DataFrame) -> DataFrame:
    """Per fraud model version and probability decile: mean predicted vs observed."""
    p = clean_double("fraud_probability")
    kept = df.filter(
        (F.col("prediction_type") == "fraud")
        & p.isNotNull()
        & F.col("actual_outcome").isin("fraud", "legitimate")
    )
    decile = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    return kept.groupBy("model_version", decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.when(F.col("actual_outcome") == "fraud", 1.0).otherwise(0.0)).alias(
            "observed_rate"
        ),
    )


def version_drift(df: DataFrame) -> DataFrame:
    """Per model version and month: volume, mean scores and decline share."""
    dated = df.withColumn("_date", parse_ymd_strict("prediction_date", "prediction_date")).filter(
        F.col("_date").isNotNull()
    )
    return dated.groupBy("model_version", month_start(F.col("_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(clean_double("risk_score")).alias("mean_risk_score"),
        F.avg(clean_double("fraud_probability")).alias("mean_fraud_probability"),
        F.avg(F.when(F.col("business_decision") == "decline", 1.0).otherwise(0.0)).alias(
            "decline_share"
        ),
    )
