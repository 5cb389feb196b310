"""Feature payloads of predictions as rows and key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.features import is_json_object, json_object_entries
from ledgerlens.operators.cleaning import normalize_features


def explode_features(predictions: DataFrame) -> DataFrame:
    """One row per prediction and top-level feature key of its payload.

    Only payloads that normalize to a JSON object take part. ``value_json``
    is the key's value as JSON text.
    """
    normalized = normalize_features(predictions).filter(is_json_object("features_json"))
    return normalized.select(
        "prediction_id", F.explode(json_object_entries("features_json")).alias("feature_key", "v")
    ).select("prediction_id", "feature_key", F.to_json("v").alias("value_json"))


def feature_key_frequency(predictions: DataFrame) -> DataFrame:
    """Per top-level key: payloads holding it, and those where it is set."""
    entries = explode_features(predictions)
    return entries.groupBy("feature_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("value_json") != "null", 1).otherwise(0)).cast("long").alias(
            "non_null_count"
        ),
    )
