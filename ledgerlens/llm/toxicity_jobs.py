"""Toxicity of the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.toxicity import toxicity_grades
from ledgerlens.sources.tables import table_path


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and a toxic flag for every document, learnt from the labels table."""
    return toxicity_grades(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels"))
    )
