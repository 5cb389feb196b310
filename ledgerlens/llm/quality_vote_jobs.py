"""Quality of the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.quality import score_quality
from ledgerlens.sources.tables import table_path


def run_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, votes and the probability of being good for every document."""
    return score_quality(spark.read.parquet(table_path(data_dir, "documents")))
