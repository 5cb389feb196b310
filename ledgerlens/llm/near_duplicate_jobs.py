"""Near-duplicate groups of the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.sources.tables import table_path


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of texts that share 85% of their shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), percent=85)
