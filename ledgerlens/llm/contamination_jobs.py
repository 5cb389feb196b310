"""Benchmark items found in the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.contamination import contaminated
from ledgerlens.sources.tables import table_path


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item at least 80% of which it holds."""
    return contaminated(
        spark.read.parquet(table_path(data_dir, "documents")),
        spark.read.parquet(table_path(data_dir, "benchmark")),
        least_share=0.8,
    )
