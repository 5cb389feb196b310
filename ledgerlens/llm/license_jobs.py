"""Licence notices in the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.sources.tables import table_path


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and covered notices of every document."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
