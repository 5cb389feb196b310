"""Main texts of the pages table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.sources.tables import table_path


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
