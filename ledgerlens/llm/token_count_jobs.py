"""Token counts per line of the documents table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.token_counts import section_tokens
from ledgerlens.sources.tables import table_path


def run_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across lines goes where most of it lies."""
    return section_tokens(spark.read.parquet(table_path(data_dir, "documents")), rule="most")
