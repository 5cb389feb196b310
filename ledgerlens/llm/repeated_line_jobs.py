"""Repeated-line removal over the documents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.repeated_lines import drop_repeated_lines
from ledgerlens.sources.tables import table_path


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, those dropped for being in 10 documents or more, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, least_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )
