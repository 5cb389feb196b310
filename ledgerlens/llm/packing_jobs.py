"""Training sequences packed from the documents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packing import pack_documents
from ledgerlens.sources.tables import table_path


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a sequence of 2048 tokens and a checksum of its ids."""
    return with_checksums(pack_documents(spark.read.parquet(table_path(data_dir, "documents")), capacity=2048))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their token ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cost"
    )
