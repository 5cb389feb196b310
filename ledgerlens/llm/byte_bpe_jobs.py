"""Token ids of the documents table, and the round trip back to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import decode_ids, encode_texts
from ledgerlens.sources.tables import table_path


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens, a digest of their ids, and one of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return decode_ids(encode_texts(docs)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256")
    )
