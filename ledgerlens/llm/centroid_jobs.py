"""Clusters of the embeddings table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.centroids import cluster_vectors
from ledgerlens.sources.tables import table_path


def run_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector with its cluster of eight, its distance, and the quality of the clustering."""
    return cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), n_clusters=8, n_rounds=10, size=64)
