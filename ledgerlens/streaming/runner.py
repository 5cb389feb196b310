"""Running streaming queries so that restarts neither lose nor repeat rows.

* The source is a landing folder of Parquet files read with the declared
  schema; each row carries its arrival position ``(file, row)``.
* Every query has a checkpoint folder; Spark records which files each
  micro-batch read before writing its output.
* Each micro-batch writes its output under ``batch_id=<n>`` with dynamic
  partition overwrite, so a batch replayed after a failure replaces its
  own earlier, partial output and nothing else.
* ``availableNow`` processes everything that has landed, in as many
  micro-batches as the file limit gives, then stops; run again later to
  pick up new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import arrival_position, raw_schema

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession,
    pattern: str,
    table: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """A stream over Parquet files matching ``pattern``, with arrival order.

    Files are picked up oldest first, at most ``max_files_per_trigger`` in one
    micro-batch, so a large backlog becomes many batches. Within the stream a
    row's position is ``_arrival = (file path, row index)``.
    """
    reader = spark.readStream.schema(raw_schema(table)).option("latestFirst", False)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern).withColumn("_arrival", arrival_position())


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a replay.

    Below that, rows are partitioned by the columns named in ``partitions``.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def run_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``process`` on every micro-batch of what has landed, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep stream state in RocksDB instead of the heap, unless the session names another store."""
    if spark.conf.get(STATE_STORE, HEAP_STORE) == HEAP_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)


def read_batches(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All batch outputs under ``path``; empty (shaped like ``like``) if none ran."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], like.schema).withColumn("batch_id", F.lit(0).cast("long"))


def run_update_aggregation(
    aggregated: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Run a streaming aggregation in update mode; return the final result.

    Each micro-batch writes the groups it changed. The result is, per key,
    the row of the latest batch that changed it, which is that group's
    final value. State lives in the checkpoint, so a late row updates its
    group however late it arrives. Unless the session names another store,
    executors keep state in RocksDB, on disk instead of in their heap.
    """
    spark = aggregated.sparkSession
    keep_state_on_disk(spark)
    updates = f"{folder}/updates"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    run_to_end(aggregated, process, f"{folder}/checkpoint", "update")
    value_cols = [c for c in aggregated.columns if c not in keys]
    written = read_batches(spark, updates, aggregated)
    latest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
