"""Warehouse tables in a relational database over JDBC.

The load can deliver its accepted rows to a database instead of (or as
well as) Parquet tables. Rows are inserted in batches of ``batch_size``
(1,000 by default) per statement; each Spark partition opens one
connection, so ``max_connections`` caps the partitions written at once.
For a PostgreSQL target with JSONB columns pass
``stringtype=unspecified`` in the properties so JSON text is accepted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.warehouse_schema import WAREHOUSE


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    mode: str = "append",
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Insert ``df`` into ``table`` at ``url``."""
    if max_connections is not None:
        df = df.coalesce(max_connections)
    (
        df.write.mode(mode)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def export_warehouse(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    *,
    batch_size: int = 1000,
) -> None:
    """Append the five warehouse tables to a database, parents first.

    ``tables`` maps warehouse table names (``dim_customer_profiles``, ...) to
    conformed rows; absent tables are skipped.
    """
    for t in WAREHOUSE:
        if t.name in tables:
            write_jdbc(tables[t.name], url, t.name, properties, batch_size=batch_size)
