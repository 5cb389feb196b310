"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each.

Each group of rows has its own tree, and the groups' roots have one above them.
Only every few levels of a tree are written; a proof needs all levels, so those
between are computed again from the stored ones, a small subtree at a time, and
forgotten. A text is hashed once and never shuffled.

A digest is the SHA-256 of its inputs one after the other, in lower-case
hexadecimal, and digests are hashed as that text.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import lists_of, map_batches, run_starts
from ledgerlens.session import job_folder

#: Nodes under one parent, and levels from one stored level to the next.
FAN_OUT = 3
STORED_EVERY = 4
_PATH = "ARRAY<STRUCT<left: STRING, right: STRING>>"


@dataclass(frozen=True)
class Manifest:
    """Where the stored levels lie; ``root`` is None for a dataset without rows.

    Level tables hold tree, position and digest of each node; the lowest also
    the row's id. ``n_levels`` are those of the groups' trees, ``n_top_levels``
    those of the tree over the groups.
    """

    folder: str
    n_levels: int
    n_top_levels: int
    root: str | None


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or a dash for null."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def build_manifest(rows: DataFrame, columns: list[str], group_column: str = "source", id_column: str = "doc_id") -> Manifest:
    """Hash every row and build the tree over each group's rows, by ascending id.

    Groups are ordered by name, those without first. Rows that share an id are
    ordered by digest, ids that are null come first.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, "manifest")
    group = F.col(group_column).cast("string")
    rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # keeps null groups first, and apart from empty names
        F.col(id_column).cast("long").alias("id"),
        row_digest(*columns).alias("digest"),
    ).write.parquet(f"{folder}/rows")
    leaves = _numbered(spark.read.parquet(f"{folder}/rows"), ["tree", "id", "digest"])
    n_levels = _write_levels(leaves, folder)
    roots = _level(spark, folder, n_levels - 1).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    n_top_levels = _write_levels(_numbered(roots, ["tree", "id"]), f"{folder}/top")
    root = _level(spark, f"{folder}/top", n_top_levels - 1).select("digest").first()
    return Manifest(folder, n_levels, n_top_levels, root.digest if root else None)


def verify_rows(
    spark: SparkSession, manifest: Manifest, rows: DataFrame, columns: list[str], id_column: str = "doc_id"
) -> DataFrame:
    """Check received ``rows`` against the manifest, each by its proof.

    Returns one row per row of the manifest: id, leaf (its digest there),
    subroot (of its group), root, proof (the siblings from the leaf to the root:
    an array of structs left and right, the digests on either side), folded_root
    (the root that the received row and the proof lead to) and verified. A row
    that wasn't received has neither folded_root nor verification; of several
    received rows with one id, the one with the smallest digest counts.
    """
    received = rows.groupBy(F.col(id_column).cast("long").alias("received_id")).agg(F.min(row_digest(*columns)).alias("received"))
    top = spark.sql(f"SELECT '' AS tree, 0L AS position, CAST(array() AS {_PATH}) AS path, CAST(NULL AS STRING) AS subroot")
    groups = _paths(f"{manifest.folder}/top", manifest.n_top_levels, _level(spark, f"{manifest.folder}/top", 0), top)
    groups = groups.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"))
    leaves = _level(spark, manifest.folder, 0)
    leaves = leaves.join(received, leaves["id"].eqNullSafe(received["received_id"]), "left").drop("received_id")
    folded = F.aggregate("path", F.col("received"), lambda digest, at: F.sha2(F.concat(at["left"], digest, at["right"]), 256))
    return (
        _paths(manifest.folder, manifest.n_levels, leaves, groups)
        .select("id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), F.col("path").alias("proof"), folded.alias("folded_root"))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )


def _level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/level-{level}")


def _write_levels(nodes: DataFrame, folder: str) -> int:
    """Write every fourth level of each tree, up to its root; returns how many were written."""
    for level in count():
        nodes.write.parquet(f"{folder}/level-{level}")
        nodes = _level(nodes.sparkSession, folder, level)
        if nodes.where("position > 0").isEmpty():
            return level + 1
        nodes = map_batches(_subtrees(nodes), _tops, "tree string, position long, digest string")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes below each node of the next stored level, at most 81, in order."""
    others = [c for c in nodes.columns if c not in ("tree", "position")]
    above = F.expr(f"position div {FAN_OUT**STORED_EVERY}").alias("position")
    return nodes.groupBy("tree", above).agg(F.sort_array(F.collect_list(F.struct("position", *others))).alias("nodes"))


def _levels(digests: list[str], position: int) -> list[list[str]]:
    """All levels of a subtree, from its nodes to its top, which stands at ``position``.

    One node alone is the tree's root, unless other subtrees lie to its left.
    """
    levels = [digests]
    while len(levels) <= STORED_EVERY and (position or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(below), FAN_OUT)])
    return levels


def _tops(batch: pa.RecordBatch) -> pa.RecordBatch:
    nodes = [[node["digest"] for node in below] for below in batch["nodes"].to_pylist()]
    tops = [_levels(below, position)[-1][0] for below, position in zip(nodes, batch["position"].to_pylist())]
    return pa.RecordBatch.from_arrays([batch["tree"], batch["position"], pa.array(tops, pa.string())], names=["tree", "position", "digest"])


def _siblings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per node of each subtree, with its siblings on the levels inside."""
    left, right, ends = [], [], [0]
    sizes = batch["nodes"].value_lengths().to_numpy()
    nodes = batch["nodes"].flatten()
    digests = nodes.field("digest").to_pylist()
    for end, size, position in zip(np.cumsum(sizes).tolist(), sizes.tolist(), batch["position"].to_pylist()):
        levels = _levels(digests[end - size : end], position)
        for i in range(size):
            for level in levels[:-1]:
                run = i - i % FAN_OUT
                left.append("".join(level[run:i]))
                right.append("".join(level[i + 1 : run + FAN_OUT]))
                i //= FAN_OUT
            ends.append(len(left))
    siblings = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
    row = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
    return pa.RecordBatch.from_arrays(
        [batch["tree"].take(row), nodes, lists_of(np.array(ends), siblings), batch["path"].take(row), batch["subroot"].take(row)],
        names=["tree", "node", "siblings", "path", "subroot"],
    )


def _paths(folder: str, n_levels: int, lowest: DataFrame, above: DataFrame) -> DataFrame:
    """Adds to each node of the lowest level the siblings on its way up: ``path``.

    ``above`` holds, per tree, position 0, the path on from the tree's root and
    its digest, subroot. Goes down from there one stored level at a time.
    """
    for level in range(n_levels - 1, -1, -1):
        trees = _subtrees(lowest if level == 0 else _level(lowest.sparkSession, folder, level))
        node = trees.schema["nodes"].dataType.elementType.simpleString()
        below = map_batches(
            trees.join(above, ["tree", "position"]), _siblings, f"tree string, node {node}, siblings {_PATH}, path {_PATH}, subroot string"
        )
        above = below.select("tree", "node.*", F.concat("siblings", "path").alias("path"), "subroot")
    return above


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's position in its tree, counted over sorted partitions.

    A tree that begins in one partition goes on in the next, so all that a
    partition has to know of the others is how many nodes of its first tree they hold.
    """
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    counts = placed.groupBy(F.spark_partition_id().alias("task"), "tree").count()
    ends = counts.groupBy("task").agg(F.min("tree").alias("first"), F.max("tree").alias("last"), F.max_by("count", "tree").alias("in_last"))
    before, carried, tree = {}, 0, None
    for row in ends.orderBy("task").collect():  # one row per partition
        before[row.task] = carried if row.first == tree else 0
        carried = row.in_last + (before[row.task] if row.first == row.last else 0)
        tree = row.last
    return placed.mapInArrow(_counter(before), f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in placed.schema)}, position long")


def _counter(before: dict[int, int]):
    def run(batches):
        tree, held = None, before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = run_starts(pa.Table.from_batches([batch]), ["tree"])
            position = np.arange(batch.num_rows)
            position -= np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
            if tree is None or batch["tree"][0].as_py() == tree:
                position[: starts[1] if len(starts) > 1 else None] += held
            tree, held = batch["tree"][-1].as_py(), int(position[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position)], names=[*batch.schema.names, "position"])

    return run
