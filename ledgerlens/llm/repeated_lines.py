"""Lines that repeat across documents, found by a sorted scan of line hashes.

The hashes of all lines are range-partitioned and sorted by hash, document and
position, so the places of one line follow each other. A stream over them
decides which lines go, and the answer comes back as one compressed bitmap per
document; texts are never shuffled to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches, numbers, run_starts, whole_groups
from ledgerlens.llm.words import WHITE_SPACE, split_words
from ledgerlens.session import checkpoint_root, job_folder


def line_bitmaps(
    docs: DataFrame,
    least_documents: int = 10,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Which lines each document keeps, as a bitmap, for documents that lose any.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased; an empty key never repeats. Keys found in at least
    ``least_documents`` documents lose all their lines or, with ``keep_first``,
    all but the first by document id and position. Returns doc_id, text_hash
    (together they name rows of ``docs``), n_dropped and bitmap: zlib-packed
    bits, line 0 in the highest bit of the first byte, 1 for a line that stays.
    Every row counts as a document; a null text is an empty line.
    """
    checkpoint_root(docs.sparkSession)
    keys = f"{job_folder(docs.sparkSession, 'lines')}/keys"
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    place = ["line", "doc_id", "text_hash", "position"]
    map_batches(texts, _line_keys, _LINES).write.parquet(keys)  # read twice: to find the ranges, and to fill them
    lines = docs.sparkSession.read.parquet(keys).repartitionByRange(*place).sortWithinPartitions(*place).checkpoint()
    dropped = lines.mapInArrow(
        _dropper(_spread_lines(lines), least_documents, keep_first),
        "doc_id long, text_hash long, n_lines int, position int",
    )
    packed = dropped.groupBy("doc_id", "text_hash").agg(
        F.any_value("n_lines").alias("n_lines"), F.collect_set("position").alias("positions")
    )
    return map_batches(packed, _pack, "doc_id long, text_hash long, n_dropped long, bitmap binary")


def drop_repeated_lines(
    docs: DataFrame,
    least_documents: int = 10,
    keep_first: bool = False,
    whole_from: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with their repeated lines removed.

    The text column holds the lines that stay, joined by line breaks (a null
    text comes back empty); n_lines and n_dropped count the lines before and
    those removed. Other columns are unchanged, except that ones already called
    n_lines or n_dropped are replaced. See ``line_bitmaps`` for which lines go.
    With ``whole_from``, a text that would lose this share of its characters or
    more stays whole: it is a copy of others, to be judged as one, and not a text
    of its own with lines that others have too.
    """
    bitmaps = line_bitmaps(docs, least_documents, keep_first, id_column, text_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped", text_column)]
    rows = docs.select(F.struct(F.col(id_column).alias("id"), *others).alias("row"), text.alias("text"))
    same = F.col("row.id").cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = rows.join(bitmaps, same, "left").select("row", "text", "bitmap")
    cleaned = map_batches(
        joined, _cleaner(whole_from), f"row {joined.schema['row'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    )
    kept = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c in (*others, text_column)]
    return cleaned.select(*kept, "n_lines", "n_dropped")


_LINES = "line long, doc_id long, text_hash long, position int, n_lines int, new_document boolean"


def _line_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per line with a key; ``new_document`` marks a key's first line in its document."""
    parts = []
    for words in split_words(batch["text"], WHITE_SPACE, lower=True):
        begins, ends, text = words.lines()
        counts = np.bincount(text, minlength=words.n_texts)
        position = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        first, last = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
        some = last > first
        key = words.hashes_between(words.starts[first[some]], words.ends[last[some] - 1]).view(np.int64)
        text = text[some]
        order = np.lexsort((key, text))
        new = np.ones(len(key), dtype=bool)
        new[order[1:]] = (key[order[1:]] != key[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        parts.append((key, text + words.first, position[some], counts[text], new))
    key, row, position, n_lines, new = (np.concatenate(c) for c in zip(*parts))
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key), batch["doc_id"].take(rows), batch["text_hash"].take(rows),
            pa.array(position.astype(np.int32)), pa.array(n_lines.astype(np.int32)), pa.array(new),
        ],
        names=["line", "doc_id", "text_hash", "position", "n_lines", "new_document"],
    )


def _spread_lines(lines: DataFrame) -> dict[int, tuple[int, int]]:
    """Documents and first task of each line whose places lie in several tasks.

    Only the line at a task's end can go on in the next task, so there are
    fewer such lines than tasks.
    """
    lines = lines.select("line", "new_document", F.spark_partition_id().alias("task"))
    ends = lines.groupBy("task").agg(F.min("line").alias("low"), F.max("line").alias("high")).collect()
    lows = {row.low for row in ends}
    spread = [row.high for row in ends if row.high in lows and row.low != row.high] + [
        row.low for row in ends if row.low == row.high
    ]
    counts = (
        lines.where(F.col("line").isin(spread))
        .groupBy("line")
        .agg(F.count_if("new_document").alias("documents"), F.min("task").alias("task"))
    )
    return {row.line: (row.documents, row.task) for row in counts.collect()} if spread else {}


def _dropper(spread: dict[int, tuple[int, int]], least_documents: int, keep_first: bool):
    """The stream over one task's sorted places that yields the places to drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for table in whole_groups(batches, ["line"]):
            starts = run_starts(table, ["line"])
            documents = np.add.reduceat(numbers(table["new_document"]).astype(np.int64), starts)
            begun = np.zeros(len(starts), dtype=bool)
            if spread:
                for k, line in enumerate(numbers(table["line"])[starts].tolist()):
                    if line in spread:
                        documents[k], begun[k] = spread[line][0], spread[line][1] < task
            drop = np.repeat(documents >= least_documents, np.diff(np.append(starts, table.num_rows)))
            if keep_first:
                drop[starts] &= begun
            dropped = table.select(["doc_id", "text_hash", "n_lines", "position"]).filter(pa.array(drop))
            yield from dropped.to_batches()

    return run


def _pack(batch: pa.RecordBatch) -> pa.RecordBatch:
    bounds = np.concatenate([[0], np.cumsum(batch["positions"].value_lengths().to_numpy())])
    dropped = batch["positions"].flatten().to_numpy()
    bitmaps = []
    for n, i, j in zip(numbers(batch["n_lines"]), bounds[:-1], bounds[1:]):
        keep = np.ones(n, dtype=np.uint8)
        keep[dropped[i:j]] = 0
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["text_hash"], pa.array(np.diff(bounds)), pa.array(bitmaps, pa.binary())],
        names=["doc_id", "text_hash", "n_dropped", "bitmap"],
    )


def kept_lines(text: str, bitmap: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, the lines before, and those dropped."""
    if bitmap is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines)).tolist()
    stay = [line for line, kept in zip(lines, keep) if kept]
    return "\n".join(stay), len(lines), len(lines) - len(stay)


def _cleaner(whole_from: float | None) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, bitmap in zip(batch["text"].to_pylist(), batch["bitmap"].to_pylist()):
            left, before, dropped = kept_lines(text, bitmap)
            copy = whole_from is not None and dropped and len(text) - len(left) >= whole_from * len(text)
            rows.append((text, before, 0) if copy else (left, before, dropped))
        text, before, dropped = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(text, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            names=["row", "text", "n_lines", "n_dropped"],
        )

    return clean
