"""Packing documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import Encoder, read_ranks

#: Sequences that are filled side by side. Of these, at most one stays partly empty.
OPEN_SEQUENCES = 1024


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 2048,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and pack documents into sequences of at most ``capacity`` tokens.

    A document is its text's token ids followed by ``end_id``; a null text is
    empty, and each row is a document of its own. A piece of n tokens costs
    n + quadratic * n^2, as attention stays within a document. Longest first,
    each document goes to the cheapest sequence that has room for it; one that
    fits nowhere whole is cut to fill what room is left. Returns one row per
    piece: doc_id, start (tokens of the document before it), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id, offset
    (its place in the sequence) and cost (of the piece). Each task packs its
    own partition, so nothing is shuffled.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        held_ids: list[int | None] = []
        held: list[bytes] = []
        size, sequence = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                held_ids.append(doc_id)
                held.append(encoder.ids(text or "") + end)
                size += len(held[-1]) // 4
                if size >= capacity * OPEN_SEQUENCES:
                    yield _pieces(held_ids, held, capacity, quadratic, sequence)
                    sequence += -(-size // capacity)
                    held_ids, held, size = [], [], 0
        if held:
            yield _pieces(held_ids, held, capacity, quadratic, sequence)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double",
    )


def balance(lengths: np.ndarray, capacity: int, quadratic: float) -> np.ndarray:
    """Place documents of these lengths; rows: document, start, length, sequence, offset.

    The sequences are as few as can hold all tokens.
    """
    n_sequences = -(-int(lengths.sum()) // capacity)
    pieces = []
    whole = lengths // capacity
    own = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces.append(np.stack([own, nth * capacity, np.full(len(own), capacity), np.arange(len(own)), np.zeros(len(own), int)]))
    room = np.full(n_sequences - len(own), capacity)
    cost = np.zeros(len(room))
    rest = lengths % capacity
    placed = []
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left:
            to = int(np.where(room >= left, cost, np.inf).argmin())
            if room[to] < left:  # fits nowhere: fill the cheapest that has any room
                to = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(left, int(room[to]))
            placed.append((doc, start, length, len(own) + to, capacity - int(room[to])))
            room[to] -= length
            cost[to] += length + quadratic * length * length
            start, left = start + length, left - length
    if placed:
        pieces.append(np.array(placed).T)
    return np.concatenate(pieces, axis=1)


def _pieces(doc_ids: list, ids: list[bytes], capacity: int, quadratic: float, sequence: int) -> pa.RecordBatch:
    lengths = np.array([len(x) // 4 for x in ids])
    doc, start, length, own, offset = balance(lengths, capacity, quadratic)
    cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
            pa.array(cut, pa.binary()), pa.array(lengths[doc]), pa.array(own + sequence), pa.array(offset),
            pa.array(length + quadratic * length.astype(float) ** 2),
        ],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "cost"],
    )
