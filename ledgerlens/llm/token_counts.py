"""Token counts per section of a text, from one encoding of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.tokens import Encoder, read_ranks

#: To which section a token goes that crosses a boundary: the one that holds its
#: first character, its last, or more of its characters (if equal, the earlier).
RULES = ("first", "last", "most")


def section_tokens(
    docs: DataFrame,
    rule: str = "most",
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sections_column: str | None = None,
) -> DataFrame:
    """How many tokens of each text fall into each of its sections.

    ``sections_column`` holds an array of structs (name, start, end) of
    character positions, in any order and free to overlap or leave gaps; without
    it, each line is a section named by its number, with the line break that
    ends it. A text is encoded once, whole, and its tokens' character spans are
    joined with the sections; ``rule`` says where a token goes that crosses a
    boundary (see RULES). Returns doc_id, section, start, end, n_tokens and
    doc_tokens. Over sections that cover a text without overlap, n_tokens adds
    up to doc_tokens. A null text is empty; a row without sections returns none.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    columns = [F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")]
    if sections_column:
        columns.append(
            F.transform(
                F.coalesce(sections_column, F.array()),
                lambda s: F.struct(s["name"].cast("string").alias("name"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end")),
            ).alias("sections")
        )
    held: dict[str, Encoder] = {}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = held.get("encoder") or held.setdefault("encoder", Encoder(ranks.value))
        given = batch["sections"].to_pylist() if sections_column else None
        parts = []
        for i, text in enumerate(batch["text"].to_pylist()):
            if given is None:
                ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
                ends[-1] -= 1
                begins, names = np.append(0, ends[:-1]), range(len(ends))
            else:
                names = [s["name"] for s in given[i]]
                begins = np.array([s["start"] for s in given[i]], dtype=np.int64)
                ends = np.array([s["end"] for s in given[i]], dtype=np.int64)
            ids = np.frombuffer(encoder.ids(text), dtype="<u4")
            counts = tokens_between(*encoder.char_spans(text, ids), begins, ends, rule)
            parts.append((np.full(len(begins), i), list(map(str, names)), begins, ends, counts, np.full(len(begins), len(ids))))
        row, names, *rest = zip(*parts)
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(pa.array(np.concatenate(row))),
                pa.array([n for some in names for n in some], pa.string()),
                *[pa.array(np.concatenate(c).astype(np.int64)) for c in rest],
            ],
            names=["doc_id", "section", "start", "end", "n_tokens", "doc_tokens"],
        )

    return map_batches(
        docs.select(*columns), count, "doc_id long, section string, start long, end long, n_tokens long, doc_tokens long"
    )


def tokens_between(
    first: np.ndarray, last: np.ndarray, begins: np.ndarray, ends: np.ndarray, rule: str
) -> np.ndarray:
    """Tokens of each section. Spans and sections are half-open and tokens in order.

    Each rule gives every token one place on the line; a section has the tokens
    placed from its begin to its end.
    """
    place = {"first": 2 * first, "last": 2 * (last - 1), "most": first + last - 1}[rule]
    return np.searchsorted(place, 2 * ends) - np.searchsorted(place, 2 * begins)
