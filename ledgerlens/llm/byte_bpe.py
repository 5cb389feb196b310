"""Byte-level BPE in linear time: encoding by longest matches that are taken back where they don't fit.

A sequence of tokens is what merging byte pairs would give if, and only if, it
is so for every two tokens next to each other. So a text needs no merging: an
Aho-Corasick automaton finds the longest token at each place, and the encoder
goes forward with it as long as each token fits the one before, trying shorter
ones where it doesn't. Whether two tokens fit is worked out once and remembered.
"""

from __future__ import annotations

from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.ranks import SPLIT_PATTERN, WordMemory, read_ranks, tokens_by_rank

_PAIRS_HELD = 1_000_000


class PieceEncoder:
    """Token ids of single pieces of text, such as a word, which no token crosses.

    Bytes are handled as the Latin-1 characters of the same numbers, because the
    automaton works on text.
    """

    def __init__(self, ranks: bytes) -> None:
        self.tokens = [token.decode("latin-1") for token in tokens_by_rank(ranks)]
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.sizes = [*map(len, self.tokens), 0]
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.fitting: dict[int, bool] = {}
        self.edges = cache(self._edges)
        self.shorter = cache(self._shorter)

    def _edges(self, token: int) -> tuple[list[tuple[str, int]], list[tuple[str, int]]] | None:
        """How a token's first and last part grow while its bytes are merged.

        Each part comes with the rank of the merge that ends it, the whole token
        with a rank above all. None if merging gives something else than the token.
        """
        never = len(self.ranks)
        parts = list(self.tokens[token])
        first, last = [], []
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == never:
                return None
            at = joined.index(lowest)
            if at == 0:
                first.append((parts[0], lowest))
            if at == len(parts) - 2:
                last.append((parts[-1], lowest))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (parts[0], never)], [*last, (parts[0], never)]

    def fits(self, before: int, token: int) -> bool:
        """Whether two tokens next to each other stay apart while bytes are merged.

        They don't if, at some time, joining the parts that touch comes before
        whatever merge ends one of them. ``before`` is -1 at a piece's start.
        """
        left, right = self.edges(before) if before >= 0 else True, self.edges(token)
        if left is None or right is None or before < 0:
            return left is not None and right is not None
        never = len(self.ranks)
        growing, following = iter(left[1]), iter(right[0])
        (a, a_ends), (b, b_ends) = next(growing), next(following)
        while True:
            joined = self.ranks.get(a + b, never)
            if joined < a_ends and joined <= b_ends and joined < never:
                return False
            if a_ends == b_ends == never:
                return True
            if a_ends <= b_ends:  # of equal merges, the left one comes first
                a, a_ends = next(growing)
            else:
                b, b_ends = next(following)

    def _shorter(self, token: int) -> int:
        """The longest token that begins this one, or -1."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)

    def encode(self, piece: str) -> bytes:
        """The piece's token ids as little-endian unsigned 32-bit numbers."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        sizes, fitting, n = self.sizes, self.fitting, len(data)
        if len(fitting) >= _PAIRS_HELD:
            fitting.clear()
        longest = [-1] * (n + 1)
        for last, token in self.automaton.iter(data):  # of tokens that begin at one place, the longest ends last
            longest[last + 1 - sizes[token]] = token
        dead = bytearray(n + 1)  # places at which no token can end
        out: list[int] = []
        at, token, before = 0, longest[0], -1
        while at < n:
            while token >= 0:
                if not dead[at + sizes[token]]:
                    pair = (before << 32) + token
                    fit = fitting.get(pair)
                    if fit is None:
                        fit = fitting[pair] = self.fits(before, token)
                    if fit:
                        break
                token = self.shorter(token)
            if token >= 0:
                out.append(token)
                at += sizes[token]
                before, token = token, longest[at]
            else:
                dead[at] = 1
                out.pop()
                at -= sizes[before]
                token, before = self.shorter(before), out[-1] if out else -1
        return array("I", out).tobytes()


@cache
def unlike_letters() -> dict[int, str]:
    """Characters that ``regex`` and ``tiktoken`` put in different classes, each with one that both treat alike.

    The two libraries follow different versions of Unicode, and newer versions
    know more letters and digits.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    theirs, ours = [], []
    for pattern in (r"\p{L}+", r"\p{N}+"):
        probe = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        theirs.append(set(bytes(probe.encode_ordinary(every)).decode()))
        ours.append(set("".join(regex.findall(pattern, every))))
    unlike = (theirs[0] ^ ours[0]) | (theirs[1] ^ ours[1])
    return {ord(c): "a" if c in theirs[0] else "1" if c in theirs[1] else "!" for c in unlike}


class TextEncoder(WordMemory):
    """Token ids of whole texts, each match of the vocabulary's split pattern encoded by itself."""

    def __init__(self, ranks: bytes, unlike: dict[int, str]) -> None:
        super().__init__()
        self.pieces = PieceEncoder(ranks)
        self.unlike = unlike
        self.split = regex.compile(SPLIT_PATTERN)

    def whole(self, text: str) -> bytes:
        if text.isascii() or self.unlike.keys().isdisjoint(map(ord, text)):
            return b"".join(map(self.pieces.encode, self.split.findall(text)))
        alike = self.split.finditer(text.translate(self.unlike))
        return b"".join(self.pieces.encode(text[m.start() : m.end()]) for m in alike)


def encode_texts(
    docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every text: doc_id, ids (binary, little-endian unsigned 32-bit) and n_tokens.

    A null text is empty and has no tokens; each row gives a row, repeated ones
    too. Strings that name special tokens are ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast((read_ranks(tokenizer_dir), unlike_letters()))
    held: list[TextEncoder] = []

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(TextEncoder(*ranks.value))
        ids = [held[0].ids(text) for text in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
            names=["doc_id", "ids", "n_tokens"],
        )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return map_batches(texts, encode, "doc_id long, ids binary, n_tokens long")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The bytes that token ids stand for: adds ``data`` to rows of ``encode_texts``.

    The bytes of any run of ids are defined, even if a character is cut in two;
    null ids give no bytes. An id outside the vocabulary is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    held: list[list[bytes]] = []

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(tokens_by_rank(ranks.value))
        token = held[0].__getitem__
        data = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in batch["ids"].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=[*batch.schema.names, "data"])

    rows = encoded.select("doc_id", "ids", "n_tokens")
    return map_batches(rows, decode, "doc_id long, ids binary, n_tokens long, data binary")
