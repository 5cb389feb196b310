"""Encoding texts with a byte-level BPE vocabulary and its special token, inside Spark tasks."""

from __future__ import annotations

import re

import numpy as np
import tiktoken

from ledgerlens.llm.byte_bpe import PieceEncoder
from ledgerlens.llm.ranks import SPLIT_PATTERN, WordMemory, read_ranks, tokens_by_rank

__all__ = ["END_OF_TEXT", "Encoder", "read_ranks"]

END_OF_TEXT = "<|endoftext|>"
#: White space of this length or more is cut off and encoded by itself: the
#: library's pattern search runs out of memory at about a million characters.
_LONG_RUN = re.compile(r"\s{10000,}")


class Encoder(WordMemory):
    """Token ids of whole texts, and the characters each token covers."""

    def __init__(self, ranks: bytes) -> None:
        super().__init__()
        tokens = tokens_by_rank(ranks)
        self.ranks = ranks
        self.pieces: PieceEncoder | None = None
        self.encoding = tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={END_OF_TEXT: len(tokens)}
        )
        self.sizes = np.array([*map(len, tokens), len(END_OF_TEXT)], dtype=np.int64)

    def whole(self, text: str) -> bytes:
        parts, at = [], 0
        for run in _LONG_RUN.finditer(text) if len(text) >= 10_000 else ():
            # The pattern leaves a run's last character to what follows it.
            end = run.end() - (run.end() < len(text))
            self.pieces = self.pieces or PieceEncoder(self.ranks)
            parts += [self._plain(text[at : run.start()]), self.pieces.encode(text[run.start() : end])]
            at = end
        return b"".join([*parts, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def char_spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character of each token.

        Tokens that hold parts of one character all cover it.
        """
        ends = np.cumsum(self.sizes[ids])
        begins = ends - self.sizes[ids]
        if text.isascii():
            return begins, ends
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        return char[begins], char[ends - 1] + 1
