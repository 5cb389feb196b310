"""The vocabulary file of a byte-level BPE, and the memory of words already encoded with it."""

from __future__ import annotations

import base64
import os
import re

#: How the vocabulary cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r" \s|\s ")
_WORDS_HELD = 1_000_000


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file's bytes, to be sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokens_by_rank(ranks: bytes) -> list[bytes]:
    """The bytes of each token, in order of its rank, which is its id."""
    merges = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [merges[rank] for rank in range(len(merges))]


class WordMemory(dict):
    """Token ids of whole texts, remembering the ids of words met before.

    A single space between two words always begins a token, so a text can be
    encoded word by word; only texts with runs of white space around a space
    are encoded in one piece. Maps a word to its ids with a space before it.
    """

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORDS_HELD:
            self.clear()
        self[word] = ids = self.whole(" " + word)
        return ids

    def whole(self, text: str) -> bytes:
        """Token ids of a text that is encoded in one piece."""
        raise NotImplementedError

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if _SPACE_RUN.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))
