"""Byte-level BPE by longest matches, against the library that merges bytes."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm.byte_bpe import TextEncoder, decode_ids, encode_texts, unlike_letters
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.ranks import SPLIT_PATTERN, read_ranks, tokens_by_rank
from ledgerlens.llm.token_counts import section_tokens


@pytest.fixture(scope="module")
def library():
    merges = {token: rank for rank, token in enumerate(tokens_by_rank(read_ranks()))}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_ranks(), unlike_letters())


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_random_texts_encode_like_the_library(encoder, library):
    pick = random.Random(4)
    tokens = tokens_by_rank(read_ranks())
    makers = [
        lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randrange(30))),
        lambda: "".join(chr(pick.choice([pick.randrange(0xD800), pick.randrange(0xE000, 0x110000)])) for _ in range(pick.randrange(20))),
        lambda: b"".join(pick.choice(tokens) for _ in range(pick.randrange(8))).decode("utf-8", "ignore"),
        lambda: "".join(pick.choice(" \n\t\r\x0b\x85a'sth.!—é") for _ in range(pick.randrange(30))),
        lambda: "".join(pick.choice(["a", "aa", "ab", "b", "er", "th"]) for _ in range(pick.randrange(60))),
    ]
    for k in range(10_000):
        text = makers[k % len(makers)]()
        assert ids_of(encoder.ids(text)) == library.encode_ordinary(text), repr(text)


def test_letters_of_newer_alphabets_are_classed_like_the_library(encoder, library):
    assert unlike_letters()
    for code in list(unlike_letters())[::50]:
        text = f"ab{chr(code)}1{chr(code)} {chr(code)}é"
        assert ids_of(encoder.ids(text)) == library.encode_ordinary(text)


def test_long_pieces_take_linear_time(encoder, library):
    for text in ("a" * 300_000, "xq" * 200_000, " \n" * 200_000 + "x"):
        assert ids_of(encoder.ids(text)) == library.encode_ordinary(text)


def test_round_trip_over_a_table(docs, texts, library):
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs)).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        assert ids_of(found[i].ids) == library.encode_ordinary(text or "") and found[i].n_tokens == len(found[i].ids) // 4
        assert found[i].data.decode() == (text or "")


def test_odd_rows_and_empty_tables(odd_rows, no_docs):
    assert decode_ids(encode_texts(odd_rows)).count() == 6
    assert decode_ids(encode_texts(no_docs)).count() == 0


def test_packing_and_counts_of_very_long_white_space(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that are mostly white space.
    long = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 2_000_000, 3: "x \n\t" + "\n \n" * 700_000 + "y z", 4: " " * 1_500_000 + "\n<|endoftext|> q"}
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in long.items()}
    docs = spark.createDataFrame(list(long.items()), "doc_id long, text string")
    found = {}
    for r in sorted(pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(ids_of(r.ids))
    assert found == {i: x + [1] for i, x in ids.items()}
    counts = section_tokens(docs).groupBy("doc_id").sum("n_tokens").collect()
    assert {r.doc_id: r[1] for r in counts} == {i: len(x) for i, x in ids.items()}
