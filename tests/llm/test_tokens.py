"""Packing and token counts, against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.token_counts import section_tokens, tokens_between
from ledgerlens.llm.tokens import Encoder, read_ranks


@pytest.fixture(scope="module")
def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False) for i, t in texts.items()}


def test_ids_and_spans_equal_the_library(texts, encoded):
    encoder = Encoder(read_ranks())
    for i, text in texts.items():
        ids = np.frombuffer(encoder.ids(text or ""), "<u4")
        assert ids.tolist() == encoded[i].ids
        assert list(zip(*(x.tolist() for x in encoder.char_spans(text or "", ids)))) == encoded[i].offsets


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_make_up_the_documents(docs, encoded, capacity):
    rows = pack_documents(docs, capacity).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length > 0
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.doc_tokens == len(encoded[r.doc_id].ids) + 1
    assert found == {i: e.ids + [1] for i, e in encoded.items()}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert sum(capacity - size for size in sequences.values()) < 3 * capacity  # under one sequence a task


def test_line_tokens_equal_the_library_offsets(docs, texts, encoded):
    found = {}
    for r in section_tokens(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end, r.n_tokens))
    for i, lines in found.items():
        counts = dict.fromkeys((b, e) for b, e, _ in lines) if len(texts[i] or "") < 5000 else {}
        counts = dict.fromkeys(counts, 0)
        for begin, end in encoded[i].offsets if counts else ():
            counts[max(counts, key=lambda s: (min(end, s[1]) - max(begin, s[0]), -s[0]))] += 1
        assert not counts or counts == {(b, e): n for b, e, n in lines}
        assert sum(n for *_, n in lines) == len(encoded[i].ids)
    assert set(found) == set(texts)


def test_rules_for_tokens_across_a_boundary():
    first, last = np.array([0, 3]), np.array([3, 8])  # a boundary at 5 cuts the second token: 2 and 3 characters
    count = lambda rule: tokens_between(first, last, np.array([0, 5]), np.array([5, 8]), rule).tolist()
    assert (count("first"), count("last"), count("most")) == ([2, 0], [1, 1], [1, 1])
    assert tokens_between(np.array([0]), np.array([4]), np.array([0, 2]), np.array([2, 4]), "most").tolist() == [1, 0]


def test_own_sections_odd_rows_and_empty_tables(spark, odd_rows, no_docs):
    fields = "array<struct<name:string,start:int,end:int>>"
    rows = spark.createDataFrame([(1, "one two three", [("a", 0, 3), ("all", 0, 13)]), (2, None, None)], f"doc_id long, text string, parts {fields}")
    assert {(r.section, r.n_tokens) for r in section_tokens(rows, sections_column="parts").collect()} == {("a", 1), ("all", 3)}
    assert section_tokens(odd_rows).count() == 5 * 7 + 1
    assert pack_documents(odd_rows).count() >= 6
    assert section_tokens(no_docs).count() == pack_documents(no_docs).count() == 0
