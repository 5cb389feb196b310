from math import comb

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as nd
from ledgerlens.llm.components import connected_components
from tests.llm.brute import components, shingles
from tests.llm.conftest import edited, prose


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_groups_equal_brute_force(docs, texts, percent):
    rows = nd.near_duplicates(docs, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts, percent)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)
    base = prose(7, 100)
    texts = {i: edited(base, i, i % 4) for i in range(60)}
    rows = nd.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts, 85)


def test_pair_that_agrees_in_half_of_its_keys_is_found(spark):
    text = prose(1148, 200)  # with this edit, 12 of the 24 keys agree
    near = edited(text, 1148, 4)
    assert len(shingles(text) & shingles(near)) >= 0.8 * len(shingles(text) | shingles(near))
    rows = nd.near_duplicates(spark.createDataFrame([(1, text), (2, near)], "doc_id long, text string"), 80).collect()
    assert {r.component_id for r in rows} == {1}


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_few_pairs_share_no_posted_key(similarity):
    chance = lambda k: comb(nd.KEYS, k) * similarity**k * (1 - similarity) ** (nd.KEYS - k)
    assert sum(map(chance, range(nd.KEYS - nd.POSTED + 1))) < 1e-5


def test_odd_rows_and_empty_table(odd_rows, no_docs):
    rows = nd.near_duplicates(odd_rows).collect()
    assert len(rows) == 6
    assert {r.component_id for r in rows if r.doc_id} == {1}  # texts of one id count as one document
    assert all(r.component_id is None and r.kept for r in rows if r.doc_id is None)
    assert nd.near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(5, 5), (7, None), (300, 200), (200, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 300: 200}


def test_linked_counts_shared_shingles_exactly():
    sets = [np.arange(0, 100, dtype=np.uint64), np.arange(8, 108, dtype=np.uint64), np.arange(9, 109, dtype=np.uint64)]
    assert nd.linked(np.array([5, 4]), sets[:2], 85).tolist() == [[5], [4]]  # 92 of 108
    assert nd.linked(np.array([5, 4]), [sets[0], sets[2]], 85).size == 0  # 91 of 109
