from collections import Counter

import numpy as np

from ledgerlens.llm.quality import posterior, score_quality
from tests.llm.brute import WORD


def test_measures_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in score_quality(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_agreeing_rules_outweigh_a_random_one():
    """Made-up votes: three rules that are right nine times in ten, and one that guesses."""
    pick = np.random.default_rng(3)
    good = pick.random(20_000) < 0.8
    right = np.column_stack([pick.random((20_000, 3)) < 0.9, pick.random(20_000) < 0.5])
    votes = np.where(right, 1, -1) * np.where(good, 1, -1)[:, None]
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    guess = posterior(patterns, counts.astype(float))[place.ravel()] >= 0.5
    assert (guess == good).mean() > 0.96


def test_odd_rows_and_empty_table(odd_rows, no_docs):
    assert score_quality(odd_rows).count() == 6
    assert score_quality(no_docs).count() == 0
