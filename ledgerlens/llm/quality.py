"""Document quality from rules that vote, weighted by how right they seem to be.

Each rule looks at one property of a text and votes good, bad or abstains.
No rule decides alone: expectation-maximisation estimates how often each is
right from how they agree over all documents, and a document is kept by the
posterior probability that it is good, given all its votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.words import WHITE_SPACE, Words, split_words
from ledgerlens.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes bad if the measure is at ``bad`` or beyond it, good if at ``good`` or before it.

    Between the two, and where the measure is null, the rule abstains. With
    ``bad`` below ``good``, low values are the bad ones.
    """

    name: str
    measure: Column
    good: float
    bad: float

    def vote(self) -> Column:
        low_is_bad = self.bad < self.good
        bad = self.measure <= self.bad if low_is_bad else self.measure >= self.bad
        good = self.measure >= self.good if low_is_bad else self.measure <= self.good
        return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")


def default_rules() -> list[Rule]:
    words = F.nullif(F.col("n_words"), F.lit(0)).cast("double")
    return [
        Rule("length", F.col("n_words").cast("double"), good=100, bad=30),
        Rule("long_words", F.col("word_chars") / words, good=9, bad=14),
        Rule("symbols", F.col("n_symbols") / words, good=0.05, bad=0.25),
        Rule("marked_words", F.col("n_marked_words") / words, good=0.05, bad=0.25),
        Rule("letters", F.col("n_letters") / F.nullif(F.col("word_chars"), F.lit(0)), good=0.93, bad=0.8),
        Rule("repeated_lines", F.col("n_dup_lines") / F.nullif(F.col("n_full_lines"), F.lit(0)), good=0.2, bad=0.5),
        Rule("repeated_words", F.col("n_repeat_words") / words, good=0.2, bad=0.4),
        Rule("capitals", F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0)), good=0.15, bad=0.5),
    ]


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure every text and estimate the probability that it is good.

    Words are split at ASCII white space. Returns doc_id, n_words, word_chars
    (characters in words), n_symbols (of SYMBOLS), n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in three-word
    windows found twice or more in the text), base_failed (under 50 words, or
    over half of them repeated), kept (base passed and probability at
    ``threshold`` or more), p_good and votes (one per rule: 1, 0 or -1). A null
    or empty text has no words and fails.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rules = default_rules() if rules is None else rules
    voted = (
        map_batches(texts, _measure, _MEASURES)
        .withColumn("votes", F.array(*[rule.vote() for rule in rules]))
        .checkpoint()
    )
    patterns = voted.groupBy("votes").count().collect()  # at most 3 to the power of the number of rules
    votes = np.array([row.votes for row in patterns], dtype=np.int64).reshape(len(patterns), len(rules))
    good = posterior(votes, np.array([row["count"] for row in patterns], dtype=np.float64))
    scores = docs.sparkSession.createDataFrame(
        [(v, float(p)) for v, p in zip(votes.tolist(), good)], "votes array<int>, p_good double"
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.join(F.broadcast(scores), "votes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= threshold)).alias("kept"), "p_good", "votes",
    )


def posterior(votes: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good for each pattern of votes, by expectation-maximisation.

    ``weights`` counts the documents of each pattern. For good and for bad
    documents apart, a rule has a rate of voting each way. Junk of one kind has
    one fault, so at first a document with any bad vote is taken for bad. Rates
    are smoothed by a made-up document of each kind and vote, and one more that
    the rule gets right, so a rule that rarely speaks stays near neutral.
    """
    if not len(votes):
        return np.zeros(0)
    kinds = np.stack([votes == value for value in (-1, 0, 1)])
    right = np.array([[1.0, 1.0, 2.0], [2.0, 1.0, 1.0]])  # for good and for bad documents
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        before = good
        log_odds = np.zeros(len(votes))
        for sign, share, prior in ((1, good, right[0]), (-1, 1 - good, right[1])):
            mass = weights * share
            rates = np.einsum("kpr,p->kr", kinds, mass) + prior[:, None]
            rates /= rates.sum(axis=0)
            log_odds += sign * (np.einsum("kpr,kr->p", kinds, np.log(rates)) + np.log(mass.sum() + 1))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_full_lines", "n_capitals", "n_letters", "n_marked_words"]
_MEASURES = "doc_id long, " + ", ".join(f"{name} long" for name in _NAMES)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    parts = [np.stack(_measures(words)) for words in split_words(batch["text"], WHITE_SPACE)]
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], *[pa.array(c) for c in np.concatenate(parts, axis=1).astype(np.int64)]], names=["doc_id", *_NAMES]
    )


def _measures(words: Words) -> list[np.ndarray]:
    data = words.data
    kind = np.zeros(256, dtype=np.uint8)
    kind[np.frombuffer(SYMBOLS, np.uint8)] = 1
    kind[65:91] = 2
    kinds = kind[data]
    white = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8)) | ((np.arange(256) & 0xC0) == 0x80)

    letter = (kind == 2) | (np.arange(256) >= 0xC0)  # a byte from 0xC0 on begins a non-ASCII character
    letter[97:123] = True
    symbols = np.concatenate([[0], np.cumsum(kinds == 1)])

    begins, ends, text = words.lines()
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    line, text = words.hashes_between(begins[full], ends[full]), text[full]
    order = np.lexsort((line, text))
    again = (line[order[1:]] == line[order[:-1]]) & (text[order[1:]] == text[order[:-1]])

    window, first = words.window_hashes(3)
    of_word = words.text_of
    repeated = np.zeros(len(words.starts), dtype=bool)
    if len(first):
        place = np.argsort(window + of_word[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), kind="stable")
        same = (window[place[1:]] == window[place[:-1]]) & (of_word[first[place[1:]]] == of_word[first[place[:-1]]])
        twice = first[np.concatenate([place[1:][same], place[:-1][same]])]
        for k in range(3):
            repeated[twice + k] = True
    n = words.n_texts
    return [
        np.diff(words.bounds),
        words.per_text(~white[data]),
        words.per_text(kinds == 1),
        np.bincount(text[order[1:]][again], minlength=n),
        np.bincount(of_word[repeated], minlength=n),
        np.bincount(text, minlength=n),
        words.per_text(kinds == 2),
        words.per_text(letter[data]),
        np.bincount(of_word[symbols[words.ends] > symbols[words.starts]], minlength=n),
    ]
