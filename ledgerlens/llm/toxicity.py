"""Severity of toxic language, by ordinal regression on the words of a text.

The model is a cumulative-link one: a text's words add up to one score, and
ordered thresholds on that score separate the grades. All thresholds share the
words' weights, so the few severe examples also learn from the milder ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import lists_of, map_batches
from ledgerlens.llm.words import PUNCTUATION, Words, split_words
from ledgerlens.session import checkpoint_root

#: Besides whole words, their first bytes are features: stems of inflected words.
STEMS = (3, 4, 5, 6)


@dataclass
class SeverityModel:
    """Word features (sorted hashes), their weights, and the grades' thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def toxicity_grades(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8_000,
    n_features: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Learn toxicity from ``labels`` (doc_id, toxic 0/1) and grade every text.

    Grades are 0 (clean), 1 (mild) and 2 (severe). The labels don't say how
    severe a text is, so grades are made for training: a toxic text is severe if
    it holds more toxic words than half of them do, where a word is toxic if it
    is ten times as common among toxic texts. ``severity`` thus tells how much
    toxic language a text holds, not how grave its worst word is. Returns doc_id, severity
    (the expected grade), p_toxic (probability of grade 1 or more) and toxic
    (that probability is at least a half), one row per row of ``docs``. Texts
    that are null or without words have no features and come out clean. The
    model is trained on at most ``max_labelled`` labelled documents, as many
    toxic as clean ones if there are enough, weighted back to their true
    shares. The model knows the ``n_features`` words and stems that mark toxic
    texts best, all of them at least four times as common there: a toxic text
    with none of them is not found, and no word speaks for a text. Without
    labels of both kinds nothing is toxic.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    model = train(texts, labels, max_labelled, n_features)
    plain = (model.features, model.weights, model.thresholds)
    return map_batches(
        texts, lambda batch: _grade(batch, SeverityModel(*plain)), "doc_id long, severity double, p_toxic double, toxic boolean"
    )


def train(texts: DataFrame, labels: DataFrame, max_labelled: int, n_features: int) -> SeverityModel:
    """Fit a model; see ``toxicity_grades``. What reaches the driver is bounded by the two limits."""
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    totals = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([np.inf, np.inf]))
    some = [
        marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("label_id"), "label_id").limit(max_labelled // 2)
        for kind in (0, 1)
    ]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    labelled = texts.join(chosen, F.col("doc_id") == F.col("label_id")).select("toxic", "text").checkpoint()
    counts = labelled.groupBy("toxic").count().collect()
    n = {row.toxic: row["count"] for row in counts}
    if len(n) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([np.inf, np.inf]))
    features = np.sort(_telling_features(labelled, n, n_features))

    def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [_matches(words, features) for words in split_words(batch["text"], PUNCTUATION, lower=True)]
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.bincount(t, minlength=m) for t, _, _, m in parts]))])
        columns = [pa.array(np.concatenate([p[k] for p in parts]).astype(np.int64)) for k in (1, 2)]
        return pa.RecordBatch.from_arrays(
            [batch["toxic"], *[lists_of(bounds, c) for c in columns]], names=["toxic", "features", "times"]
        )

    rows = map_batches(labelled, matched, "toxic int, features array<long>, times array<long>").collect()
    x = np.zeros((len(rows), len(features)), dtype=np.float32)
    times = np.zeros_like(x)
    toxic = np.array([row.toxic for row in rows])
    for i, row in enumerate(rows):
        x[i, row.features] = 1
        times[i, row.features] = row.times
    share = np.array([totals[k] / n[k] for k in (0, 1)])[toxic]
    weights, thresholds = fit_ordinal(x, _severity(x, times, toxic), share / share.mean())
    return SeverityModel(features, weights, thresholds)


def _telling_features(labelled: DataFrame, n: dict[int, int], n_features: int) -> np.ndarray:
    """The features that mark toxic documents best: those far more common in them than in clean ones."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = batch["toxic"].to_numpy()
        found, toxic = [], []
        for words in split_words(batch["text"], PUNCTUATION, lower=True):
            text, feature = _distinct(words)
            found.append(feature)
            toxic.append(kinds[words.first + text])
        feature, place = np.unique(np.concatenate(found), return_inverse=True)
        of_toxic = np.bincount(place, weights=np.concatenate(toxic), minlength=len(feature))
        both = np.bincount(place, minlength=len(feature))
        return pa.RecordBatch.from_arrays(
            [pa.array(feature.view(np.int64)), pa.array(of_toxic.astype(np.int64)), pa.array(both.astype(np.int64))],
            names=["feature", "in_toxic", "in_all"],
        )

    a, b = F.col("in_toxic") / n[1], (F.col("in_all") - F.col("in_toxic")) / n[0]
    overall = (F.col("in_all") + 1) / (n[0] + n[1] + 2)
    rows = (
        map_batches(labelled, count, "feature long, in_toxic long, in_all long")
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all"))
        .where(a > 4 * b)
        .orderBy(F.desc(F.pow(a - b, 2) / (overall * (1 - overall))), "feature")
        .limit(n_features)
        .collect()
    )
    return np.array([row.feature for row in rows], dtype=np.int64).view(np.uint64)


def _feature_hashes(words: Words) -> list[np.ndarray]:
    return [words.hashes, *(words.prefix_hashes(size) + np.uint64(size) for size in STEMS)]


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct features."""
    feature = np.concatenate(_feature_hashes(words))
    text = np.tile(words.text_of, 1 + len(STEMS))
    order = np.lexsort((feature, text))
    feature, text = feature[order], text[order]
    new = np.ones(len(feature), dtype=bool)
    new[1:] = (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])
    return text[new], feature[new]


def _matches(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Text, feature number and times of the chosen features in each text; the number of texts."""
    low = np.uint64(0xFFFF)
    table = np.zeros(1 << 16, dtype=bool)
    table[features & low] = True
    text, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for hashes in _feature_hashes(words) if len(features) else []:
        at = np.flatnonzero(table[hashes & low])
        number = np.minimum(np.searchsorted(features, hashes[at]), len(features) - 1)
        there = features[number] == hashes[at]
        text.append(np.searchsorted(words.bounds, at[there], side="right") - 1)
        place.append(number[there])
    pair, times = np.unique(np.concatenate(text) * max(1, len(features)) + np.concatenate(place), return_counts=True)
    return *np.divmod(pair, max(1, len(features))), times, words.n_texts


def _severity(x: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades of labelled texts: the toxic ones with more toxic words than most are severe.

    A word counts as toxic if it is ten times as common among toxic texts.
    """
    often, seldom = x[toxic == 1].mean(axis=0), x[toxic == 0].mean(axis=0)
    amount = times[:, often > 10 * seldom].sum(axis=1)
    return toxic * (1 + (amount > np.median(amount[toxic == 1])))


def fit_ordinal(
    x: np.ndarray, grade: np.ndarray, weight: np.ndarray, penalty: float = 1e-5, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds t with P(grade > k) = 1 / (1 + exp(t[k] - x @ weights))."""
    n_cuts = 2
    size = x.shape[1]
    values = np.concatenate([np.zeros(size), [1.0, 0.0]])  # weights, first threshold, log of the next step
    slope, square = np.zeros_like(values), np.zeros_like(values)
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        cuts = values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])
        above = 1 / (1 + np.exp(np.clip(cuts - (x @ values[:size])[:, None], -40, 40)))
        edge = np.column_stack([np.ones(len(x)), above, np.zeros(len(x))])
        change = edge * (1 - edge)
        rows = np.arange(len(x))
        chance = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-12)
        lower, upper = weight * change[rows, grade] / chance, weight * change[rows, grade + 1] / chance
        by_cut = np.array([lower[grade == k + 1].sum() - upper[grade == k].sum() for k in range(n_cuts)])
        gradient = np.concatenate([
            -(lower - upper) @ x + penalty * values[:size], [by_cut.sum()], [by_cut[1:].sum() * np.exp(values[size + 1])]
        ])
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values -= 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:size], values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])


def _grade(batch: pa.RecordBatch, model: SeverityModel) -> pa.RecordBatch:
    scores = []
    for words in split_words(batch["text"], PUNCTUATION, lower=True):
        text, feature, _, n_texts = _matches(words, model.features)
        score = np.bincount(text, weights=model.weights[feature], minlength=n_texts) if len(text) else np.zeros(n_texts)
        scores.append(score)
    with np.errstate(over="ignore"):
        above = 1 / (1 + np.exp(model.thresholds[None, :] - np.concatenate(scores)[:, None]))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)],
        names=["doc_id", "severity", "p_toxic", "toxic"],
    )
