"""Licence notices in documents, found with a suffix automaton of known texts.

The automaton holds every stretch of every template. Streaming a document's
words through it gives, at each word, the longest stretch of a template that
ends there. Long stretches are chained, in order, into spans of a template;
a template is present if a span covers most of it, so notices with changed
names, years or missing words are still found.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.words import PUNCTUATION, Words, split_words

#: Phrases whose every place is counted, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices of well-known licences, by label.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Shorter matches say nothing; two matches chain over at most this many words
#: of the document, or of the template, that lie between them.
LONG_MATCH = 3
GAP = 8


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    least_share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in every text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns doc_id, n_words, n_base (places of the phrases),
    first_word and last_word (the smallest and largest of their starts, from 0;
    null if none), base_labels and labels (comma-joined, sorted; the latter
    with those of templates covered by ``least_share`` or more), score (the
    largest share of a template, or 1 where a phrase stands) and spans (per
    notice found: label, first_word, n_words, share). A null text has no words.
    """
    found = {text: label for text, label in phrases.items()}
    notices = [(label, text) for label, texts in templates.items() for text in texts]
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    held: dict[str, Scanner] = {}

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        scanner = held.get("scanner") or held.setdefault("scanner", Scanner(found, notices, least_share))
        rows = [row for words in split_words(batch["text"], PUNCTUATION, lower=True) for row in scanner.rows(words)]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *_COLUMNS])

    return map_batches(
        texts,
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, first_word: long, n_words: long, share: double>>",
    )


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64())])
_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_SPAN)]


@dataclass
class State:
    """Stretches with the same ends: the longest has ``length`` words."""

    length: int
    link: int
    next: dict[int, int]
    ends: list[tuple[int, int]]  # (template, words up to the end)


def suffix_automaton(texts: Sequence[Sequence[int]]) -> list[State]:
    """An automaton of every stretch of every text, with all places where it ends."""
    states = [State(0, -1, {}, [])]

    def clone(state: int, word: int, length: int) -> int:
        target = states[state].next[word]
        copy = len(states)
        states.append(State(length, states[target].link, dict(states[target].next), []))
        states[target].link = copy
        while state >= 0 and states[state].next.get(word) == target:
            states[state].next[word] = copy
            state = states[state].link
        return copy

    for number, text in enumerate(texts):
        last = 0
        for place, word in enumerate(text, start=1):
            state, there = last, states[last].next.get(word)
            if there is not None:  # an earlier text goes on the same way
                last = there if states[there].length == states[last].length + 1 else clone(last, word, states[last].length + 1)
            else:
                new = len(states)
                states.append(State(states[last].length + 1, 0, {}, []))
                while state >= 0 and word not in states[state].next:
                    states[state].next[word] = new
                    state = states[state].link
                if state >= 0:
                    there = states[state].next[word]
                    exact = states[there].length == states[state].length + 1
                    states[new].link = there if exact else clone(state, word, states[state].length + 1)
                last = new
            states[last].ends.append((number, place))
    for state in sorted(states[1:], key=lambda s: -s.length):
        if state.link > 0:
            states[state.link].ends.extend(state.ends)
    return states


class Scanner:
    """Phrases and templates, ready to be looked up in split texts."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]], least_share: float) -> None:
        texts = [*phrases, *(text for _, text in notices)]
        words = [w.hashes for w in split_words(pa.array(texts), PUNCTUATION, lower=True)]
        sizes = [np.diff(w.bounds) for w in split_words(pa.array(texts), PUNCTUATION, lower=True)]
        hashes = np.concatenate(words)
        self.known, numbers = np.unique(hashes, return_inverse=True)
        parts = np.split(numbers, np.cumsum(np.concatenate(sizes))[:-1])
        self.phrases = list(zip(parts[: len(phrases)], phrases.values()))
        self.labels = [label for label, _ in notices]
        self.sizes = [len(p) for p in parts[len(phrases) :]]
        self.states = suffix_automaton([p.tolist() for p in parts[len(phrases) :]])
        self.least_share = least_share

    def rows(self, words: Words) -> list[tuple]:
        """One row per text: the columns of ``_COLUMNS``."""
        text = words.text_of
        place = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        number = np.where(self.known[place] == words.hashes, place, -1)
        known = np.flatnonzero(number >= 0)
        labels: list[set[str]] = [set() for _ in range(words.n_texts)]
        starts: list[list[int]] = [[] for _ in range(words.n_texts)]
        for phrase, label in self.phrases:
            at = known[known + len(phrase) <= len(number)]
            for k, word in enumerate(phrase):
                at = at[number[at + k] == word]
            at = at[text[at] == text[at + len(phrase) - 1]]
            for t, first in zip(text[at].tolist(), (at - words.bounds[text[at]]).tolist()):
                labels[t].add(label)
                starts[t].append(first)
        matches = self._matches(number, text, known)
        rows = []
        for t, n_words in enumerate(np.diff(words.bounds).tolist()):
            spans = self._spans(matches[t], int(words.bounds[t])) if t in matches else []
            base, at = sorted(labels[t]), starts[t]
            every = sorted({*base, *(s["label"] for s in spans if s["share"] >= self.least_share)})
            score = 1.0 if base else max((s["share"] for s in spans), default=0.0)
            rows.append((n_words, len(at), min(at, default=None), max(at, default=None), ",".join(base), ",".join(every), score, spans))
        return rows

    def _matches(self, number: np.ndarray, text: np.ndarray, known: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Per text, the stretches that can't be made longer: past-the-end word, length, state.

        Only runs of words that occur in some template pass through the automaton.
        """
        found: dict[int, list[tuple[int, int, int]]] = {}
        if not len(known):
            return found
        broken = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
        begins, ends = np.append(0, broken), np.append(broken, len(known))
        long = ends - begins >= LONG_MATCH
        states = self.states
        for begin, end in zip(known[begins[long]].tolist(), (known[ends[long] - 1] + 1).tolist()):
            state = length = 0
            for at, word in enumerate(number[begin:end].tolist(), start=begin):
                if length >= LONG_MATCH and word not in states[state].next:
                    found.setdefault(int(text[begin]), []).append((at, length, state))
                while state and word not in states[state].next:
                    state = states[state].link
                    length = states[state].length
                if word in states[state].next:
                    state, length = states[state].next[word], length + 1
            if length >= LONG_MATCH:
                found.setdefault(int(text[begin]), []).append((end, length, state))
        return found

    def _spans(self, matches: list[tuple[int, int, int]], text_begin: int) -> list[dict]:
        """Chain matches, in the order of both the text and the template, into spans."""
        open_spans: dict[int, list[int]] = {}  # template: first word, end, end in template, words covered
        closed = []
        for end, length, state in matches:
            for template, there in self.states[state].ends:
                span, begin = open_spans.get(template), end - length
                if span and begin - span[1] <= GAP and 0 <= there - length - span[2] <= GAP:
                    span[1:] = [end, there, span[3] + length]
                elif not span or begin >= span[1] or length > span[3]:
                    if span and begin >= span[1]:
                        closed.append((template, span))
                    open_spans[template] = [begin, end, there, length]
        closed += open_spans.items()
        spans = [
            {"label": self.labels[t], "first_word": s[0] - text_begin, "n_words": s[1] - s[0], "share": s[3] / self.sizes[t]}
            for t, s in closed
        ]
        return sorted((s for s in spans if s["share"] >= self.least_share / 2), key=lambda s: (s["first_word"], s["label"]))
