"""Benchmark items inside documents: MinHash containment search by item size.

A short item inside a long document barely moves the documents' similarity, so
the search asks for containment instead: of the item's MinHash sample, how much
occurs anywhere in the document? Items are partitioned by size, since a small
item is sampled whole and a large one by its 32 least hashes, and each size has
its own number of hits that a contained item can't fall short of. What passes
is checked on the item's full shingle set. An item too short for a shingle is
looked up as it is, among the documents' runs of as many words.
"""

from __future__ import annotations

import math
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.near_duplicates import SHINGLE_WORDS, shingle_sets
from ledgerlens.llm.selection import without_ids
from ledgerlens.llm.words import WHITE_SPACE, mix, split_words

SAMPLE = 32
#: Items are looked up in blocks of at most about this many characters, so what
#: is sent to the executors stays small however many items there are.
BLOCK_CHARS = 16_000_000
_TABLE_BITS = 22
_LOW_BITS = np.uint64((1 << _TABLE_BITS) - 1)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least_share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    An item is held if at least ``least_share`` of its distinct five-word
    shingles occur in the document (words are split at ASCII white space, A-Z
    lower-cased; an item of fewer words is held if the document has them in a
    row, and counts as one shingle). Returns doc_id, item_id, n_shingles (of the item), n_found and
    share, one row per row of ``docs`` and item. Null and wordless texts hold
    and match nothing; repeated items are reported each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for k in range(blocks):
        index = item_index(items.where(block == k).toArrow(), least_share)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found.append(map_batches(texts, lambda batch, index=shared: _search(batch, index.value), _FOUND))
    return reduce(DataFrame.unionByName, found)


_FOUND = "doc_id long, item_id long, n_shingles long, n_found long, share double"


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, id_column: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item, unchanged."""
    return without_ids(docs, contaminated(docs, benchmark, least_share, id_column).select("doc_id"), id_column)


def item_index(items: pa.Table, least_share: float) -> SimpleNamespace:
    """The samples and full shingle sets of a block of benchmark items.

    ``values`` are the distinct sampled shingles; those at ``begins[k]`` to
    ``begins[k + 1]`` of ``owner`` are the items that value k was sampled from.
    ``short[n]`` has the ids of the items of n words, fewer than a shingle's, by hash.
    """
    ids, sets, samples = [], [], []
    short: dict[int, dict[int, list]] = {}
    item_ids = items["item_id"].to_pylist()
    for words in split_words(items["text"].combine_chunks(), WHITE_SPACE, lower=True):
        shingles, bounds = shingle_sets(words)
        n_words = np.diff(words.bounds)
        for size in range(1, SHINGLE_WORDS):
            hashes, first = words.window_hashes(size)
            text = words.text_of[first]
            whole = n_words[text] == size
            for i, value in zip(text[whole].tolist(), hashes[whole].tolist()):
                short.setdefault(size, {}).setdefault(value, []).append(item_ids[words.first + i])
        for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            if n_words[i] >= SHINGLE_WORDS:
                own = shingles[begin:end]
                ids.append(item_ids[words.first + i])
                sets.append(own)
                samples.append(own[np.argsort(mix(own))[:SAMPLE]])
    sampled = np.concatenate([np.zeros(0, np.uint64), *samples])
    order = np.argsort(sampled, kind="stable")
    values, begins = np.unique(sampled[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)  # a coarse filter on low bits
    table[values & _LOW_BITS] = True
    return SimpleNamespace(
        ids=ids,
        sets=sets,
        values=values,
        begins=np.append(begins, len(sampled)),
        owner=np.repeat(np.arange(len(sets)), [len(s) for s in samples])[order],
        table=table,
        least_hits=np.array([least_hits(len(s), least_share) for s in sets], dtype=np.int64),
        least_share=least_share,
        short=short,
    )


def least_hits(size: int, least_share: float) -> int:
    """Hits that the sample of a contained item of this size has.

    A small item is sampled whole, so its share is exact. For a larger one the
    hits fall short of this with a probability of about 10^-6.
    """
    if size <= SAMPLE:
        return math.ceil(least_share * size - 1e-9)
    spread = math.sqrt(SAMPLE * least_share * (1 - least_share))
    return max(1, math.floor(SAMPLE * least_share - 5.5 * spread))


def _search(batch: pa.RecordBatch, index: SimpleNamespace) -> pa.RecordBatch:
    rows = []
    for words in split_words(batch["text"], WHITE_SPACE, lower=True):
        for size, items in index.short.items():
            hashes, first = words.window_hashes(size)
            known = np.isin(hashes, np.fromiter(items, np.uint64))
            for t, value in set(zip(words.text_of[first[known]].tolist(), hashes[known].tolist())):
                rows += [(words.first + t, item, 1, 1, 1.0) for item in items[value]]
        shingles, bounds = shingle_sets(words)
        place = np.flatnonzero(index.table[shingles & _LOW_BITS])
        value = np.searchsorted(index.values, shingles[place])
        there = index.values[np.minimum(value, len(index.values) - 1)] == shingles[place] if len(place) else value > 0
        place, value = place[there], value[there]
        if not len(place):
            continue
        text = np.searchsorted(bounds, place, side="right") - 1
        owners = index.begins[value + 1] - index.begins[value]
        inner = np.arange(owners.sum()) - np.repeat(np.cumsum(owners) - owners, owners)
        item = index.owner[np.repeat(index.begins[value], owners) + inner]
        pair, hits = np.unique(np.repeat(text, owners) * len(index.sets) + item, return_counts=True)
        likely = hits >= index.least_hits[pair % len(index.sets)]
        for t, i in zip(*np.divmod(pair[likely], len(index.sets))):
            own = index.sets[i]
            found = int(np.isin(own, shingles[bounds[t] : bounds[t + 1]], assume_unique=True).sum())
            if found >= index.least_share * len(own) - 1e-9:
                rows.append((words.first + int(t), index.ids[i], len(own), found, found / len(own)))
    text, item, size, found, share = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"].take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
            pa.array(size, pa.int64()), pa.array(found, pa.int64()), pa.array(share, pa.float64()),
        ],
        names=["doc_id", "item_id", "n_shingles", "n_found", "share"],
    )
