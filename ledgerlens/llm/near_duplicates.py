"""Near-duplicate documents: an inverted join on MinHash signatures.

Every document has a signature of minima over its shingles. A coordinate of
the signature and its value form a posting key, and documents are posted under
the rarest of their keys only: two signatures that agree in enough places must
share one of those. Within a posting list, agreeing coordinates are counted,
and pairs that agree often enough have their full shingle sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import fixed_bytes, lists_of, map_batches, matrix_of, numbers, run_starts, whole_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import WHITE_SPACE, Words, mix, split_words
from ledgerlens.session import checkpoint_root

SHINGLE_WORDS = 5
COORDINATES = 64
#: Pairs that agree in fewer of the 64 coordinates are not compared further. At
#: a similarity of 0.80 a pair agrees in 51 on average, in under 35 once in 10^6.
LEAST_MATCHES = 35
#: The coordinates that make posting keys, and how many of them a document is
#: posted under. Pairs agreeing in at least 10 of the 24 share a posted key; at a
#: similarity of 0.80 all but 7 in 10^6 do, at 0.85 all but 2 in 10^7.
KEYS = 24
POSTED = 15
#: Longer posting lists are compared block by block, in many tasks.
BLOCK = 1024

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def near_duplicates(
    docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Two documents are linked if 100 * |A and B| >= percent * |A or B| for their
    sets of distinct five-word shingles (words are split at ASCII white space,
    A-Z lower-cased; a shorter text is one shingle). Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (the document is that smallest one). Texts that are null or
    hold no word are linked with nothing. Rows that repeat an id count as one
    document; a row without an id is linked with nothing and kept. Percentages
    under 80 would need signatures that agree less often and are refused.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = map_batches(texts, _sign, _SIGNED).checkpoint()
    sets = ["n_shingles", "set_low", "set_high"]
    distinct = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*sets)
        .agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"), F.any_value("signature").alias("signature"))
    ).checkpoint()
    copies = signed.join(distinct.select(*sets, "first_id"), sets).where("doc_id <> first_id")
    links = _confirmed(_candidates(distinct, percent), texts, percent)
    groups = connected_components(copies.select("doc_id", "first_id").unionByName(
        links.select(F.col("a").alias("doc_id"), F.col("b").alias("first_id"))
    ))
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


_SIGNED = "doc_id long, n_shingles long, set_low long, set_high long, keys array<long>, signature binary"


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and the n + 1 bounds between texts."""
    shingles, first = words.window_hashes(SHINGLE_WORDS)
    text = words.text_of[first]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        there = counts[short] > k
        whole[there] = mix(whole[there] + words.hashes[words.bounds[short[there]] + k] + np.uint64(1))
    if len(short):
        order = np.argsort(np.concatenate([text, short]), kind="stable")
        shingles = np.concatenate([shingles, whole])[order]
        text = np.concatenate([text, short])[order]
    bounds = np.searchsorted(text, np.arange(words.n_texts + 1))
    shingles = shingles.copy()
    for begin, end in zip(bounds[:-1], bounds[1:]):
        shingles[begin:end].sort()
    first = np.ones(len(shingles), dtype=bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, low, high, minima = [], [], [], []
    for words in split_words(batch["text"], WHITE_SPACE, lower=True):
        shingles, bounds = shingle_sets(words)
        size = np.diff(bounds)
        some = np.flatnonzero(size)
        begins = bounds[some]
        sums = np.zeros((2, words.n_texts), dtype=np.uint64)
        least = np.zeros((words.n_texts, COORDINATES), dtype=np.uint64)
        if len(some):
            sums[0, some] = np.add.reduceat(shingles, begins)
            sums[1, some] = np.add.reduceat(mix(shingles + np.uint64(1)), begins)
            for c, factor in enumerate(_FACTORS):
                least[some, c] = np.minimum.reduceat(shingles * factor, begins)
        sizes.append(size), low.append(sums[0]), high.append(sums[1]), minima.append(least)
    least = np.concatenate(minima)
    keys = mix(least[:, :KEYS] + np.arange(1, KEYS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            pa.array(np.concatenate(sizes).astype(np.int64)),
            pa.array(np.concatenate(low).view(np.int64)),
            pa.array(np.concatenate(high).view(np.int64)),
            lists_of(np.arange(len(keys) + 1) * KEYS, pa.array(keys.view(np.int64).ravel())),
            fixed_bytes((mix(least) & np.uint64(0xFFFF)).astype(np.uint16)),
        ],
        names=["doc_id", "n_shingles", "set_low", "set_high", "keys", "signature"],
    )


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """Documents that have a likely partner, with the part of a list they meet in."""
    keys = distinct.select("first_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    # Keys of one document come first in the order of rarity, so they use up places.
    posted = (
        keys.join(shared, "key")
        .groupBy("first_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("posted"))
        .withColumn("posted", F.expr(f"slice(posted, 1, greatest(0, size(posted) - {KEYS - POSTED}))"))
        .where("size(posted) > 0")
    )
    blocks = F.ceil(F.col("post.length") / BLOCK).cast("int")
    postings = (
        posted.join(distinct.select("first_id", "n_shingles", "signature"), "first_id")
        .withColumn("order", F.col("posted.key"))
        .withColumn("post", F.explode("posted"))
        .withColumn("block", F.pmod(F.hash("first_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.col("post.key").alias("key"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block", "first_id", "n_shingles", "signature", "order",
        )
    )
    place = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, place):
            met = np.flatnonzero(_likely(table, run_starts(table, place), percent))
            for batch in table.select([*place, "first_id"]).take(met).to_batches():
                yield batch

    spread = postings.repartition(*place).sortWithinPartitions(*place, "n_shingles")
    return spread.mapInArrow(compare, "key long, low int, high int, first_id long")


def _likely(table: pa.Table, starts: np.ndarray, percent: int) -> np.ndarray:
    """Mark rows that have a partner in their run whose signature agrees enough.

    Runs are sorted by set size. All rows are compared with the row 1, 2, 3...
    places on, and a row drops out once its partner is in the next run or too
    large. Pairs are skipped if both are marked, or if a rarer key joins them.
    """
    n = table.num_rows
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    size, block, key = (numbers(table[c]) for c in ("n_shingles", "block", "key"))
    across = numbers(table["low"]) != numbers(table["high"])
    signature = matrix_of(table["signature"], np.uint16, COORDINATES)
    order = table["order"].combine_chunks()
    length = order.value_lengths().to_numpy()
    ranked = np.zeros((n, POSTED), dtype=np.int64)
    ranked[np.arange(POSTED) < length[:, None]] = order.flatten().to_numpy()
    marked = np.zeros(n, dtype=bool)
    left, step = np.arange(n), 0
    while len(left):
        step += 1
        left = left[left + step < n]
        right = left + step
        near = (run[left] == run[right]) & (100 * size[left] >= percent * size[right])
        left, right = left[near], right[near]
        wanted = ~(marked[left] & marked[right]) & ~(across[left] & (block[left] == block[right]))
        a, b = left[wanted], right[wanted]
        for begin, end, least in ((0, 16, 3), (0, COORDINATES, LEAST_MATCHES)):
            enough = (signature[a, begin:end] == signature[b, begin:end]).sum(axis=1) >= least
            a, b = a[enough], b[enough]
        if len(a):
            common = (ranked[a][:, :, None] == ranked[b][:, None, :]).any(axis=2) & (ranked[a] != 0)
            here = ranked[a, common.argmax(axis=1)] == key[a]
            marked[a[here]] = marked[b[here]] = True
    return marked


def _confirmed(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare full shingle sets where candidates meet; link each to one of its group."""
    place = ["key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, place, rows=2_000):
            bounds = np.append(run_starts(table, place), table.num_rows)
            ids = numbers(table["doc_id"])
            sets = []
            for words in split_words(table["text"].combine_chunks(), WHITE_SPACE, lower=True):
                shingles, cuts = shingle_sets(words)
                sets += np.split(shingles, cuts[1:-1])
            pairs = [linked(ids[i:j], sets[i:j], percent) for i, j in zip(bounds[:-1], bounds[1:])]
            a, b = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    met = candidates.join(texts, F.col("first_id") == F.col("doc_id")).select(*place, "doc_id", "text")
    return met.repartition(*place).sortWithinPartitions(*place).mapInArrow(link, "a long, b long")


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs (member, group's smallest) over the groups that similar sets form.

    Shared shingles are counted exactly, as the product of a 0/1 table of
    documents by shingles with itself, some thousand shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times > 1
    rank = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for begin in range(0, int(several.sum()), width):
        i, j = np.searchsorted(column, [begin, begin + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[i:j], column[i:j] - begin] = 1
        common += present @ present.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(alike, True)
    label = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    while True:
        least = np.where(alike, label[None, :], len(ids)).min(axis=1)
        if (least == label).all():
            break
        label = least
    smallest = np.sort(ids)[label]
    moved = smallest != ids
    return np.stack([ids[moved], smallest[moved]])
