"""Key lookups that stay balanced when one key holds much of a table.

Joining a fact table to a per-key table shuffles both on the key, and a
key that holds a third of the rows (a busy corporate card, the NULL key)
puts a third of the work in one task. ``lookup_join`` avoids that without
guessing sizes:

1. ``hot_keys`` finds the keys that hold many rows with frequent-items
   sketches: one pass for any number of key columns, and no row per key is
   shuffled. Sketches are merged in two steps, so no task gets them all.
2. Keys with at least ``max(hot_fraction * rows, min_hot_rows)`` rows are
   hot. There can be at most ``1 / hot_fraction`` of them, so their hashes
   are a short list in the plan and nothing has to be joined to find them.
3. Each fact row with a hot key (or a NULL key, which never matches) gets a
   salt in ``[0, salt_buckets)``; the lookup rows of hot keys are repeated
   once per salt value. The join on ``(key, salt)`` then spreads a hot key
   over ``salt_buckets`` tasks, in one shuffle and without branching the
   plan. Cold keys keep salt 0 and cost nothing extra.

The salt is a hash of the row's position in its input partition. Whatever
salt a row gets, it meets an identical replica of its lookup row, so the
result never depends on the salt, even when a retried task sees its rows
in another order. Nor does it depend on which keys are taken for hot: both
sides go by the same list, so a sketch's estimate only moves work around.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 1e-4
MIN_HOT_ROWS = 10_000
SALT_BUCKETS = 512
#: Keys that a sketch keeps count of; its counts are then off by at most a 19,000th of the rows.
TRACKED_KEYS = 49_000
#: Rows of a narrow table that every task may hold.
MOST_BROADCAST_ROWS = 5_000_000
#: Sketches are first merged in so many groups of input partitions.
SKETCH_GROUPS = 256


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash(keys: list[str]) -> Column:
    """A hash of the key columns, NULL if any of them is."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.when(present, F.xxhash64(*keys))


def hot_keys(
    facts: DataFrame,
    *key_sets: str | Sequence[str],
    hot_fraction: float = HOT_FRACTION,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> list[list[int]]:
    """For each key (a column or several), the hashes of its values that hold many rows.

    Many means at least ``max(hot_fraction * n, min_hot_rows)`` of the ``n``
    rows. All keys are found in one pass over ``facts``, which runs at once.
    """
    most = round(1 / hot_fraction)
    tracked = max(most, TRACKED_KEYS)
    hashes = facts.select(*[_key_hash(_keys(k)).alias(f"k{i}") for i, k in enumerate(key_sets)])
    names = hashes.columns
    merged = (
        hashes.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"approx_top_k_accumulate({k}, {tracked})").alias(k) for k in names])
        .groupBy(F.lit(True))  # no row, rather than a failure, if there are no facts
        .agg(F.sum("n").alias("n"), *[F.expr(f"approx_top_k_combine({k}, {tracked})").alias(k) for k in names])
    )
    limit = F.greatest(F.col("n") * F.lit(hot_fraction), F.lit(float(min_hot_rows)))

    def hot(k: str) -> Column:
        often = F.filter(F.expr(f"approx_top_k_estimate({k}, {most})"), lambda x: (x["count"] >= limit) & x["item"].isNotNull())
        return F.transform(often, lambda x: x["item"]).alias(k)

    found = merged.select(*[hot(k) for k in names]).first()
    return [list(row) for row in found] if found else [[] for _ in names]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    hot: Sequence[int] | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``facts.join(lookup, key, how)`` with hot keys spread over many tasks.

    ``lookup`` holds at most one row per key (a dimension or a per-key
    summary); ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``. ``hot`` may pass this key's part of a ``hot_keys`` result,
    so that chained lookups find all their hot keys in one pass.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = _keys(key)
    hashed = _key_hash(keys)
    is_hot = F.coalesce(hashed.isin(list(hot_keys(facts, keys)[0] if hot is None else hot)), F.lit(False))
    row_salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salt_buckets))
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot | hashed.isNull(), row_salt).otherwise(F.lit(0)).cast("int")
    )
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(replicas))
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(written: DataFrame) -> DataFrame:
    """A narrow, written table, marked for broadcast unless it has too many rows.

    Spark alone would shuffle the other side, with all its columns, as soon as
    this one has more than a few megabytes.
    """
    return F.broadcast(written) if written.count() <= MOST_BROADCAST_ROWS else written
