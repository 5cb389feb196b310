"""Correlations between many features, by matrix products in one pass.

``credit.correlation_matrix`` states every pair of features as aggregates of
one query, which suits a report on a handful. With hundreds of features that
would be tens of thousands of aggregates. Here each task turns its rows into
a matrix of values and a matrix of zeros and ones for missing ones; products
of the two give the counts, means and co-moments of all pairs at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double

# Ship this module's functions with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The tasks' results are first merged in so many parts for each feature.
MERGE_PARTS = 64

_STATE = "feature int, part int, moments array<double>"


def pair_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of features over the rows that have both.

    Returns ``feature, other, n_rows, correlation``: one row per pair, in the
    order of ``features``. The correlation is NULL where it is undefined: with
    fewer than two rows, or where either feature is constant in them. NULL and
    NaN are missing values; a table without rows gives no rows. What a task holds and passes on grows with the
    number of features alone, and is merged feature by feature in two steps.
    """
    if len(set(features)) != len(features):
        raise ValueError("features must differ")
    names = list(features)
    width = len(names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((width, 6, width)), None
        for batch in batches:
            if batch.num_rows:
                columns = [c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[1:]]
                total, part = merged(total, pair_moments(np.column_stack(columns))), batch["part"][0].as_py()
        if part is not None:
            yield _states(np.arange(width), part, total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            moments = batch["moments"].flatten().to_numpy().reshape(-1, 6, width)
            for feature, one in zip(batch["feature"].to_pylist(), moments):
                totals[feature] = merged(totals[feature], one) if feature in totals else one
        if totals:
            yield _states(np.array(list(totals)), 0, np.stack(list(totals.values())))

    if width < 2:
        return df.sparkSession.createDataFrame([], "feature string, other string, n_rows long, correlation double")
    part = F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS)).alias("part")
    values = df.select(part, *[clean_double(c).alias(f"x{i}") for i, c in enumerate(names)])
    states = values.mapInArrow(measure, _STATE)
    for keys in (["feature", "part"], ["feature"]):
        states = states.repartition(*keys).mapInArrow(merge, _STATE)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = batch["moments"].flatten().to_numpy().reshape(-1, 6, width)
            for feature, (n, _, _, xx, yy, xy) in zip(batch["feature"].to_pylist(), moments):
                defined = (n > 1) & (xx > 0) & (yy > 0)
                r = np.divide(xy, np.sqrt(xx) * np.sqrt(yy), out=np.zeros(width), where=defined)
                later = slice(feature + 1, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[feature]] * (width - feature - 1), pa.string()),
                        pa.array(names[later], pa.string()),
                        pa.array(n[later].astype(np.int64)),
                        pa.array(r[later], mask=~defined[later]),
                    ],
                    names=["feature", "other", "n_rows", "correlation"],
                )

    return states.mapInArrow(finish, "feature string, other string, n_rows long, correlation double")


def pair_moments(values: np.ndarray) -> np.ndarray:
    """Moments of each pair of columns over the rows in which neither is NaN.

    For feature ``i``, ``[i, :, j]`` holds the number of rows, both means, both
    sums of squared deviations and the sum of their products. Columns are
    shifted by a value of their own first, which keeps constants exact.
    """
    there = ~np.isnan(values)
    shift = np.where(there.any(axis=0), values[there.argmax(axis=0), np.arange(values.shape[1])], 0.0)
    x, mask = np.where(there, values - shift, 0.0), there.astype(np.float64)
    n, sums, squares, products = mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x
    rows = np.maximum(n, 1)
    mean = sums / rows
    spread = np.maximum(squares - sums * mean, 0)
    return np.stack([n, mean + shift[:, None], mean.T + shift, spread, spread.T, products - sums * mean.T], axis=1)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments over the rows of both; the six kinds stand in the last but one dimension."""
    na, xa, ya, xxa, yya, xya = np.moveaxis(a, -2, 0)
    nb, xb, yb, xxb, yyb, xyb = np.moveaxis(b, -2, 0)
    n = na + nb
    share = nb / np.maximum(n, 1)
    both = na * share
    # Without rows of its own, a side has no mean to compare.
    dx, dy = np.where(both > 0, xb - xa, 0), np.where(both > 0, yb - ya, 0)
    x, y = np.where(na > 0, xa, xb) + dx * share, np.where(na > 0, ya, yb) + dy * share
    return np.stack([n, x, y, xxa + xxb + dx * dx * both, yya + yyb + dy * dy * both, xya + xyb + dx * dy * both], axis=-2)


def _states(features: np.ndarray, part: int, moments: np.ndarray) -> pa.RecordBatch:
    size = moments.shape[-1] * 6
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(features) + 1) * size, pa.int32()), pa.array(moments.ravel()))
    return pa.RecordBatch.from_arrays(
        [pa.array(features, pa.int32()), pa.array(np.full(len(features), part), pa.int32()), lists],
        names=["feature", "part", "moments"],
    )
