"""Cleaning: date parsing, median fill and percentile capping, features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double, parse_timestamp_strict, parse_ymd_strict
from ledgerlens.functions.features import normalize_features as normalize_payload
from ledgerlens.operators.quantiles import exact_quantiles

LOAN_NUMBERS = ("loan_amount", "annual_income", "debt_to_income_ratio", "credit_score")


def parse_dates(df: DataFrame, columns: Sequence[str], *, times: bool = False) -> DataFrame:
    """Parse listed ``YYYY-MM-DD`` text columns into dates; skip absent ones.

    Surrounding white space is trimmed and blank text becomes NULL. Any
    other text that is not a real calendar date fails the job. With ``times``
    a time of day may follow the date, and the columns become timestamps.
    """
    present = [c for c in columns if c in df.columns]
    parse = parse_timestamp_strict if times else parse_ymd_strict
    return df.withColumns({c: parse(c, c) for c in present})


def _cap(x: Column, cap: Column) -> Column:
    return F.when(x > cap, cap).otherwise(x)


def clean_numeric(
    df: DataFrame,
    columns: Sequence[str],
    *,
    upper_quantile: float = 0.99,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Fill NULLs with the column median, then cap at a high quantile.

    Per present column: ``m`` is the median of the non-null values; NULLs
    become ``m``; ``c`` is the ``upper_quantile`` of the filled column and
    values above it become ``c``. There is no lower cap, and a column with
    no value stays NULL. Listed columns become doubles.

    Quantiles are exact (linear interpolation) by default, computed with
    ``exact_quantiles``, first of the values and then of the filled ones. With
    ``approx_accuracy`` the Greenwald-Khanna sketch of ``percentile_approx``
    is used instead, whose rank error is at most ``n / approx_accuracy``
    and whose memory is fixed. The exact path runs one rank search for all
    columns and reads back one median and one cap per column; the result is
    one projection of the input.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    xs = {c: clean_double(c) for c in present}
    if approx_accuracy is not None:
        medians = df.agg(
            *[F.percentile_approx(xs[c], 0.5, approx_accuracy).alias(c) for c in present]
        )
        fill = {c: medians.select(c).scalar() for c in present}
        filled = {c: F.coalesce(xs[c], fill[c]) for c in present}
        caps = df.agg(
            *[
                F.percentile_approx(filled[c], upper_quantile, approx_accuracy).alias(c)
                for c in present
            ]
        )
        cap = {c: caps.select(c).scalar() for c in present}
        return df.withColumns({c: _cap(filled[c], cap[c]) for c in present})

    def quantile(columns: dict[str, Column], q: float) -> dict[str, float]:
        # All columns share one rank search: stacked as (column, value) rows and
        # grouped by column. The results are one row per column, read once.
        rows = F.array(*[F.struct(F.lit(c).alias("_col"), x.alias("_x")) for c, x in columns.items()])
        found = exact_quantiles(df.select(F.inline(rows)), "_x", [q], ["_col"])
        return {r["_col"]: float(r["q0"]) for r in found.collect()}

    medians = quantile(xs, 0.5)
    filled = {c: F.coalesce(xs[c], F.lit(m)) for c, m in medians.items()}
    caps = quantile(filled, upper_quantile) if filled else {}
    return df.withColumns({c: _cap(filled[c], F.lit(caps[c])) if c in filled else xs[c] for c in present})


def normalize_features(
    df: DataFrame, *, key: str = "prediction_id", features: str = "model_features"
) -> DataFrame:
    """``key, features_json, is_valid`` for every row of a predictions table."""
    return df.select(key, normalize_payload(features).alias("_n")).select(
        key, "_n.features_json", "_n.is_valid"
    )
