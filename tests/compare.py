"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "customer_profiles",
    "bureau_records",
    "credit_applications",
    "model_predictions",
    "card_transactions",
    "profile_updates",
    "account_closures",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_values(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        assert all(same_values(p, q, rel) for p, q in zip(x, y)), f"row {i} differs: {x} vs {y}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel)
