"""Comparing a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test suite: both sides are turned into sorted lists of plain
Python rows, doubles compared with a relative and absolute tolerance,
arrays compared element-wise and maps as dictionaries.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

TABLES = ("article_feed", "csv_drops", "summary_evals", "sentence_similarity", "documents", "trial_feeds")


def duckdb_rows(sql: str, folder: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a fresh in-process DuckDB with the tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in row) for row in df.collect()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else repr(v)) for v in row)


def values_equal(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, folder: str, tol: float = 1e-6) -> list[str]:
    """Differences between a Spark result and a DuckDB statement (empty if equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    d_rows = [tuple(_plain(v) for v in r) for r in d_rows]
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not values_equal(a, b, tol):
            problems.append(f"first difference: spark {a!r} vs duckdb {b!r}")
            break
    return problems
