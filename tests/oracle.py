"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movies", "ratings", "tags", "users", "rating_events", "log_lines", "raw_lines",
          "signups", "pref_updates", "requests"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x)) for k, x in v.asDict().items())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, repr(type(x)), x if x is not None else 0)
                                           for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(data_dir: str, sql: str, columns) -> list[tuple]:
    pdf = duck(data_dir, sql)
    return rows_of(pdf.to_dict("records"), columns)


def assert_same(df, data_dir: str, sql: str, allow_empty: bool = False):
    cols, got = spark_rows(df)
    want = duck_rows(data_dir, sql, cols)
    if not allow_empty:
        assert want, "oracle returned no rows"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
