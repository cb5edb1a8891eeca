"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

from riskforge.tables import ALL_TABLES


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, sql: str, root: str, keys: Sequence[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same rows (matched on ``keys``, nulls equal) and the same values in every Spark column."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    assert len(got) == len(want), f"{len(got)} rows, SQL result has {len(want)}"

    def keyed(df):
        out = {}
        for rec in df[cols].to_dict("records"):
            k = tuple(_norm(rec[c]) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), f"keys differ: {sorted(set(g) ^ set(w), key=str)[:5]}"
    bad = []
    for k, rec in g.items():
        for c in cols:
            if not _same(rec[c], w[k][c], rel, abs_):
                bad.append((k, c, rec[c], w[k][c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"


def _cell(v) -> str:
    if v is None or v is pd.NaT:
        return "<null>"
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, str)):
        return str(v)
    if isinstance(v, (int, float)) or hasattr(v, "dtype"):
        return f"{float(v):.6f}"
    return str(v)[:10]


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    """Same multiset of rows (columns in Spark's order), for results without a key."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)[list(got.columns)]

    def rows(df):
        return sorted(tuple(_cell(v) for v in r) for r in df.itertuples(index=False))

    assert len(got) == len(want), f"{len(got)} rows, SQL result has {len(want)}"
    assert rows(got) == rows(want)
