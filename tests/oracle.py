"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "responses", "video_pages", "cohorts", "snapshots", "observations",
          "score_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _same(a, b, rel=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "to_pydatetime") or hasattr(b, "to_pydatetime"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(a).tzinfo else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(sdf, expected: pd.DataFrame, key: list[str], rel=1e-6):
    """Same columns, same rows by key, values equal (floats within rel)."""
    got = sdf.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key, na_position="last").reset_index(drop=True)
        expected = expected.sort_values(key, na_position="last").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in got.columns:
            if not _same(got.at[i, c], expected.at[i, c], rel):
                bad.append((i, c, got.at[i, c], expected.at[i, c]))
    assert not bad, bad[:10]
