"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, places: int = 6, rel: float = 1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v, places) for v in r) for r in want), key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -places), (g, w)
            else:
                assert a == b, (g, w)
