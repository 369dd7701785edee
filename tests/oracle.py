"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import datetime
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("string")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 6))
        else:
            s = s.map(lambda v: v.isoformat() if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime) else v)
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                           (dict(sorted(v)) if isinstance(v, list) and v and isinstance(v[0], tuple) else
                            (dict(sorted(v.items())) if isinstance(v, dict) else v)))
    out = out.astype(object).where(out.notna(), None)
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    norm = _normalise(df)
    as_tuples = [tuple(repr(v) for v in r) for r in norm.itertuples(index=False, name=None)]
    return sorted(as_tuples)


def assert_same(spark_df, sql: str, base_dir: str) -> int:
    got = spark_df.toPandas()
    want = duck(base_dir).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in result: {sorted(gs - ws)[:5]}; "
            f"missing: {sorted(ws - gs)[:5]}"
        )
    return len(g)
