"""Compare a Spark DataFrame with a DuckDB query over the same table folder."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "payloads", "collection_runs", "asset_metrics", "exchanges",
    "markets", "market_config", "books", "candles", "write_log",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).all() and s.notna().any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def mismatches(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    got = _norm(spark_df.toPandas())
    exp = _norm(con.execute(sql).df())
    problems = []
    if list(got.columns) != list(exp.columns):
        return [f"columns {list(got.columns)} != {list(exp.columns)}"]
    if len(got) != len(exp):
        problems.append(f"rows {len(got)} != {len(exp)}")
    cols = list(got.columns)
    g = sorted(got.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    e = sorted(exp.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            xn = x is None or x is pd.NaT or (isinstance(x, float) and math.isnan(x))
            yn = y is None or y is pd.NaT or (isinstance(y, float) and math.isnan(y))
            if xn and yn:
                continue
            if xn != yn:
                problems.append(f"{c}: {x!r} != {y!r} in {a}")
            elif isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > rel * max(1.0, abs(y)):
                    problems.append(f"{c}: {x!r} != {y!r} in {a}")
            elif x != y:
                problems.append(f"{c}: {x!r} != {y!r} in {a}")
        if len(problems) > 5:
            break
    return problems
