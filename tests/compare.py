"""Order-free comparison of a Spark result with DuckDB over the same parquet sheets."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

SHEETS = ["individual", "timeseries", "gkdetails", "request_log", "model_terms"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHEETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{float(v):.10g}")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, cols) -> list:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(duck_df, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
