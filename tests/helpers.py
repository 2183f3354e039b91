"""Helpers shared by the tests: DuckDB views over a table folder and frame comparison."""

import os

import duckdb
import pandas as pd

TABLES = ["pings", "ping_lines", "ping_messages", "alert_messages", "vehicle_states"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9):
    """Compare two result frames by key: same keys, equal values, doubles within ``rel``."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert not got.duplicated(subset=key).any(), "duplicate keys in result"
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        a, b = g[col], w[col]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float)
            b = b.astype(float)
            both_nan = a.isna() & b.isna()
            close = (a - b).abs() <= rel * b.abs().clip(lower=1.0)
            bad = ~(both_nan | close | (a == b))
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {col} differs:\n{pd.concat([g[bad], w[bad]], axis=1).head()}"


def normalise(frame: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as UTC microseconds and dates as ISO text, so both engines compare alike."""
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            series = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]").astype("int64")
        elif series.map(lambda v: hasattr(v, "isoformat") and not isinstance(v, str)).any():
            out[col] = pd.to_datetime(series).astype("datetime64[us]").astype("int64")
    return out
