"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "auction_events", "bid_wins", "page_hits", "bidder_positions", "mask_statuses", "continents",
    "domain_suffixes", "device_rules", "rtt_bands",
)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _element(x) -> str:
    if x is None:
        return ""
    if hasattr(x, "asDict"):
        x = x.asDict()
    if isinstance(x, dict):
        return "(" + ";".join(_element(v) for v in x.values()) + ")"
    if isinstance(x, float):
        return f"{x:.9g}"
    return str(x)


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return ",".join(_element(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _is_number(v) -> bool:
    return isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, (bool, np.bool_))


def normalize(df: pd.DataFrame, columns: list[str]) -> tuple[pd.DataFrame, list[str]]:
    """Plain Python values; numeric columns as floats. Returns the frame and its numeric columns."""
    out = pd.DataFrame({c: [_norm_value(v) for v in df[c]] for c in columns})
    numeric = []
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str)
        elif out[c].map(lambda v: v is None or _is_number(v)).all() and out[c].notna().any():
            out[c] = out[c].map(lambda v: None if v is None else float(v))
            numeric.append(c)
        else:
            out[c] = out[c].map(lambda v: None if v is None else str(v))
    return out, numeric


def _row_keys(d: pd.DataFrame, numeric: list[str]) -> pd.Series:
    parts = d.copy()
    for c in numeric:
        parts[c] = parts[c].map(lambda v: "None" if v is None or np.isnan(v) else f"{v:.6g}")
    return parts.astype(str).apply(lambda r: "|".join(r), axis=1)


def _sorted(d: pd.DataFrame, numeric: list[str]) -> pd.DataFrame:
    """Rows ordered by their rounded key, then by the exact numeric values."""
    keyed = d.assign(_k=_row_keys(d, numeric))
    for c in numeric:
        keyed[f"_n_{c}"] = keyed[c].map(lambda v: np.inf if v is None or np.isnan(v) else v)
    order = ["_k", *[f"_n_{c}" for c in numeric]]
    return keyed.sort_values(order).drop(columns=[f"_n_{c}" for c in numeric]).reset_index(drop=True)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, gnum = normalize(got, cols)
    w, wnum = normalize(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if len(g) == 0:
        return
    numeric = sorted(set(gnum) | set(wnum))
    for c in numeric:
        for d in (g, w):
            d[c] = d[c].map(lambda v: None if v is None else float(v))
    gs = _sorted(g, numeric)
    ws = _sorted(w, numeric)
    other = [c for c in cols if c not in numeric]
    bad = np.zeros(len(gs), dtype=bool)
    for c in other:
        bad |= gs[c].astype(str).values != ws[c].astype(str).values
    for c in numeric:
        a = gs[c].astype(float).values
        b = ws[c].astype(float).values
        ok = (np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=1e-7, atol=1e-12)
        bad |= ~ok
    if bad.any():
        i = int(np.argmax(bad))
        raise AssertionError(f"row {i} differs:\nspark  {gs.iloc[i].to_dict()}\nduckdb {ws.iloc[i].to_dict()}")


def assert_same_frames(left, right) -> None:
    """Two Spark DataFrames hold the same multiset of rows (floats within tolerance)."""
    a, b = left.toPandas(), right.select(*left.columns).toPandas()
    cols = list(a.columns)
    g, gnum = normalize(a, cols)
    w, wnum = normalize(b, cols)
    assert len(g) == len(w), (len(g), len(w))
    if len(g) == 0:
        return
    numeric = sorted(set(gnum) | set(wnum))
    gs = _sorted(g, numeric)
    ws = _sorted(w, numeric)
    bad = np.zeros(len(gs), dtype=bool)
    for c in cols:
        if c in numeric:
            x, y = gs[c].astype(float).values, ws[c].astype(float).values
            bad |= ~((np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=1e-7, atol=1e-12))
        else:
            bad |= gs[c].astype(str).values != ws[c].astype(str).values
    if bad.any():
        i = int(np.argmax(bad))
        raise AssertionError(f"row {i} differs:\nleft  {gs.iloc[i].to_dict()}\nright {ws.iloc[i].to_dict()}")
