"""Comparison of a Spark result with a DuckDB result as unordered row sets
(or ordered, when the order is part of the answer)."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return v
    if type(v).__module__ == "numpy":
        return _norm(v.item())
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(v)
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__), x if not isinstance(x, tuple) else repr(x))
                 for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False, rel: float = 1e-9,
                abs_: float = 1e-12, round_keys: int = 6):
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_pdf.columns), (list(s.columns), list(duck_pdf.columns))
    a, b = _rows(s), _rows(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if not ordered:
        def k(r):
            return _sort_key(tuple(round(x, round_keys) if isinstance(x, float) else x for x in r))
        a, b = sorted(a, key=k), sorted(b, key=k)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
