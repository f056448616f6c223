"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            df[c] = (s.dt.tz_convert("UTC") if s.dt.tz is not None else s).dt.tz_localize(None)
        elif df[c].dtype == object and df[c].map(lambda v: isinstance(v, dt.date) and not isinstance(v, dt.datetime)).any():
            df[c] = pd.to_datetime(df[c])
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    tmp = df.copy()
    for c in tmp.columns:
        if pd.api.types.is_float_dtype(tmp[c]):
            tmp[c] = tmp[c].round(6)
    return df.loc[tmp.astype(str).sort_values(list(tmp.columns)).index].reset_index(drop=True)


def _same(a, b, tol: float) -> bool:
    a = None if (not isinstance(a, tuple) and pd.isna(a)) else a
    b = None if (not isinstance(b, tuple) and pd.isna(b)) else b
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    a, b = _norm(got), _norm(want)
    for i in range(len(a)):
        for c in a.columns:
            assert _same(a.at[i, c], b.at[i, c], tol), (i, c, a.at[i, c], b.at[i, c])
