"""Order-insensitive comparison of a Spark result with a pandas frame."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf):
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def rows_of_arrow(table):
    names = table.column_names
    return [tuple(_norm(r[n]) for n in names) for r in table.to_pylist()]


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return str(a)[:19] == str(b)[:19]
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows against {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{label}: width {len(a)} against {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"{label}: row {i} col {j}: {x!r} against {y!r}\n got {a}\n want {b}"
