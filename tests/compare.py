"""Bag comparison of a Spark result with expected rows, with a tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, tuple):
            out.append((2, tuple(round(x, 6) if isinstance(x, float) else str(x) for x in v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_rows, ref_rows, tol=1e-9, label=""):
    """Assert two row collections are equal as bags (order ignored, multiplicity kept)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} expected rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: column count differs"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, tol), f"{label}: row {i} column {j}: {u!r} != {v!r}\n{x}\n{y}"
