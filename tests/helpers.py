"""Small helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
