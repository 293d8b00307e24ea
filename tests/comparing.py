"""Comparison of results whatever the order of their rows."""

from __future__ import annotations

import math


def normalize(value):
    """Comparable form of a result value: floats to 9 significant digits."""
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.9g}"))
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return (3, tuple(normalize(v) for v in value))
    if isinstance(value, (bool, int)):
        return (2, value)
    return (4, str(value))


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (order-insensitive comparison)."""
    return sorted(tuple(normalize(v) for v in row) for row in rows)
