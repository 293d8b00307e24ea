"""Shared lines against a plain count of all lines, before and after changes."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from reelcraft.llm import lines
from reelcraft.llm.lines import CuckooFilter


def _cleaned(held: list[str | None], asked: list[str | None], limit: int) -> list[tuple]:
    def key(line: str) -> bytes:
        return line.encode().strip().lower()

    counts = Counter(k for text in held for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for text in asked:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if not key(line) or counts[key(line)] < limit]
        out.append(("\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out)


def test_filter_forgets_keys():
    keys = np.random.default_rng(2).integers(-(1 << 63), (1 << 63) - 1, 60_000)
    held = CuckooFilter()
    held.add(keys[:50_000])
    assert held.holds(keys[:50_000]).all() and not held.holds(keys[50_000:]).any()
    held.remove(keys[:25_000])
    assert CuckooFilter(held.table.tobytes()).holds(keys[25_000:50_000]).all()
    assert not held.holds(keys[:25_000]).any()
