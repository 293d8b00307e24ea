"""Similar texts and connected names against full comparisons of made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from reelcraft.operators.similarity import pack_terms, unpack_terms

SCHEMA = "movie_id long, summary string"


def _cosines(texts: dict[int, str]) -> tuple[list[int], np.ndarray]:
    pairs = {n: Counter(zip(t, t[1:])) for n, t in texts.items() if len(t) > 1}
    held, ids = Counter(p for counts in pairs.values() for p in counts), sorted(pairs)
    columns = {p: n for n, p in enumerate(held)}
    matrix = np.zeros((len(ids), len(columns)))
    for row, n in enumerate(ids):
        for p, count in pairs[n].items():
            matrix[row, columns[p]] = count * math.log(len(ids) / held[p])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return ids, matrix @ matrix.T


def _check(found, texts: dict[int, str], share: float) -> None:
    ids, cosine = _cosines(texts)
    np.fill_diagonal(cosine, 0)
    place, shown = {n: at for at, n in enumerate(ids)}, defaultdict(list)
    for row in sorted(found, key=lambda r: (r.movie_id, r.rank)):
        assert abs(row.similarity - cosine[place[row.movie_id], place[row.similar_id]]) < 1e-9
        shown[row.movie_id].append((-row.similarity, row.similar_id, row.rank))
    for listed in shown.values():
        assert len({n for _, n, _ in listed}) == len(listed) <= 10
        assert [rank for *_, rank in listed] == list(range(1, len(listed) + 1))
        assert [round(s, 9) for s, *_ in listed] == sorted(round(s, 9) for s, *_ in listed)
    best = -np.sort(-cosine, axis=1)[:, :10]
    assert sum(r.similarity for r in found) >= share * best[best > 1e-12].sum()


def test_terms_pack_into_few_bytes():
    draw = np.random.default_rng(4)
    held = draw.integers(1, 60_000, 20_000)
    for size in (1, 130, 3000):
        numbers = np.sort(draw.choice(np.unique(held << 32 | np.arange(20_000) % 3), size, replace=False))
        counts = draw.integers(1, 4, size)
        packed = pack_terms(numbers, counts)
        assert len(packed) < 40 + 3 * size  # a number and a weight as they are take 16 bytes
        for found, given in zip(unpack_terms(packed), (numbers, counts)):
            assert found.tolist() == given.tolist()
