"""Near copies, similar vectors and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
from reelcraft.llm.embeddings import cells_in_reach


def _components(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        new = np.minimum(ids, np.where(near, ids, np.inf).min(axis=1))
        if (new == ids).all():
            return ids
        ids = new


def test_cells_of_linked_vectors_are_in_reach():
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(40, 6)), 10, axis=0) + rng.normal(scale=.1, size=(400, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lead = np.c_[vectors[:, :4], np.linalg.norm(vectors[:, 4:], axis=1)]
    cell = ((lead[:, :4] > 0) << np.arange(4)).sum(axis=1)
    low, high = np.full((2, 17, 5), np.inf)  # the last cell is empty
    for i in set(cell.tolist()):
        low[i], high[i] = lead[cell == i].min(axis=0), lead[cell == i].max(axis=0)
    reached = [set(found.tolist()) for found in cells_in_reach(lead, low, high, 0.95)]
    for found, near in zip(reached, vectors @ vectors.T >= 0.95):
        assert set(cell[near].tolist()) <= found
        assert 16 not in found
    assert sum(map(len, reached)) < 400 * 8
