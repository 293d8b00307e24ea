"""Trees of shared openings against a walk over every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from reelcraft.llm.prefix_tree import component_totals

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[:-1] == leaf for o in below if len(o) == len(leaf) + 1)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                  len(leaves), saved, digest))
    return rows


def test_totals_of_a_long_path_and_a_wide_tree():
    size = 3000
    ones = np.ones((size, 1), np.int64)
    path = component_totals(list(range(-1, size - 1)), [1] * size, ones)
    assert path[:, 0].tolist() == list(range(size, 0, -1))
    star = component_totals([-1] + [0] * (size - 1), [1] * size, ones)
    assert star[:, 0].tolist() == [size] + [1] * (size - 1)
