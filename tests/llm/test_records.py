"""Shuffling, archives, url verdicts, toxicity and credentials on made-up rows."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from reelcraft.llm import shuffle
from reelcraft.llm.shuffle import communication_matrix
from reelcraft.llm.toxicity import toxicity_query
from reelcraft.llm.warc import parse_records


def test_shuffle_matrix_of_billions_of_rows(monkeypatch):
    counts = [1_500_000_000, 0, 7, 2_500_000_000]
    matrix = communication_matrix(counts, 3, seed=0)
    assert matrix.sum(axis=1).tolist() == counts and np.ptp(matrix.sum(axis=0)) == 1 and matrix.min() >= 0
    assert abs(matrix[0] - 500_000_000).max() < 200_000
    # With room for 4 and 4, 3 rows split 0:3 to 3:0 with the chances 4, 24, 24 and 4 in 56.
    monkeypatch.setattr(shuffle, "NUMPY_LIMIT", 0)
    drawn = Counter(int(communication_matrix([3, 5], 2, seed)[0, 0]) for seed in range(5600))
    assert all(abs(drawn[k] - n) < 5 * n ** 0.5 for k, n in enumerate((400, 2400, 2400, 400)))


def test_archives_are_read_record_by_record():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\r\n\r\na\r\n\r\n"
    for archive in (record * 2 + record[:-6], gzip.compress(record * 2) + gzip.compress(record[:-6])):
        records = parse_records(archive)
        assert [next(records)[-1] for _ in range(2)] == [b"\r\n\r\na"] * 2
        with pytest.raises(ValueError, match="cut off"):
            next(records)
