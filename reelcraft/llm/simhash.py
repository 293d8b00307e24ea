"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is eight positional bytes. Two fingerprints that differ in at most
``d`` bits differ in at most ``d`` bytes, so they share at least ``8 - d`` of
them. The inverted index therefore files every distinct fingerprint under each
choice of ``8 - d`` positional bytes: two fingerprints meet in a posting exactly
when their tally of shared positional bytes reaches that guaranteed minimum.
Postings of single bytes would hold 1/256 of the corpus each and their tallies
would grow with its square; these hold near copies only. The bit distance of
every pair that meets is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.components import connected_components
from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are unpacked at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    A-Z is lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """:func:`fingerprint` of a text column."""
    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")
    return prints(F.col(text))


@cache
def _flips(varying: int, most: int) -> np.ndarray:
    """Every way to flip 1 to ``most`` of the bits set in ``varying``."""
    bits = [1 << i for i in range(64) if varying >> i & 1]
    return np.array([sum(c) for n in range(1, most + 1) for c in combinations(bits, n)], np.uint64)


def _posting_links(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside one posting, found by looking up each fingerprint's neighbours.

    Only ``most`` bytes are free in a posting, so the neighbours are few and the
    work is linear in the posting's length.
    """
    prints = np.unique(prints)
    flips = _flips(int(np.bitwise_or.reduce(prints ^ prints[0])), most)
    near = prints[:, None] ^ flips
    at = np.searchsorted(prints, near).clip(max=len(prints) - 1)
    row, flip = np.nonzero((prints[at] == near) & (near > prints[:, None]))
    return prints[row], near[row, flip]


def _links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links of all postings of a partition sorted by posting key."""
    held_key, held = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held_key = np.concatenate([held_key, batch["posting"].to_numpy()])
            held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
        starts = np.flatnonzero(np.r_[True, held_key[1:] != held_key[:-1]]) if len(held) else []
        ends = np.r_[starts[1:], len(held)] if len(held) else []
        if batch is not None and len(starts):  # the last posting may go on in the next batch
            keep, starts, ends = starts[-1], starts[:-1], ends[:-1]
        else:
            keep = len(held)
        found = [_posting_links(held[s:e], most) for s, e in zip(starts, ends) if e - s > 1]
        held_key, held = held_key[keep:], held[keep:]
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one distinct ``fingerprint`` per row. A pair that meets in
    several postings is returned once.
    """
    masks = []
    for free in combinations(range(8), max_distance):
        mask = ~sum(0xFF << 8 * i for i in free) & (1 << 64) - 1
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    postings = prints.select("fingerprint", F.explode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("posting"))
    return (postings.repartition("posting").sortWithinPartitions("posting")
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")
            .distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Return ``(id_col, text_hash, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id among all documents whose fingerprints
    are joined by links of at most ``max_distance`` bits. Texts with equal
    fingerprints are indexed once. ``text_hash`` tells apart rows that repeat an
    id. Null texts count as empty; a null id is never a component's name unless
    no member has one. Other columns of ``docs`` are not read.
    """
    prints = land(docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
                              fingerprint_column(text_col, shingle_words).alias("fingerprint")),
                  "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(fingerprint_links(classes, max_distance))
    classes = land(classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .select("fingerprint", "first_id",
                           F.coalesce("component", "fingerprint").alias("root")), "classes")
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(id_col, "text_hash", "fingerprint", "component_id"))


def near_duplicate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
