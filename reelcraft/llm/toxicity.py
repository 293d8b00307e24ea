"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed: every word, its opening bytes (which inflected forms of a
word share), pairs of neighbouring words and pairs that skip one word. Each
feature has a learning rate of its own, and the L1 penalty leaves a weight at
zero until the feature has earned it, so the fitted model is a short list of
weights that travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

BITS = 20  # features are hashed to 2**BITS weights
STEMS = (4, 5, 6)  # lengths in bytes of the word openings that count as features
SHARD_EXAMPLES = 5_000  # labelled texts that one task learns from, at most
SHARD_BYTES = 64 << 20  # and their bytes, on average
_PIECE = 1 << 20  # bytes whose features are computed at a time

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(length, base, np.uint64)])
                 for base in (_BASE, inverse))


def hashed_features(texts: list[str], bits: int = BITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed features of whole texts, about a megabyte of texts at a time.

    Yields the number of the first text of a piece and, for every feature occurrence
    in the piece, the text counted from there and the feature.
    """
    start = 0
    while start < len(texts):
        piece, size = [], 0
        while start + len(piece) < len(texts) and (not piece or size < _PIECE):
            piece.append(texts[start + len(piece)].lower().encode())
            size += len(piece[-1]) + 1
        yield start, *_piece_features(piece, bits)
        start += len(piece)


def _piece_features(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.diff(_WORD_BYTE[data].view(np.int8), prepend=np.int8(0))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begin, side="right")
    power, inverse = _powers(max(_PIECE, 1 << int(len(data)).bit_length()))
    # The hash of any run of bytes is a difference of two sums over the whole piece.
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:len(data)])]

    def run_hash(stop: np.ndarray, kind: int) -> np.ndarray:
        return (sums[stop] - sums[begin]) * inverse[begin] + np.uint64(kind)

    word = run_hash(end, 0)
    hashes, owners = [word], [text]
    for size in STEMS:
        longer = end - begin >= size
        hashes.append(run_hash(np.minimum(end, begin + size), size)[longer])
        owners.append(text[longer])
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = (word[:-gap] * np.uint64(0xBF58476D1CE4E5B9) + word[gap:]) ^ np.uint64(gap)
        hashes.append(pair[same])
        owners.append(text[gap:][same])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return np.concatenate(owners), (mixed >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights, and the bias that every text has."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int = BITS

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic. Repeats of a feature count once."""
        weight = np.zeros(1 << self.bits)
        weight[self.features] = self.weights
        total = np.zeros(len(texts))
        for start, text, feature in hashed_features(texts, self.bits):
            used = weight[feature] != 0
            once = np.unique((text[used] << self.bits) | feature[used])
            sums = np.bincount(once >> self.bits, weight[once & ((1 << self.bits) - 1)])
            total[start:start + len(sums)] = sums
        return 1 / (1 + np.exp(-(total + self.bias).clip(-500, 500)))


def ftrl(texts: list[str], labels: np.ndarray, bits: int = BITS, epochs: int = 6,
         alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0,
         l2: float = 0.1) -> ToxicityModel:
    """Fit one model to ``texts`` in the order given; ``labels`` are 0 or 1."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    rows = [np.unique(feature).astype(np.int32) for text in texts for _, _, feature in hashed_features([text], bits)]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for row, label in zip(rows, labels):
            at = np.append(row, 1 << bits)  # the last weight is the bias
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    w = weights(slice(None))
    features = np.flatnonzero(w[:-1])
    return ToxicityModel(features, w[features], float(w[-1]), bits)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_examples: int = 20_000) -> ToxicityModel:
    """Fit a model to the labelled texts.

    At most ``max_examples`` labelled ids are used, chosen by a hash of the id.
    Tasks learn from about ``SHARD_EXAMPLES`` texts or ``SHARD_BYTES`` each and their
    weights are averaged. An id with several labels counts as toxic if one of them says so;
    null ids and labels are not used. Without examples every text scores 0.5.
    """
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
              .groupBy("_id").agg(F.max("_label").cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_examples))
    examples = land(docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
                    .join(F.broadcast(sample), "_id"), "labelled-texts")
    count, size = examples.agg(F.count("*"), F.sum(F.octet_length("_text"))).first()
    if not count:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    shards = max(-(-count // SHARD_EXAMPLES), -(-size // SHARD_BYTES))
    examples = examples.withColumn("_shard", F.pmod(F.xxhash64(F.lit(1), "_id"), F.lit(shards)))

    def fit(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values(["_id", "_text"]).sample(frac=1, random_state=0)
        model = ftrl(examples["_text"].tolist(), examples["_label"].to_numpy())
        return pd.DataFrame({"feature": np.append(model.features, 1 << BITS),
                             "weight": np.append(model.weights, model.bias)})

    # One row per non-zero weight, of which there are at most 2**BITS.
    weights = (examples.groupBy("_shard").applyInPandas(fit, "feature long, weight double")
               .groupBy("feature").agg((F.sum("weight") / shards).alias("weight"))
               .orderBy("feature").toPandas())
    if weights.empty:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    return ToxicityModel(weights["feature"].to_numpy()[:-1], weights["weight"].to_numpy()[:-1],
                         float(weights["weight"].iloc[-1]))


def toxicity_column(model: ToxicityModel, text_col: str = "text") -> Column:
    """Score of every whole text between 0 and 1; null texts count as empty."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch.fillna("").tolist()), dtype="float64")
    return scores(F.col(text_col))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document, by a model that has not seen the held-out third of the ids."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_column(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
