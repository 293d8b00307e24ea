"""Hard negatives for contrastive training, found exactly.

Anchors that point the same way form clusters. For each cluster the rows of a block
are sorted once by the greatest score that any anchor in the cluster could give them:
the row's length times the cosine of its angle to the cluster's centre, less the
cluster's radius. Every anchor of the cluster walks this list from the top and stops
when the next row's bound falls below the scores it already holds.

Anchors visit all rows in batches of bounded size. The rows stay where they are; only
the best rows of each task leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.llm.tables import land

BATCH_ANCHORS = 20_000  # anchors that visit the rows together
CLUSTER_ANCHORS = 256  # anchors that share a list
_STEP = 1024  # rows of a list that are scored at a time

_FOUND = "query long, id long, score long"
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
           "negative_score long")


@dataclass(frozen=True)
class Anchors:
    """One batch of anchors and what each of its queries looks for: rows of the
    anchor's label or of others, with scores from ``low`` to ``high``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    owner: np.ndarray  # the anchor of each query
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, unit centre and radius (an angle) of each cluster of anchors."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors / np.where(lengths > 0, lengths, 1)
    count = max(1, len(units) // CLUSTER_ANCHORS)
    centres = units[np.random.default_rng(0).choice(len(units), count, replace=False)]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(nearest, column, count) for column in units.T], axis=1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    found = []
    for at, centre in enumerate(centres):
        members = np.flatnonzero(nearest == at)
        for start in range(0, len(members), 2 * CLUSTER_ANCHORS):
            part = members[start:start + 2 * CLUSTER_ANCHORS]
            found.append((part, centre, _angle(units[part] @ centre).max()))
    return found


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows of every query: higher scores first, then smaller ids."""
    found = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < k]


def best_rows(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """``(query, id, score, place)``: the ``k`` best rows of every query, from place 1."""
    groups = clusters(anchors.vectors)
    lengths = np.linalg.norm(anchors.vectors, axis=1)
    queries = [np.flatnonzero(np.isin(anchors.owner, members)) for members, _, _ in groups]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = anchors.low.copy()  # what a row has to score to matter
        held = pd.DataFrame({"query": [], "id": [], "score": []}, dtype=np.int64)
        for batch in batches:
            block = np.frombuffer(b"".join(batch["vector"])).reshape(len(batch), anchors.vectors.shape[1])
            size = np.linalg.norm(block, axis=1)
            units = block / np.where(size > 0, size, 1)[:, None]
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for (_, centre, radius), wanted in zip(groups, queries):
                bound = size * np.cos(np.maximum(_angle(units @ centre) - radius, 0)) + 1e-6 * size
                order = np.argsort(-bound)
                found, walking = [], wanted
                for start in range(0, len(order), _STEP):
                    walking = walking[lengths[anchors.owner[walking]] * bound[order[start]] >= floor[walking]]
                    if not len(walking):
                        break
                    found.append(walk(block, ids, labels, order[start:start + _STEP], walking, floor))
                if found:
                    held = _best(pd.concat([held, *found]), k)
                    last = held.groupby("query")["score"].agg(["size", "min"])
                    full = last[last["size"] == k]
                    floor[full.index] = np.maximum(floor[full.index], full["min"])
        yield held

    def walk(block: np.ndarray, ids: np.ndarray, labels: np.ndarray, at: np.ndarray,
             walking: np.ndarray, floor: np.ndarray) -> pd.DataFrame:
        """Rows of one step that may be among the best, and each query's new floor."""
        owners, place = np.unique(anchors.owner[walking], return_inverse=True)
        score = anchors.vectors[owners] @ block[at].T
        fits = (anchors.labels[owners][:, None] == labels[at]) == anchors.same_label
        fits &= anchors.ids[owners][:, None] != ids[at]
        score = np.where(fits, score, -np.inf)[place]
        score[score > anchors.high[walking][:, None]] = -np.inf
        if len(at) > k:
            floor[walking] = np.maximum(floor[walking], np.partition(score, -k, axis=1)[:, -k])
        query, row = np.nonzero((score >= floor[walking][:, None]) & (score > -np.inf))
        return pd.DataFrame({"query": walking[query], "id": ids[at[row]],
                             "score": score[query, row].astype(np.int64)})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInPandas(search, _FOUND).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k))


def usable_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str,
                scale: int) -> DataFrame:
    """``(id, label, vector)``: the rows that take part, with components as floating
    whole numbers, so that every score below 2**53 is exact."""
    width = rows.agg(F.max(F.size(vector_col))).first()[0] or 0

    def whole(vector: np.ndarray) -> bytes:
        units = np.floor(scale * vector) + 0.0  # no negative zeros, so that equal vectors are equal bytes
        return np.pad(units, (0, width - len(units))).tobytes()

    @F.pandas_udf("binary")
    def packed(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in vectors:
            yield batch.map(whole)

    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
            .select(F.col(id_col).alias("id"),
                    F.struct(F.col(label_col).cast("long").alias("label"), packed(vector).alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def hard_negatives(rows: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose components are cut down to whole
    units of 1/``scale``. An anchor's positives are its ``positives`` best rows with its
    own label. For each of them the ``negatives`` best rows with other labels follow
    whose scores lie within ``percent`` of the positive's. Equal scores are ordered by
    id. Rows whose id is divisible by ``anchor_step`` are the anchors.

    Rows without an id, a label or a vector, or with null or non-finite components, take
    no part. Of rows that repeat an id the one with the smallest label counts; shorter
    vectors end in zeros. Fewer rows than asked for are returned where there are no more.
    """
    spark = rows.sparkSession
    usable = land(usable_rows(rows, id_col, vector_col, label_col, scale), "usable-vectors")
    # Only the first of equal rows can be among the best, whatever the anchor.
    alike = Window.partitionBy("vector", "label").orderBy("id")
    candidates = land(usable.withColumn("copy", F.row_number().over(alike))
                      .where(F.col("copy") <= max(positives, negatives) + 1).drop("copy"), "candidates")
    anchors = usable.where(F.col("id") % anchor_step == 0)
    batches = -(-anchors.count() // BATCH_ANCHORS)
    found = [spark.createDataFrame([], _RESULT)]
    for number in range(batches):
        batch = anchors.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).orderBy("id").toPandas()
        if len(batch):
            found.append(_batch_negatives(candidates, batch, positives, negatives, percent))
    return reduce(DataFrame.unionByName, found)


def _batch_negatives(candidates: DataFrame, batch: pd.DataFrame, positives: int, negatives: int,
                     percent: tuple[int, int]) -> DataFrame:
    """Hard negatives of one batch of anchors, stored."""
    vectors = np.frombuffer(b"".join(batch["vector"])).reshape(len(batch), -1)
    each = np.arange(len(batch))
    no_limit = np.full(len(batch), np.inf)
    anchors = Anchors(vectors, batch["id"].to_numpy(), batch["label"].to_numpy(), each, -no_limit, no_limit, True)
    near = best_rows(candidates, anchors, positives).orderBy("query", "place").toPandas()
    score = near["score"].to_numpy()
    ranges = replace(anchors, owner=near["query"].to_numpy(), low=np.ceil(percent[0] * score / 100),
                     high=np.floor(percent[1] * score / 100), same_label=False)
    pairs = pd.DataFrame({"query": np.arange(len(near)), "anchor_id": anchors.ids[ranges.owner],
                          "positive_id": near["id"], "positive_score": score})
    pairs = candidates.sparkSession.createDataFrame(pairs, "query long, anchor_id long, positive_id long, "
                                                           "positive_score long")
    return land(best_rows(candidates, ranges, negatives).join(pairs, "query")
                .select("anchor_id", "positive_id", F.col("place").alias("rank"),
                        F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score")), "hard-negatives")
