"""Uniform shuffle of a table into shards of exact size.

How many rows each input partition sends to each shard is drawn first, as one
matrix from the multivariate hypergeometric distribution: its rows add up to the
partitions' counts, its columns to the shards' sizes. Each partition then deals
its rows to shards in a random order of its own, the rows are exchanged, and
every shard is put in random order again. Any arrangement of the rows is equally
likely, and no shard has to be balanced afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from reelcraft.sources.tables import read_table

PIECE_ROWS = 1 << 15  # rows of a shard that one task puts in order, on average
NUMPY_LIMIT = 10**9  # numpy draws from fewer items only


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items, drawn without putting back, are among the ``good`` ones.

    The probabilities follow from their ratios, over all counts within 12 standard
    deviations and 50 of the mean; what lies beyond is too rare for a double to tell.
    """
    total = good + bad
    mean = taken * good / max(1, total)
    reach = 50 + 12 * (mean * (bad / max(1, total)) * ((total - taken) / max(1, total - 1))) ** 0.5
    least = max(0, taken - bad, int(mean - reach))
    k = np.arange(least, min(good, taken, int(mean + reach)), dtype=np.float64)
    ratios = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    chance = np.concatenate([[0.0], np.cumsum(ratios)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return least + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def _draw_row(rng: np.random.Generator, room: np.ndarray, count: int) -> np.ndarray:
    """How many of ``count`` rows go to each shard, given the shards' free places."""
    if room.sum() < NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(room, count, method="marginals")
    row, rest = np.zeros(len(room), np.int64), int(room.sum())
    for shard, free in enumerate(room.tolist()):
        rest -= free
        row[shard] = _draw(rng, free, rest, count)
        count -= int(row[shard])
    return row


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(counts)
    room = np.full(shards, total // shards)
    room[rng.permutation(shards)[:total % shards]] += 1
    matrix = np.zeros((len(counts), shards), np.int64)
    for i, count in enumerate(counts):
        matrix[i] = _draw_row(rng, room, count)
        room = room - matrix[i]
    return matrix


def _deal(sent: np.ndarray, pieces: int, seed: int, partition: int) -> tuple[np.ndarray, ...]:
    """Shard, piece and order key of each row of one partition, in its rows' order."""
    rng = np.random.default_rng([seed, partition])
    shard = rng.permutation(np.repeat(np.arange(len(sent), dtype=np.int32), sent))
    return (shard, rng.integers(pieces, size=len(shard), dtype=np.int32),
            rng.integers(1 << 62, size=len(shard)))


def uniform_shuffle(df: DataFrame, shards: int, seed: int = 0, shard_col: str = "shard",
                    slot_col: str = "slot", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``df`` with each row's shard (from 0) and its place in the shard (from 0, no gaps).

    Shard sizes differ by one at most; with fewer rows than shards some stay
    empty. Repeated rows and nulls are rows like any other, and columns that
    already have the two new names are replaced. ``df`` must read stored data
    without a shuffle of its own, so that a task run again sees the same rows in
    the same order; a partition whose row count has changed fails the job.

    A shard is ordered in pieces of about ``piece_rows`` rows, each by one task:
    a row's piece is random, and the pieces' sizes follow from the random draws
    alone, so the places are known before any row moves.
    """
    spark = df.sparkSession
    df = df.select(*(F.col(f"`{c}`") for c in df.columns if c not in (shard_col, slot_col)))
    counted = dict(df.groupBy(F.spark_partition_id()).count().collect())
    counts = [counted.get(i, 0) for i in range(max(counted, default=-1) + 1)]
    pieces = max(1, -(-sum(counts) // (shards * piece_rows)))
    sent = [row.tobytes() for row in communication_matrix(counts, shards, seed)]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition, row in zip(batch["partition"].to_pylist(), batch["sent"].to_pylist()):
                shard, piece, _ = _deal(np.frombuffer(row, np.int64), pieces, seed, partition)
                size = np.bincount(shard * np.int64(pieces) + piece, minlength=shards * pieces)
                used = np.flatnonzero(size)  # never more than the partition has rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(size[used])], ["cell", "size"])

    cells = spark.createDataFrame(list(enumerate(sent)), "partition int, sent binary")
    size = np.zeros(shards * pieces, np.int64)
    for cell, n in (cells.mapInArrow(sizes, "cell long, size long").groupBy("cell")
                    .agg(F.sum("size")).collect()):
        size[cell] = n
    size = size.reshape(shards, pieces)
    before = (size.cumsum(axis=1) - size).astype(np.int64)

    schema = StructType([*df.schema.fields]).add("_shard", IntegerType()).add(
        "_piece", IntegerType()).add("_before", LongType()).add("_order", LongType())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, done = TaskContext.get().partitionId(), 0
        row = np.frombuffer(sent[partition], np.int64) if partition < len(sent) else []
        shard, piece, order = _deal(row, pieces, seed, partition)
        for batch in batches:
            at = slice(done, done := done + batch.num_rows)
            if done > len(shard):
                break
            new = (shard[at], piece[at], before[shard[at], piece[at]], order[at])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)],
                                             names=schema.fieldNames())
        if done != len(shard):
            raise RuntimeError("the input's partitions changed while it was being shuffled")

    in_piece = Window.partitionBy("_shard", "_piece").orderBy("_order")
    return (df.mapInArrow(dealt, schema)
            .withColumn("_place", F.col("_before") + F.row_number().over(in_piece) - 1)
            .select(*(F.col(f"`{c}`") for c in df.columns), F.col("_shard").alias(shard_col),
                    F.col("_place").alias(slot_col)))


def shard_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return uniform_shuffle(docs, 24, seed=24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
