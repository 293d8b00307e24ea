"""Dropping lines that many documents share, in a way that can be undone.

An exact table counts, for every distinct line, the documents that hold it. Lines
that reach the limit are also kept in cuckoo filters, one per shard of the keys.
New documents raise the counts and deleted ones lower them; only lines that cross
the limit change the filters. Cleaning a text asks the filters alone, so texts are
never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

SHARD_LINES = 50_000  # lines that a filter holds, on average
BATCH_FILTERS = 128  # filters of half a megabyte that travel with a task at a time
_COUNTED = 500_000  # distinct lines that a task counts before it passes the counts on


def line_keys(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit numbers per line, equal for lines that differ only in the case of
    A-Z or in ASCII white space at their ends."""
    digests = [xxhash.xxh3_128_digest(line.strip().lower()) for line in lines]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


class CuckooFilter:
    """A set of 64-bit keys that may claim others, too, but forgets keys again."""

    BUCKETS, SLOTS = 1 << 15, 4

    def __init__(self, stored: bytes | None = None, print_bits: int = 32):
        self.print_bits = print_bits
        self.table = (np.zeros((self.BUCKETS, self.SLOTS), np.uint32) if stored is None
                      else np.frombuffer(stored, np.uint32).reshape(-1, self.SLOTS).copy())

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 >> 7) & self.BUCKETS - 1

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's mark, which is never zero, and the two buckets that may hold it."""
        bucket = keys & self.BUCKETS - 1
        mark = np.maximum(keys >> 16 & (1 << self.print_bits) - 1, 1)
        return mark, bucket, self._other(bucket, mark)

    def add(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(side.tolist() for side in self._places(keys))):
            at = first if (self.table[first] == 0).any() else second
            for kick in range(500):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
                slot = kick % self.SLOTS
                mark, self.table[at, slot] = int(self.table[at, slot]), mark
                at = self._other(at, mark)
            else:
                raise RuntimeError("the filter is full")

    def remove(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(side.tolist() for side in self._places(keys))):
            at = first if (self.table[first] == mark).any() else second
            self.table[at, np.flatnonzero(self.table[at] == mark)[0]] = 0

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)


def count_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(high, low, documents)``: the rows of ``docs`` that hold each line, blank lines
    left out. Tasks add up their own counts first."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                lines = {line.strip().lower() for line in text.split(b"\n")} - {b""}
                found.update(map(xxhash.xxh3_128_digest, lines))
                if len(found) > _COUNTED:
                    yield packed(found)
                    found = Counter()
        yield packed(found)

    def packed(found: Counter) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        return pd.DataFrame({"high": keys[:, 0], "low": keys[:, 1],
                             "documents": np.fromiter(found.values(), np.int64)})

    texts = docs.where(F.col(text_col) != "").select(F.col(text_col).cast("binary").alias("text"))
    return (texts.mapInPandas(counts, "high long, low long, documents long")
            .groupBy("high", "low").agg(F.sum("documents").alias("documents")))


@dataclass(frozen=True)
class LineIndex:
    """Stored line counts and filters. Changes return a new index and leave the old
    one readable, so an interrupted change does no harm."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    print_bits: int

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = 10, print_bits: int = 32) -> LineIndex:
        """An index without documents, for lines that ``min_documents`` or more will share."""
        return cls(spark.createDataFrame([], "high long, low long, documents long"),
                   spark.createDataFrame([], "shard int, filter binary"), 0, min_documents, print_bits)

    def insert(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """Count the lines of new documents. Every row is a document."""
        return self._changed(count_documents(docs, text_col))

    def delete(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """Take documents out again, given as they were inserted."""
        return self._changed(count_documents(docs, text_col).withColumn("documents", -F.col("documents")))

    def _changed(self, change: DataFrame) -> LineIndex:
        both = (self.counts.withColumn("before", F.col("documents"))
                .unionByName(change.withColumn("before", F.lit(0).cast("long"))))
        counts = land(both.groupBy("high", "low").agg(F.sum("documents").alias("documents"),
                                                      F.sum("before").alias("before"))
                      .where("documents != 0 or before != 0"), "line-counts")
        now, before = (F.col(name) >= self.min_documents for name in ("documents", "before"))
        frequent, lowest = counts.agg(F.count_if(now), F.min("documents")).first()
        if (lowest or 0) < 0:
            raise ValueError("documents to delete were never inserted")
        filters, shards, changes = self.filters, self.shards, counts.where(now != before)
        if frequent > shards * SHARD_LINES:  # leave room for twice as many
            shards = -(-2 * frequent // SHARD_LINES)
            filters, changes = filters.limit(0), counts.where(now)
        return replace(self, counts=counts.where("documents > 0").drop("before"), shards=shards,
                       filters=self._updated(filters, changes.withColumn("enters", now), shards))

    def _updated(self, filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
        bits = self.print_bits

        def update(key: tuple, old: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter(old["filter"].iloc[0] if len(old) else None, bits)
            held.remove(lines.loc[~lines["enters"], "low"].to_numpy())
            held.add(lines.loc[lines["enters"], "low"].to_numpy())
            return pd.DataFrame({"shard": key[0], "filter": [held.table.tobytes()]})

        lines = changes.select(_shard(shards).alias("shard"), "low", "enters")
        return land(filters.groupBy("shard").cogroup(lines.groupBy("shard"))
                    .applyInPandas(update, "shard int, filter binary"), "line-filters")


def _shard(shards: int) -> F.Column:
    return F.pmod("high", F.lit(max(shards, 1))).cast("int")


def drop_shared_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, text, n_lines, n_dropped)``, one row per row of ``docs``, which have to
    be in ``index``.

    Lines held by ``index.min_documents`` documents or more go wherever they occur;
    the others stay as they are, in order. Lines end at ``\\n``. Blank lines stay. A
    null or empty text is one blank line. Other columns are not read.

    A batch of filters visits all texts at a time, so that what travels with a task
    stays bounded. Lines that the filters claim by mistake are looked up in the exact
    counts first; with marks of 32 bits there are hardly any.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    state = texts.withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")})
    for start in range(0, max(index.shards, 1), BATCH_FILTERS):
        if start:
            state = land(state, "cleaned-texts")
        state = _without(state, index, start, start + BATCH_FILTERS)
    return state.select(F.col("id").alias(id_col), F.col("text").cast("string").alias("text"),
                        "n_lines", "n_dropped")


def _without(state: DataFrame, index: LineIndex, start: int, end: int) -> DataFrame:
    """Texts without the frequent lines of the shards from ``start`` to ``end``."""
    shards, bits = index.shards, index.print_bits
    stored = index.filters.where(F.col("shard").between(start, end - 1)).toPandas()
    filters = {shard: CuckooFilter(table, bits) for shard, table in zip(stored["shard"], stored["filter"])}

    def claimed(keys: np.ndarray) -> np.ndarray:
        shard, found = keys[:, 0] % max(shards, 1), np.zeros(len(keys), bool)
        for number in np.unique(shard):
            if number in filters:
                here = shard == number
                found[here] = filters[number].holds(keys[here, 1])
        return found

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[claimed(batch.to_numpy())]

    rare = index.counts.where(F.col("documents") < index.min_documents).select("high", "low")
    mistakes = set(map(tuple, rare.mapInPandas(mistaken, rare.schema).toPandas().to_numpy().tolist()))

    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([clean(text) for text in batch], columns=["text", "n_lines", "n_dropped"])

    def clean(text: bytes) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        keys = line_keys(lines)
        drop = claimed(keys)
        for at in np.flatnonzero(drop) if mistakes else ():
            drop[at] = tuple(keys[at].tolist()) not in mistakes
        drop &= [bool(line.strip()) for line in lines]
        kept = b"\n".join(line for line, gone in zip(lines, drop) if not gone) if drop.any() else text
        return kept, len(lines), int(drop.sum())

    return (state.withColumn("_new", cleaned("text"))
            .select("id", "_new.text", F.coalesce("n_lines", "_new.n_lines").alias("n_lines"),
                    (F.col("n_dropped") + F.col("_new.n_dropped")).alias("n_dropped")))


def shared_line_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    index = LineIndex.empty(spark, min_documents=10).insert(docs)
    return (drop_shared_lines(docs, index)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
