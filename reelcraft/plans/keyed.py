"""Key-value store jobs and named queries over ``kv_writes`` and ``kv_reads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import keyed as K
from reelcraft.operators.metrics import utc_instant
from reelcraft.operators.reuse import cache_hits
from reelcraft.session import fresh_work_dir
from reelcraft.sources.tables import read_table, table_path
from reelcraft.sources.versions import read_current as read_state, write_current as write_state
from reelcraft.streaming.kv import published_state, run_kv_latest_stream

WRITES = "kv_writes"
READS = "kv_reads"

# Writes before this instant form the stored state; later ones are the batch.
UPSERT_CUTOFF = "2026-09-14 12:00:00"


def upsert_state(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` writes into the state table stored at ``path`` and return it.

    The merged table becomes a new version. Merging the same batch again changes
    no row.
    """
    write_state(K.kv_merge(read_state(spark, path), batch), path)
    return read_state(spark, path)


# --------------------------------------------------------------------------- queries

def kv_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every key in the write log."""
    return K.kv_latest(read_table(spark, tables_dir, WRITES))


def kv_lookup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each read answered from the current state (value or a miss)."""
    state = K.kv_latest(read_table(spark, tables_dir, WRITES))
    reads = read_table(spark, tables_dir, READS).select("read_id", "key")
    return K.kv_lookup(reads, state).select("read_id", "key", "value", "found")


def kv_get_replay_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each read answered with the value visible at its own time."""
    return K.kv_get_replay(read_table(spark, tables_dir, READS),
                           read_table(spark, tables_dir, WRITES))


def kv_upsert_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial state from writes before the cut-off, then the rest merged twice."""
    writes = read_table(spark, tables_dir, WRITES)
    cutoff = utc_instant(UPSERT_CUTOFF)
    path = fresh_work_dir(spark, "kv_state")
    write_state(K.kv_latest(writes.filter(F.col("written_at") < cutoff)), path)
    batch = writes.filter(F.col("written_at") >= cutoff)
    upsert_state(spark, path, batch)
    return upsert_state(spark, path, batch)


def kv_latest_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log consumed as a stream; returns the published state table."""
    source = table_path(tables_dir, WRITES)
    schema = spark.read.parquet(source).schema
    work = fresh_work_dir(spark, "kv_stream")
    run_kv_latest_stream(spark, source, schema, f"{work}/checkpoint", f"{work}/changes")
    return published_state(spark, f"{work}/changes")


def kv_hot_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-written keys of the store with their writers and time span."""
    return K.kv_hot_keys(read_table(spark, tables_dir, WRITES), 20)


def kv_read_staleness_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read: the seq it saw, the key's current seq and the writes since."""
    return K.kv_read_staleness(read_table(spark, tables_dir, READS),
                               read_table(spark, tables_dir, WRITES))


def store_cache_sizing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads answered from memory if the store kept only its most recently used keys."""
    return cache_hits(read_table(spark, tables_dir, WRITES), read_table(spark, tables_dir, READS))


def kv_value_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all values: stored for the writes before the cut-off, with the later
    ones merged in."""
    work, writes = fresh_work_dir(spark, "kv_history"), read_table(spark, tables_dir, WRITES)
    early = F.col("written_at") < utc_instant(UPSERT_CUTOFF)
    write_state(K.value_history(writes.where(early)), f"{work}/history")
    merged, _ = K.merge_history(read_state(spark, f"{work}/history"), writes.where(early), writes.where(~early))
    write_state(merged, f"{work}/history")
    return read_state(spark, f"{work}/history")
