"""Key-value state kept current from a stream of writes.

The stream is a folder of Parquet files of writes. A streaming aggregation
holds, per key, the largest-``seq`` write seen so far (state in the
checkpoint, so a restarted query resumes where it stopped and a late write
never replaces a newer one). Each micro-batch publishes its changed keys
(:mod:`reelcraft.streaming.batches`). The published state is the latest row per
key over the newest snapshot and the changes since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcraft.operators.keyed import kv_latest
from reelcraft.session import resolve_path
from reelcraft.sources.tables import is_single_file, parent_path
from reelcraft.streaming.batches import published_rows, publisher, take_snapshot
from reelcraft.streaming.cpu import finish, start_with_partitions

# State backend for large per-key state: kept on local disk of each executor
# and snapshotted to the checkpoint, rather than in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


STATE = "key string, value string, seq long, written_at timestamp"


def rocksdb_state(spark: SparkSession) -> dict[str, str]:
    """Setting that keeps a query's state in RocksDB, unless the session names a store."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    return {} if spark.conf.get(provider, None) else {provider: ROCKSDB_PROVIDER}


def file_stream(spark: SparkSession, source: str, schema: StructType | str,
                files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files in ``source`` as a stream; a single file is a stream of one."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_single_file(spark, source):
        # Spark streams folders: take the file's own, filtered to its name.
        reader = reader.option("pathGlobFilter", resolve_path(source).rstrip("/").rsplit("/", 1)[1])
        source = parent_path(source)
    return reader.parquet(resolve_path(source))


def run_kv_latest_stream(spark: SparkSession, source: str, schema: StructType | str,
                         checkpoint: str, changes_path: str,
                         files_per_batch: int | None = None,
                         state_partitions: int | None = None,
                         snapshot_every: int = 100,
                         trigger: dict | None = None):
    """Consume the writes in ``source`` into per-key state (restartable).

    By default every write available now is consumed and the call returns;
    call again with the same ``checkpoint`` and ``changes_path`` after new
    files arrive: only the new files are read and the state carries over.
    With a processing-time trigger the running query is returned.
    """
    writes = file_stream(spark, source, schema, files_per_batch)
    trigger = trigger or {"availableNow": True}
    latest = writes.groupBy("key").agg(
        F.max(F.struct("seq", "value", "written_at")).alias("_w"))
    query = start_with_partitions(spark, state_partitions, lambda: latest.writeStream
             .outputMode("update")
             .option("checkpointLocation", resolve_path(checkpoint))
             .foreachBatch(publisher(changes_path, STATE, kv_latest, lambda batch: batch.select("key", "_w.*"),
                                     snapshot_every))
             .trigger(**trigger)
             .start(), rocksdb_state(spark))
    return finish(query, trigger)


def published_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current state table: the latest row per key over what is published."""
    return kv_latest(published_rows(spark, changes_path, STATE))


def compact_published_state(spark: SparkSession, changes_path: str) -> None:
    """Fold all published changes into one row per key, which readers use from then on.
    Run it between stream runs; the stream itself does so every ``snapshot_every`` batches."""
    take_snapshot(spark, changes_path, STATE, kv_latest)
