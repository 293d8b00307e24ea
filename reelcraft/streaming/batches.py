"""Results of a stream, published batch by batch and folded together now and then.

Each micro-batch writes a folder of its own, named by its number, so a batch that runs
again after a failure replaces its own rows. A snapshot holds everything up to and
including the batch it is named by. Readers take the newest complete snapshot and the
batches after it, so what they read stays small however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelcraft.session import resolve_path
from reelcraft.sources.tables import child_numbers
from reelcraft.sources.versions import complete_numbers


def published_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest snapshot and of all later batches."""
    snapshot = complete_numbers(spark, path, "snapshot-")[-1:]
    batches = [n for n in complete_numbers(spark, path, "batch-") if not snapshot or n > snapshot[0]]
    folders = [f"{path}/snapshot-{n}" for n in snapshot] + [f"{path}/batch-{n}" for n in batches]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*map(resolve_path, folders))


def take_snapshot(spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Fold all published rows into one snapshot. Later reads leave the older folders alone."""
    last = max(complete_numbers(spark, path, "batch-"), default=None)
    if last is not None and last not in complete_numbers(spark, path, "snapshot-"):
        rows = fold(published_rows(spark, path, schema))
        rows.write.mode("overwrite").parquet(resolve_path(f"{path}/snapshot-{last}"))


def publisher(path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
              prepare: Callable[[DataFrame], DataFrame], snapshot_every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes ``prepare(batch)`` under ``path`` and
    takes a snapshot after every ``snapshot_every`` batches."""
    def publish(batch: DataFrame, number: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(resolve_path(f"{path}/batch-{number}"))
        if (number + 1) % snapshot_every == 0:
            take_snapshot(batch.sparkSession, path, schema, fold)
    return publish
