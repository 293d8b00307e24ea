"""Load-test monitor kept current from the stream of finished requests.

Requests arrive as files. The stream remembers every request's id, in state that is
kept on disk, so that a copy never counts, however late it comes; there is no time
limit after which a request would be dropped. Each micro-batch publishes what it adds
to the windows, and a window's numbers are the sum of these parts, so late requests
correct windows that were shown before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcraft.functions.stats import floor_div
from reelcraft.session import resolve_path
from reelcraft.streaming.batches import published_rows, publisher
from reelcraft.streaming.cpu import finish, start_with_partitions
from reelcraft.streaming.kv import file_stream, rocksdb_state

WINDOW_US = 15_000_000
PARTS = "load_run string, start_us long, requests long, failures long, latency_us decimal(38,0)"


def window_parts(requests: DataFrame) -> DataFrame:
    """What distinct requests add to the windows in which they completed."""
    done = F.unix_micros("started_at") + F.col("latency_us")
    return (requests.groupBy("load_run", (floor_div(done, WINDOW_US) * WINDOW_US).alias("start_us"))
            .agg(F.count("*").alias("requests"), F.count_if(~F.coalesce(F.col("status") == 200, F.lit(False)))
                 .alias("failures"), F.sum(F.col("latency_us").cast("decimal(28,0)")).alias("latency_us")))


def added_up(parts: DataFrame) -> DataFrame:
    """One row per run and window."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in
            (("requests", "long"), ("failures", "long"), ("latency_us", "decimal(38,0)"))]
    return parts.groupBy("load_run", "start_us").agg(*sums)


def run_request_monitor(spark: SparkSession, source: str, schema: StructType | str, checkpoint: str, output: str,
                        files_per_batch: int | None = None, state_partitions: int | None = None,
                        snapshot_every: int = 100, trigger: dict | None = None):
    """Count the requests in the files of ``source`` into the windows at ``output``.

    By default every file available now is read and the call returns; call it again with
    the same ``checkpoint`` and ``output`` to go on where it stopped. With a
    processing-time trigger the running query is returned.
    """
    trigger = trigger or {"availableNow": True}
    requests = (file_stream(spark, source, schema, files_per_batch)
                .select("request_id", "load_run", "started_at", "latency_us", "status").dropDuplicates(["request_id"]))
    query = start_with_partitions(spark, state_partitions, lambda: requests.writeStream
             .option("checkpointLocation", resolve_path(checkpoint))
             .foreachBatch(publisher(output, PARTS, added_up, window_parts, snapshot_every))
             .trigger(**trigger)
             .start(), rocksdb_state(spark))
    return finish(query, trigger)


def monitored_windows(spark: SparkSession, output: str) -> DataFrame:
    """Requests, failures and mean latency per run and window, as far as they are counted.
    It can be read at any time, also while the stream runs."""
    start = F.col("start_us")
    return added_up(published_rows(spark, output, PARTS)).select(
        "load_run", F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + WINDOW_US).alias("window_end"), "requests", "failures",
        (F.col("failures") / F.col("requests")).alias("failure_share"),
        (F.col("latency_us").cast("double") / F.col("requests") / 1000).alias("mean_latency_ms"))
