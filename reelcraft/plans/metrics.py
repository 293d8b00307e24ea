"""Dashboard metric queries over the stored sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.operators import metrics as M
from reelcraft.sources.tables import read_table

CPU = "node_cpu_seconds"
MEMORY = "container_memory_bytes"

# Instant shown by the memory panel, and its look-back.
MEMORY_AT = "2026-09-14 09:00:00"
MEMORY_LOOKBACK_SECONDS = 300


def counter_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second increase of every CPU counter series over sliding five-minute windows."""
    return M.counter_rate(read_table(spark, tables_dir, CPU))


def cpu_utilization_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy percentage per node and sliding five-minute window."""
    return M.cpu_utilization(read_table(spark, tables_dir, CPU))


def top_memory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 pods using the most working-set memory at the panel's instant."""
    return M.top_memory(read_table(spark, tables_dir, MEMORY), MEMORY_AT, 15,
                        MEMORY_LOOKBACK_SECONDS)


def counter_reset_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CPU counter reset, with the values before and after."""
    return M.counter_resets(read_table(spark, tables_dir, CPU))


def memory_growth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and growth per hour of every container's memory."""
    return M.memory_growth(read_table(spark, tables_dir, MEMORY))


def replica_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change in the number of running pods of each workload."""
    return M.replica_history(read_table(spark, tables_dir, MEMORY))
