"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelcraft.session import fresh_work_dir, resolve_path


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = resolve_path(fresh_work_dir(df.sparkSession, name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
