"""Access to the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from reelcraft.session import fresh_work_dir, resolve_path


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{resolve_path(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, so that a
    lost executor costs a read and not a recomputation."""
    path = resolve_path(fresh_work_dir(df.sparkSession, name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(resolve_path(path))
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _local(path: str) -> str | None:
    """The local file-system path of a ``file:`` location, else None."""
    location = resolve_path(path)
    return re.sub("^file:/+", "/", location) if location.startswith("file:") else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    try:
        hadoop_path, fs = _hadoop_path(spark, path)
    except Exception:
        # Sessions without a local JVM gateway (Spark Connect): local paths only.
        local = _local(path)
        return os.path.exists(local) if local else True
    return bool(fs.exists(hadoop_path))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder of files."""
    try:
        hadoop_path, fs = _hadoop_path(spark, path)
    except Exception:
        local = _local(path)
        return bool(local) and os.path.isfile(local)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the entries ``<prefix>N`` in the folder ``path``, in order."""
    if not path_exists(spark, path):
        return []
    hadoop_path, fs = _hadoop_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(int(n.removeprefix(prefix)) for n in names if re.fullmatch(f"{prefix}[0-9]+", n))


def parent_path(path: str) -> str:
    """The folder holding ``path``."""
    return resolve_path(path).rstrip("/").rsplit("/", 1)[0]
