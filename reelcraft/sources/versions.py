"""Tables that are replaced as a whole while others read them.

Every write is a new version in a folder of its own. Readers take the newest complete
one, so they never see half a table, and an interrupted write loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.session import resolve_path
from reelcraft.sources.tables import child_numbers, path_exists


def complete_numbers(spark: SparkSession, path: str, prefix: str = "version-") -> list[int]:
    """Numbers of the completely written folders ``<prefix>N`` under ``path``, in order."""
    return [n for n in child_numbers(spark, path, prefix)
            if path_exists(spark, f"{path}/{prefix}{n}/_SUCCESS")]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table stored at ``path``."""
    return spark.read.parquet(resolve_path(f"{path}/version-{complete_numbers(spark, path)[-1]}"))


def write_current(table: DataFrame, path: str) -> None:
    """Store ``table`` as the new version at ``path``. Earlier versions stay as they are;
    the number of an interrupted one is not used again."""
    taken = child_numbers(table.sparkSession, path, "version-")
    table.write.parquet(resolve_path(f"{path}/version-{max(taken, default=0) + 1}"))
