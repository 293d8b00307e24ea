"""CSV and Parquet sources and sinks with the catalog jobs' conventions.

CSV is read as UTF-8 with a header, RFC-4180 doubled quotes and line breaks
inside quoted fields. Such files cannot be split at arbitrary byte offsets, so
a multi-line read of one large file is a single task; ``partitions`` spreads
the rows afterwards. Prefer many CSV files, or convert to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcraft.session import resolve_path

# Reader options shared by every CSV input: header line, UTF-8, quoted fields
# that may hold line breaks, and quotes escaped by doubling them.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

# Writer options: doubled quotes, quote only when needed, and keep leading and
# trailing white space so text survives a round trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             partitions: int | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV file or folder.

    With ``schema`` no inference pass is made; without it types are inferred
    (one extra scan). ``partitions`` repartitions after the read so that later
    stages are parallel even when a single multi-line file was one split.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    # Whitespace inside fields is data: never trim it on read either.
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(resolve_path(path))
    if partitions:
        df = df.repartition(partitions)
    return df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet input (the analysis job's ``--format parquet`` option)."""
    return spark.read.parquet(resolve_path(path))


def sink_parquet(df: DataFrame, path: str) -> None:
    """Write unpartitioned Parquet, replacing whatever the target held."""
    df.write.mode("overwrite").parquet(resolve_path(path))


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and doubled quotes, replacing the target.

    Leading and trailing white space is kept, so the output reads back with
    :func:`scan_csv` to the same values (empty strings come back as null).
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(resolve_path(path))
