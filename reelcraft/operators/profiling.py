"""Profiling: schema, preview, missing values, row audit and numeric summary.

Each report is a single aggregation pass (one ``agg`` with one expression per
column, partial-aggregated in every task) followed by an ``unpivot`` of the
one-row result, so the cost is one scan regardless of the column count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, StringType,
                               StructField, StructType)

from reelcraft.operators.cleaning import keep_condition

SCHEMA_REPORT = StructType([
    StructField("position", IntegerType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
    StructField("nullable", BooleanType()),
])


def describe_schema(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """(position, column_name, data_type, nullable) from the DataFrame's schema."""
    spark = spark or df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns, nulls first).

    ``orderBy`` followed by ``limit`` runs as a per-task top-n and a merge,
    never a full sort.
    """
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def _unpivot_counts(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """Aggregate one count per column in a single pass, then turn it into rows."""
    aggregated = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[e.alias(f"_c{i}") for i, e in enumerate(exprs.values())])
    stack_args = ", ".join(f"'{_sql_str(name)}', _c{i}" for i, name in enumerate(exprs))
    return aggregated.select(
        "_rows", F.expr(f"stack({len(exprs)}, {stack_args}) AS (column_name, {value_name})"))


def _sql_str(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or text that is empty once U+0020 spaces are trimmed from both ends."""
    col = F.col(name)
    return col.isNull() | (F.trim(col.cast("string"), F.lit(" ")) == "")


def is_null_or_nan(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_report(df: DataFrame) -> DataFrame:
    """(column_name, missing_count, missing_ratio); ratio is 0.0 with no rows."""
    exprs = {name: F.count_if(is_missing(df, name)) for name in df.columns}
    counts = _unpivot_counts(df, exprs, "missing_count")
    ratio = F.when(F.col("_rows") > 0, F.col("missing_count") / F.col("_rows")).otherwise(0.0)
    return counts.select("column_name", "missing_count", ratio.alias("missing_ratio"))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count): nulls, plus NaN in floating columns."""
    exprs = {name: F.count_if(is_null_or_nan(df, name)) for name in df.columns}
    return _unpivot_counts(df, exprs, "null_count").select("column_name", "null_count")


def row_audit(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """(raw_rows, clean_rows, dropped_rows) under the drop rule for ``subset``."""
    keep = keep_condition(df, list(subset))
    return (df.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(keep).alias("clean_rows"))
            .withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows")))


NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, mean, stddev, min, max) as doubles, one row per present column."""
    present = [c for c in columns if c in df.columns]
    aggs = []
    for i, name in enumerate(present):
        col = F.col(name).cast("double")
        aggs += [F.avg(col).alias(f"_m{i}"), F.stddev_samp(col).alias(f"_s{i}"),
                 F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}")]
    stack_args = ", ".join(f"'{_sql_str(n)}', _m{i}, _s{i}, _lo{i}, _hi{i}"
                           for i, n in enumerate(present))
    return df.agg(*aggs).select(
        F.expr(f"stack({len(present)}, {stack_args}) AS (column_name, mean, stddev, min, max)"))
