"""Benchmark-timing and load-test jobs and named queries.

* :func:`run_performance_compare` - read a timing CSV, validate it, add each
  run's speedup over the baseline engine and write the result CSV.
* request and load-test summaries over the stored ``request_log`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import runs as R
from reelcraft.operators.metrics import busy_during
from reelcraft.operators.cleaning import missing_columns
from reelcraft.session import fresh_work_dir, resolve_path
from reelcraft.sources.files import CSV_READ_OPTIONS, sink_csv
from reelcraft.sources.tables import path_exists, read_table, table_path
from reelcraft.streaming.requests import monitored_windows, run_request_monitor

TIMINGS = "run_timings"
REQUESTS = "request_log"

# Output schema of the timing comparison, in column order.
COMPARE_SCHEMA = ("engine string, executors int, query string, run int, seconds double, "
                  "speedup_vs_pandas double, notes string")

# Columns a timing CSV must provide.
REQUIRED_TIMING_COLUMNS = ("engine", "executors", "query", "run", "seconds")


# A number as the timing tables write it; Java's suffixes (12d) are not numbers.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_timing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a timing CSV (all fields as text, a BOM is ignored).

    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for
    missing columns or a non-numeric ``seconds`` value. An empty file gives
    an empty, correctly typed result.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    # Fields stay text until validated; an empty field is null while a quoted
    # empty string stays empty (nothing else is taken for null).
    raw = (spark.read.options(**CSV_READ_OPTIONS)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "\u0000").option("inferSchema", "false")
           .csv(resolve_path(path)))
    if not raw.columns:
        return spark.createDataFrame([], COMPARE_SCHEMA).drop("speedup_vs_pandas")
    missing = missing_columns(raw.columns, REQUIRED_TIMING_COLUMNS)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    bad = raw.filter(F.col("seconds").isNotNull() & (F.col("seconds") != "")
                     & ~F.trim("seconds").rlike(NUMBER))
    example = bad.select("seconds").limit(1).collect()
    if example:
        raise ValueError(f"seconds must be numeric, found {example[0][0]!r}")
    typed = raw.select(F.col("engine"), F.col("executors").try_cast("int").alias("executors"),
                       F.col("query"), F.col("run").try_cast("int").alias("run"),
                       F.nullif(F.col("seconds"), F.lit("")).try_cast("double").alias("seconds"),
                       F.col("notes") if "notes" in raw.columns else F.lit("").alias("notes"))
    return typed


def run_performance_compare(spark: SparkSession, input_path: str,
                            output_path: str | None = None) -> DataFrame:
    """Add speedup over the baseline engine to every run of a timing CSV."""
    timings = read_timing_csv(spark, input_path)
    result = R.speedup_vs_baseline(timings)
    if output_path is not None:
        sink_csv(result, output_path)
    return result


def load_test_impact(requests: DataFrame, samples: DataFrame, before_seconds: int = 300) -> DataFrame:
    """Per load-test run: when it ran, its requests, and the processors' load during the
    run and in the ``before_seconds`` before it."""
    runs = R.request_spans(requests).groupBy("load_run").agg(
        F.min("start_us").alias("start"), F.max("end_us").alias("end"), F.count("*").alias("requests"))

    def busy(name: str, start: F.Column, end: F.Column) -> DataFrame:
        spans = runs.select(F.col("load_run").alias("span_id"), start.alias("from_us"), end.alias("to_us"))
        return busy_during(spans, samples).select(F.col("span_id").alias("load_run"), F.col("busy").alias(name))

    earlier = busy("busy_before", F.col("start") - before_seconds * 1_000_000, F.col("start") - 1)
    return (runs.join(earlier, "load_run", "left").join(busy("busy_during", F.col("start"), F.col("end")), "load_run", "left")
            .select("load_run", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
                    "requests", "busy_before", "busy_during",
                    (F.col("busy_during") - F.col("busy_before")).alias("busy_change")))


# --------------------------------------------------------------------------- queries

def speedup_vs_baseline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed run with its speedup over the baseline engine on the same query."""
    return R.speedup_vs_baseline(read_table(spark, tables_dir, TIMINGS))


def scaling_efficiency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup and parallel efficiency per engine, query and executor count."""
    return R.scaling_efficiency(read_table(spark, tables_dir, TIMINGS))


def request_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-test outcome per target URL."""
    return R.request_summary(read_table(spark, tables_dir, REQUESTS), "url")


def load_test_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-test outcome per load-test run."""
    return R.request_summary(read_table(spark, tables_dir, REQUESTS), "load_run")


def approx_latency_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per URL."""
    return R.latency_percentiles(read_table(spark, tables_dir, REQUESTS), "url")


def request_error_breakdown_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per load-test run, url and status, with the first error."""
    return R.request_error_breakdown(read_table(spark, tables_dir, REQUESTS))


def request_latency_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per load-test run, url and latency band."""
    return R.latency_histogram(read_table(spark, tables_dir, REQUESTS))


def load_test_concurrency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests each load-test run kept open at once."""
    return R.open_requests(read_table(spark, tables_dir, REQUESTS))


def load_test_impact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processor load during each load-test run against the five minutes before it."""
    return load_test_impact(read_table(spark, tables_dir, REQUESTS), read_table(spark, tables_dir, "node_cpu_seconds"))


def parallel_fraction_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parallel share and greatest possible speedup of every engine and query."""
    return R.parallel_fraction(read_table(spark, tables_dir, TIMINGS))


def load_test_monitor_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log read as a stream; the monitor's windows after its last request."""
    source = table_path(tables_dir, REQUESTS)
    work = fresh_work_dir(spark, "request_monitor")
    run_request_monitor(spark, source, spark.read.parquet(source).schema, f"{work}/checkpoint", f"{work}/windows")
    return monitored_windows(spark, f"{work}/windows")
