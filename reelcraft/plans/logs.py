"""Log jobs and named queries over the stored ``log_files`` table.

``log_files`` holds one row per collected file (path, bytes). Files are
decoded and split into lines in parallel, one task per group of files; the
extraction rules live in :mod:`reelcraft.operators.logs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import logs as L
from reelcraft.operators.runs import scaling_against_single
from reelcraft.session import fresh_work_dir
from reelcraft.sources.files import scan_csv, sink_csv
from reelcraft.sources.tables import read_table
from reelcraft.sources.text import decode_log_files, joined_text

LOG_FILES = "log_files"

# Markers around the run statistics printed by the cleaning job.
STATS_START = "RAW_ROW_COUNT="
STATS_END = "=== CLEANING COMPLETE"

# Markers around the restart part of a store restart transcript.
RESTART_START = "=== RESTART ==="
RESTART_END = "=== END RESTART ==="

# Transcript settings reported by the restart evidence job, with their columns.
EVIDENCE_KEYS = {"TIME_START": "time_start", "TIME_END": "time_end",
                 "SET_RESULT": "set_result", "GET_RESULT": "get_result",
                 "OLD_POD": "old_pod", "NEW_POD": "new_pod"}

SCALING_SCHEMA = ("file string, mode string, workers int, train_seconds double, "
                  "accuracy double, speedup double, parallel_efficiency double")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file, line_no, line)`` for every stored log file."""
    return decode_log_files(read_table(spark, tables_dir, LOG_FILES).select("path", "content"))


def log_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file, text)`` with line ends normalised to LF."""
    return joined_text(read_table(spark, tables_dir, LOG_FILES).select("path", "content"))


def log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file, modified_at)`` for every stored log file."""
    return read_table(spark, tables_dir, LOG_FILES).select(F.col("path").alias("file"), "modified_at")


def restart_evidence(files: DataFrame) -> DataFrame:
    """Per transcript file: the set/get results, pods, times and the restart section.

    Two per-file results joined on the file: the section cut from the file's
    text, and the last occurrence of each setting among its lines (one
    partial aggregation over the lines; the text is never copied per line).
    """
    transcripts = files.filter(F.col("path").contains("/transcript/"))
    sections = joined_text(transcripts).select(
        "file", L.cut_section(F.col("text"), RESTART_START, RESTART_END).alias("restart_section"))
    kv = L.key_value_lines(decode_log_files(transcripts), list(EVIDENCE_KEYS))
    last = kv.groupBy("file").agg(*[
        F.max(F.when(F.col("key") == key, F.struct("line_no", "value"))).alias(col)
        for key, col in EVIDENCE_KEYS.items()])
    return (sections.join(last, "file", "left")
            .select("file", *[F.col(f"{c}.value").alias(c) for c in EVIDENCE_KEYS.values()],
                    "restart_section"))


def training_scaling_summary(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Training results with speedup and parallel efficiency, optionally written as CSV."""
    summary = scaling_against_single(L.log_results(lines))
    if output is not None:
        sink_csv(summary, output)
    return summary


# --------------------------------------------------------------------------- queries

def scan_log_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored log file as (file, line_no, line)."""
    return log_lines(spark, tables_dir)


def log_results_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training log's result fields from its first result line."""
    return L.log_results(log_lines(spark, tables_dir))


def epoch_loss_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch worker loss records from the training logs."""
    return L.epoch_loss_history(log_lines(spark, tables_dir))


def log_key_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last value of each listed KEY=value setting per log file."""
    return L.log_key_values(log_lines(spark, tables_dir))


def log_sections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-statistics section of each cleaning driver log."""
    return L.log_sections(log_texts(spark, tables_dir), STATS_START, STATS_END)


def timings_from_driver_logs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query timing line printed by the analysis jobs."""
    return L.timings_from_lines(log_lines(spark, tables_dir))


def training_scaling_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-summary job: results CSV written, then read back."""
    target = fresh_work_dir(spark, "training_scaling_summary")
    training_scaling_summary(log_lines(spark, tables_dir), target)
    return scan_csv(spark, target, schema=SCALING_SCHEMA)


def restart_evidence_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-restart transcript: set/get results, pods, times and the restart section."""
    return restart_evidence(read_table(spark, tables_dir, LOG_FILES).select("path", "content"))


def cleaning_quality_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each column's missing share changes from one cleaning run to the next."""
    reports = L.missing_reports(log_lines(spark, tables_dir)).join(log_times(spark, tables_dir), "file")
    return L.missing_ratio_changes(reports).select(
        "file", "modified_at", "column_name", "missing_count", "missing_ratio", "previous_ratio", "ratio_change")


def log_message_patterns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each kind of message occurs in all logs, and when it first did."""
    return L.message_patterns(log_lines(spark, tables_dir), log_times(spark, tables_dir))
