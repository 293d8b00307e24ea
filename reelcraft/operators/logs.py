"""Extraction of typed records from collected job logs.

All functions take the line table ``(file, line_no, line)`` produced by
:func:`reelcraft.sources.text.decode_log_files` (or the joined-text table for
sections). Per-file "first match" and "last occurrence wins" rules are
``min``/``max`` of a struct led by ``line_no``: partial aggregation keeps a
single candidate per file and task, so even a huge file never gathers its
matching lines in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.tokens import WHITESPACE_CLASS

# Result line of a training run: mode, worker count, seconds and accuracy. The two
# measurements need a decimal point. (?s) keeps Unicode line ends inside the line.
RESULT_PATTERN = (r"(?s)RESULT mode=(\w+).*?world_size=([0-9]+).*?train_seconds=([0-9]+\.[0-9]+)"
                  r".*?accuracy=([0-9]+\.[0-9]+)")

# Epoch line of one worker: rank, epoch of epochs, examples seen and mean loss.
EPOCH_PATTERN = (r"(?s)^EPOCH .*?rank=([0-9]+).*?epoch=([0-9]+)/([0-9]+).*?local_examples=([0-9]+)"
                 r".*?local_loss=([0-9]+\.[0-9]+)")

# Query timing line printed by the analysis job.
TIMING_PATTERN = r"TIMING query=([^ ]+) seconds=([0-9]+\.[0-9]+)"

# Start of a cleaning run's missing-value report, and one of its lines.
MISSING_REPORT = "=== MISSING VALUE REPORT ==="
MISSING_PATTERN = rf"^([^:{WHITESPACE_CLASS}]+): missing=([0-9]+), ratio=([0-9]+\.[0-9]+)\z"

# A run of ASCII letters and digits that holds a digit.
NUMBERED_PART = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Settings written as KEY=value lines by run transcripts and driver logs.
DEFAULT_KEYS = ("TIME_START", "TIME_END", "SET_RESULT", "GET_RESULT", "OLD_POD", "NEW_POD",
                "POD_CHANGED", "RAW_ROW_COUNT", "CLEAN_ROW_COUNT", "DROPPED_ROW_COUNT")


def _group(pattern: str, idx: int) -> Column:
    return F.regexp_extract(F.col("line"), pattern, idx)


def log_results(lines: DataFrame, pattern: str = RESULT_PATTERN) -> DataFrame:
    """(file, mode, workers, train_seconds, accuracy) from each file's first result line."""
    matches = (lines.filter(F.col("line").contains("RESULT mode="))
               .filter(F.col("line").rlike(pattern))
               .select("file", F.struct(
                   F.col("line_no"),
                   _group(pattern, 1).alias("mode"),
                   _group(pattern, 2).try_cast("int").alias("workers"),
                   _group(pattern, 3).try_cast("double").alias("train_seconds"),
                   _group(pattern, 4).try_cast("double").alias("accuracy")).alias("r")))
    return (matches.groupBy("file").agg(F.min("r").alias("r"))
            .select("file", "r.mode", "r.workers", "r.train_seconds", "r.accuracy"))


def epoch_loss_history(lines: DataFrame, pattern: str = EPOCH_PATTERN) -> DataFrame:
    """(file, line_no, rank, epoch, epochs, local_examples, local_loss) per epoch line."""
    return (lines.filter(F.col("line").startswith("EPOCH "))
            .filter(F.col("line").rlike(pattern))
            .select("file", "line_no",
                    _group(pattern, 1).try_cast("int").alias("rank"),
                    _group(pattern, 2).try_cast("int").alias("epoch"),
                    _group(pattern, 3).try_cast("int").alias("epochs"),
                    _group(pattern, 4).try_cast("bigint").alias("local_examples"),
                    _group(pattern, 5).try_cast("double").alias("local_loss")))


def key_value_lines(lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """(file, line_no, key, value) for lines that begin with a listed ``KEY=``."""
    parts = F.split(F.col("line"), "=", 2)
    return (lines.select("file", "line_no", parts.alias("_kv"))
            .filter((F.size("_kv") == 2) & F.col("_kv")[0].isin(list(keys)))
            .select("file", "line_no", F.col("_kv")[0].alias("key"),
                    F.col("_kv")[1].alias("value")))


def log_key_values(lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """(file, key, value): the last occurrence of each listed key in each file."""
    kv = key_value_lines(lines, keys)
    return (kv.groupBy("file", "key")
            .agg(F.max(F.struct("line_no", "value")).alias("_last"))
            .select("file", "key", F.col("_last.value").alias("value")))


def cut_section(text: Column, start: str, end: str | None) -> Column:
    """Text from the first ``start`` (kept) to the next ``end`` at or after it (dropped).

    Null when ``start`` is absent, or when ``end`` is given and not found
    after it. Without ``end`` the section runs to the end of the text.
    """
    begin = F.instr(text, start)
    rest = text.substr(begin, F.lit(2147483647))
    if end is None:
        return F.when(begin > 0, rest)
    stop = F.instr(rest, end)
    return F.when((begin > 0) & (stop > 0), rest.substr(F.lit(1), stop - 1))


def log_sections(texts: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """(file, section) for each file holding the markers; others give no row."""
    return (texts.select("file", cut_section(F.col("text"), start, end).alias("section"))
            .filter(F.col("section").isNotNull()))


def timings_from_lines(lines: DataFrame, pattern: str = TIMING_PATTERN) -> DataFrame:
    """(file, line_no, query, seconds) for every timing line."""
    return (lines.filter(F.col("line").contains("TIMING query="))
            .filter(F.col("line").rlike(pattern))
            .select("file", "line_no", _group(pattern, 1).alias("query"),
                    _group(pattern, 2).try_cast("double").alias("seconds")))


def missing_reports(lines: DataFrame) -> DataFrame:
    """(file, column_name, missing_count, missing_ratio) from the missing-value report of
    each file; of several lines for a column the last counts. Look-alikes before the
    report's heading don't."""
    heading = lines.where(F.col("line") == MISSING_REPORT).groupBy("file").agg(F.min("line_no").alias("start"))
    last = (lines.where(F.col("line").contains(": missing=") & F.col("line").rlike(MISSING_PATTERN))
            .groupBy("file", _group(MISSING_PATTERN, 1).alias("column_name"))
            .agg(F.max(F.struct("line_no", _group(MISSING_PATTERN, 2).try_cast("bigint").alias("missing_count"),
                                _group(MISSING_PATTERN, 3).try_cast("double").alias("missing_ratio"))).alias("last")))
    return (last.join(heading, "file").where(F.col("last.line_no") > F.col("start"))
            .select("file", "column_name", "last.missing_count", "last.missing_ratio"))


def missing_ratio_changes(reports: DataFrame) -> DataFrame:
    """``reports`` with ``previous_ratio``, the column's ratio in the nearest earlier run
    that reports it, and ``ratio_change``. Runs are ordered by ``modified_at``, then file.

    Runs are put in order day by day; only the last run of each day is carried on.
    """
    run = F.struct("modified_at", "file", "missing_ratio")
    daily = reports.withColumn("day", F.to_date("modified_at"))
    lasts = daily.groupBy("column_name", "day").agg(F.max(run).alias("last"))
    earlier = F.lag("last.missing_ratio").over(Window.partitionBy("column_name").orderBy("day"))
    within = Window.partitionBy("column_name", "day").orderBy("modified_at", "file")
    previous = F.coalesce(F.lag("missing_ratio").over(within), "carried")
    return (daily.join(lasts.select("column_name", "day", earlier.alias("carried")), ["column_name", "day"])
            .withColumn("previous_ratio", previous)
            .withColumn("ratio_change", F.col("missing_ratio") - F.col("previous_ratio")).drop("day", "carried"))


def message_patterns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Log messages summed up by pattern: the line with everything numbered replaced by
    '#'. Per pattern: lines, files, the first and last time of these files and an example.

    ``files`` holds file and modified_at. Lines are counted per file first, so the most
    common pattern leaves one row per file.
    """
    pattern = F.regexp_replace("line", NUMBERED_PART, "#")
    per_file = (lines.groupBy(pattern.alias("pattern"), "file")
                .agg(F.count("*").alias("lines"), F.min(F.struct("line_no", "line")).alias("first")))
    return (per_file.join(files, "file").groupBy("pattern")
            .agg(F.sum("lines").alias("lines"), F.count("*").alias("files"), F.min("modified_at").alias("first_at"),
                 F.max("modified_at").alias("last_at"), F.min(F.struct("file", "first")).alias("one"))
            .select("pattern", "lines", "files", "first_at", "last_at", F.col("one.first.line").alias("example")))
