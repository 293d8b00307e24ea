"""Benchmark-run and load-test analytics.

Per-group baselines (the single-machine engine's mean per query, the
one-executor mean per engine and query) are small aggregates joined back to
the rows; adaptive execution broadcasts them at run time when their measured
size allows and keeps a shuffle join otherwise. Global baselines use a scalar
subquery rather than a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.stats import floor_div

TIMING_COLUMNS = ("engine", "executors", "query", "run", "seconds")


def _positive(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def speedup_vs_baseline(timings: DataFrame, baseline: str = "pandas",
                        out_col: str = "speedup_vs_pandas") -> DataFrame:
    """Every run with the baseline engine's mean seconds on its query over its own.

    Baseline rows are those whose engine, lower-cased (not trimmed), equals
    ``baseline``. The ratio is null without a baseline mean or when seconds
    is not positive. An absent ``notes`` column becomes empty text.
    """
    if "notes" not in timings.columns:
        timings = timings.withColumn("notes", F.lit(""))
    means = (timings.filter(F.lower(F.col("engine")) == baseline.lower())
             .groupBy("query").agg(F.avg("seconds").alias("_base")))
    ratio = F.when(F.col("_base").isNotNull() & _positive(F.col("seconds")),
                   F.col("_base") / F.col("seconds"))
    return (timings.join(means, "query", "left")
            .select(*TIMING_COLUMNS, ratio.alias(out_col), "notes"))


def scaling_efficiency(runs: DataFrame, by: Sequence[str] = ("engine", "query"),
                       workers: str = "executors", seconds: str = "seconds") -> DataFrame:
    """Speedup and parallel efficiency of each worker count against one worker."""
    keys = list(by)
    valid = runs.filter((F.col(workers) >= 1) & F.col(seconds).isNotNull()
                        & ~F.isnan(F.col(seconds)))
    groups = valid.groupBy(*keys, workers).agg(F.count(F.lit(1)).alias("runs"),
                                               F.avg(seconds).alias("mean_seconds"))
    single = (groups.filter(F.col(workers) == 1)
              .select(*keys, F.col("mean_seconds").alias("_one")))
    speedup = F.when(F.col("_one").isNotNull() & (F.col("mean_seconds") > 0),
                     F.col("_one") / F.col("mean_seconds"))
    return (groups.join(single, keys, "left")
            .select(*keys, workers, "runs", "mean_seconds", speedup.alias("speedup"))
            .withColumn("parallel_efficiency", F.col("speedup") / F.col(workers)))


def scaling_against_single(results: DataFrame, workers: str = "workers",
                           seconds: str = "train_seconds") -> DataFrame:
    """Add speedup and parallel efficiency against the mean one-worker time.

    The one-worker mean is a single number, computed as a scalar subquery.
    """
    base = results.filter(F.col(workers) == 1).agg(F.avg(seconds)).scalar()
    speedup = F.when(_positive(F.col(seconds)), base / F.col(seconds))
    return (results.withColumn("speedup", speedup)
            .withColumn("parallel_efficiency", F.col("speedup") / F.col(workers)))


def _round_ratio(numerator: str, denominator: str, digits: int = 3) -> Column:
    """numerator / denominator (non-negative columns) rounded half away from zero.

    Exact integral arithmetic: round(n / d, k) = floor((2 * 10^k * n + d) / (2d)) / 10^k.
    """
    scale = 10 ** digits
    return (F.expr(f"(CAST({numerator} AS DECIMAL(38,0)) * {2 * scale} + {denominator}) "
                   f"div (2 * CAST({denominator} AS DECIMAL(38,0)))") / scale)


def _once(requests: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """The columns of every request. Copies of a request are equal and count once."""
    return requests.select(id_col, *columns).distinct()


def request_summary(requests: DataFrame, by: str | Sequence[str] = "url",
                    id_col: str = "request_id") -> DataFrame:
    """Per group: requests, successes, failures, elapsed, throughput, latency, first error.

    Re-shipped copies (equal ``request_id``) count once. Completion is
    ``started_at + latency_us``; elapsed is last completion minus first start.
    Rates and latencies are rounded to 3 decimals, half away from zero, from
    exact integer-microsecond arithmetic. Error texts are taken from the failed
    requests alone, so that all others pass as a few numbers.
    """
    keys = [by] if isinstance(by, str) else list(by)
    distinct = _once(requests, id_col, *keys, "started_at", "latency_us", "status")
    start_us = F.unix_micros(F.col("started_at"))
    end_us = start_us + F.col("latency_us")
    failed = ~F.coalesce(F.col("status") == 200, F.lit(False))
    agg = (distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~failed).alias("successes"),
        F.min(start_us).alias("_first_start"),
        F.max(end_us).alias("_last_end"),
        F.sum(F.col("latency_us").cast("decimal(38,0)")).alias("_lat_sum"),
        F.max("latency_us").alias("_lat_max")))
    errors = (requests.filter(failed).groupBy(*(F.col(k).alias(f"_{k}") for k in keys))
              .agg(F.min(F.struct(end_us.alias("c"), F.col(id_col).alias("i"),
                                  F.col("detail").alias("d"))).alias("_err")))
    agg = agg.join(errors, [agg[k].eqNullSafe(errors[f"_{k}"]) for k in keys], "left")
    return (agg.withColumn("_elapsed_us", F.col("_last_end") - F.col("_first_start"))
            .withColumn("_rps_num", F.col("requests") * F.lit(1_000_000))
            .select(*keys, "requests", "successes",
                    (F.col("requests") - F.col("successes")).alias("failures"),
                    _round_ratio("_elapsed_us", "1000000").alias("elapsed_seconds"),
                    F.when(F.col("_elapsed_us") != 0, _round_ratio("_rps_num", "_elapsed_us"))
                    .alias("requests_per_second"),
                    (_round_ratio("_lat_sum", "requests", 0) / 1000).alias("mean_latency_ms"),
                    (F.col("_lat_max") / 1000).alias("max_latency_ms"),
                    F.col("_err.d").alias("first_error")))


def latency_percentiles(requests: DataFrame, by: str = "url",
                        quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                        accuracy: int = 10000, id_col: str = "request_id") -> DataFrame:
    """Per group: exact request count and approximate latency quantiles in ms.

    The quantile sketch is mergeable, so the dominant URL is summarised in
    every task and merged rather than sorted in one place.
    """
    names = [f"p{round(q * 100)}_ms" for q in quantiles]
    distinct = _once(requests, id_col, by, "latency_us")
    q = F.percentile_approx(F.col("latency_us") / 1000.0, list(quantiles), accuracy)
    return (distinct.groupBy(by)
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select(by, "requests", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def request_error_breakdown(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Failed requests per load-test run, url and status (``transport`` when the
    request got no status): count, first and last completion and the detail of
    the earliest failure (ties by smallest id). Copies count once."""
    end_us = F.unix_micros(F.col("started_at")) + F.col("latency_us")
    failed = (requests.filter(~F.coalesce(F.col("status") == 200, F.lit(False)))
              .dropDuplicates([id_col]))
    status = F.coalesce(F.col("status").cast("string"), F.lit("transport"))
    return (failed.groupBy("load_run", "url", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.timestamp_micros(F.min(end_us)).alias("first_completion"),
                 F.timestamp_micros(F.max(end_us)).alias("last_completion"),
                 F.min(F.struct(end_us.alias("c"), F.col(id_col).alias("i"),
                                F.col("detail").alias("d"))).alias("_first"))
            .select("load_run", "url", "status", "failures", "first_completion",
                    "last_completion", F.col("_first.d").alias("first_detail")))


# Upper bounds (exclusive, in milliseconds) of the latency bands of the histogram.
LATENCY_BANDS_MS = (10, 50, 100, 250, 500, 1000, 2500, 5000)


def latency_histogram(requests: DataFrame, bands_ms: Sequence[int] = LATENCY_BANDS_MS,
                      id_col: str = "request_id") -> DataFrame:
    """Requests per load-test run, url and latency band, successes and failures
    apart. A band holds latencies from the previous bound (inclusive) to
    ``upper_ms`` (exclusive); the last band, with a null ``upper_ms``,
    everything slower. Copies count once; empty bands are absent."""
    distinct = _once(requests, id_col, "load_run", "url", "latency_us", "status")
    ms = F.col("latency_us") / 1000.0
    upper = F.lit(None).cast("int")
    for bound in reversed(bands_ms):
        upper = F.when(ms < bound, F.lit(bound)).otherwise(upper)
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return (distinct.groupBy("load_run", "url", upper.alias("upper_ms"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"),
                 F.count_if(~ok).alias("failures"))
            .orderBy("load_run", "url", F.col("upper_ms").asc_nulls_last()))


def request_spans(requests: DataFrame) -> DataFrame:
    """``(load_run, start_us, end_us)`` of every request. Copies of a request are equal
    in all columns and count once."""
    distinct = requests.select("request_id", "load_run", "started_at", "latency_us").distinct()
    start = F.unix_micros("started_at")
    return distinct.select("load_run", start.alias("start_us"), (start + F.col("latency_us")).alias("end_us"))


def open_requests(requests: DataFrame, range_seconds: int = 60) -> DataFrame:
    """Per load-test run: requests, the most that were open at once, the first instant
    with that number, and the average number open from first start to last completion.

    A request is open from its start up to, but not at, its completion. Starts and
    completions are added up per instant, and then in order within time ranges of
    ``range_seconds``; what is open at the start of a range is the sum of the earlier
    ranges' changes. So no task has to put a whole run in order.
    """
    spans = request_spans(requests)
    opened = spans.where(F.col("end_us") > F.col("start_us"))
    changes = (opened.select("load_run", F.explode(F.array(
        F.struct(F.col("start_us").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_us").alias("at"), F.lit(-1).alias("change")))).alias("e"))
        .groupBy("load_run", "e.at").agg(F.sum("e.change").alias("change"))
        .withColumn("range", floor_div(F.col("at"), range_seconds * 1_000_000)))
    within = Window.partitionBy("load_run", "range").orderBy("at")
    # Per range: its total change, and the highest level inside with its first instant.
    levels = changes.withColumn("level", F.sum("change").over(within))
    highest = F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top")
    ranges = levels.groupBy("load_run", "range").agg(F.sum("change").alias("change"), highest)
    earlier = Window.partitionBy("load_run").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = (ranges.select("load_run", F.struct((carried + F.col("top.level")).alias("level"), "top.before").alias("peak"))
             .groupBy("load_run").agg(F.max("peak").alias("peak")))
    totals = spans.groupBy("load_run").agg(
        F.count("*").alias("requests"), (F.max("end_us") - F.min("start_us")).alias("span"),
        F.sum(F.greatest(F.col("end_us") - F.col("start_us"), F.lit(0)).cast("decimal(38,0)")).alias("open_us"))
    return (totals.join(peaks, "load_run", "left")
            .select("load_run", "requests", F.coalesce("peak.level", F.lit(0)).alias("peak_open"),
                    F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
                    F.when(F.col("span") != 0, F.col("open_us").cast("double") / F.col("span")).alias("mean_open")))


def parallel_fraction(timings: DataFrame) -> DataFrame:
    """Per engine and query: how much of the work runs in parallel, by a least-squares
    fit of Amdahl's law to the mean time at each executor count, the speedup that more
    executors approach, and the executor count with the best mean time.

    Only the means leave the aggregation, so a query with very many runs is no burden.
    The fraction is null where more executors bring no gain.
    """
    means = scaling_efficiency(timings).select("engine", "query", "executors", "mean_seconds")
    single = F.max(F.when(F.col("executors") == 1, F.col("mean_seconds")))
    one = means.groupBy("engine", "query").agg(
        single.alias("one"), F.min(F.struct("mean_seconds", "executors")).getField("executors").alias("fastest_executors"))
    x, y = 1 - 1 / F.col("executors"), 1 - F.col("mean_seconds") / F.col("one")
    fits = (means.where(F.col("executors") > 1).join(one.where(F.col("one") > 0), ["engine", "query"])
            .groupBy("engine", "query", "fastest_executors")
            .agg(F.count("*").alias("executor_counts"), (F.sum(x * y) / F.sum(x * x)).alias("slope")))
    fraction = F.when(F.col("slope") > 0, F.col("slope"))
    return fits.select("engine", "query", "executor_counts", fraction.alias("parallel_fraction"),
                       F.when((F.col("slope") > 0) & (F.col("slope") < 1), 1 / (1 - F.col("slope"))).alias("max_speedup"),
                       "fastest_executors")
