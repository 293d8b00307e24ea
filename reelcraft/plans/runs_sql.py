"""Reference SQL (DuckDB dialect) for the timing and load-test queries."""

# NaN tests go through a text round trip: DuckDB can fold isnan() on a Parquet
# column to false from the column statistics, which keeps stored NaN rows.

SPEEDUP_VS_BASELINE_SQL = """
WITH m AS (SELECT query, avg(seconds) AS base FROM run_timings
           WHERE lower(engine) = 'pandas' GROUP BY query)
SELECT t.engine, t.executors, t.query, t.run, t.seconds,
       CASE WHEN m.base IS NOT NULL AND t.seconds IS NOT NULL AND NOT isnan(CAST(CAST(t.seconds AS VARCHAR) AS DOUBLE))
                 AND t.seconds > 0 THEN m.base / t.seconds END AS speedup_vs_pandas,
       t.notes
FROM run_timings t LEFT JOIN m ON t.query = m.query
"""

SCALING_EFFICIENCY_SQL = """
WITH g AS (SELECT engine, query, executors, count(*) AS runs, avg(seconds) AS mean_seconds
           FROM run_timings
           WHERE executors >= 1 AND seconds IS NOT NULL AND NOT isnan(CAST(CAST(seconds AS VARCHAR) AS DOUBLE))
           GROUP BY engine, query, executors),
     o AS (SELECT engine, query, mean_seconds AS one FROM g WHERE executors = 1),
     s AS (SELECT g.*, CASE WHEN o.one IS NOT NULL AND g.mean_seconds > 0
                            THEN o.one / g.mean_seconds END AS speedup
           FROM g LEFT JOIN o ON g.engine = o.engine AND g.query = o.query)
SELECT engine, query, executors, runs, mean_seconds, speedup,
       speedup / executors AS parallel_efficiency
FROM s
"""


def _request_summary_sql(key: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log),
     e AS (SELECT {key}, request_id, latency_us, detail, epoch_us(started_at) AS s_us,
                  epoch_us(started_at) + latency_us AS c_us,
                  coalesce(status = 200, false) AS ok
           FROM d),
     g AS (SELECT {key}, count(*) AS requests, count(*) FILTER (WHERE ok) AS successes,
                  count(*) FILTER (WHERE NOT ok) AS failures,
                  CAST(max(c_us) - min(s_us) AS HUGEINT) AS el,
                  CAST(sum(latency_us) AS HUGEINT) AS lat_sum, max(latency_us) AS lat_max,
                  arg_min(detail, struct_pack(c := c_us, i := request_id))
                    FILTER (WHERE NOT ok) AS first_error
           FROM e GROUP BY {key})
SELECT {key}, requests, successes, failures,
       (el * 2000 + 1000000) // 2000000 / 1000.0 AS elapsed_seconds,
       CASE WHEN el <> 0 THEN (CAST(requests AS HUGEINT) * 2000000000 + el) // (2 * el) / 1000.0
       END AS requests_per_second,
       (lat_sum * 2 + requests) // (2 * requests) / 1000.0 AS mean_latency_ms,
       lat_max / 1000.0 AS max_latency_ms,
       first_error
FROM g
"""


REQUEST_SUMMARY_SQL = _request_summary_sql("url")

LOAD_TEST_SUMMARY_SQL = _request_summary_sql("load_run")

REQUEST_ERROR_BREAKDOWN_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log),
     f AS (SELECT load_run, url, coalesce(CAST(status AS VARCHAR), 'transport') AS status,
                  request_id, detail, epoch_us(started_at) + latency_us AS c_us
           FROM d WHERE NOT coalesce(status = 200, false))
SELECT load_run, url, status, count(*) AS failures,
       make_timestamp(min(c_us)) AS first_completion,
       make_timestamp(max(c_us)) AS last_completion,
       arg_min(detail, struct_pack(c := c_us, i := request_id)) AS first_detail
FROM f GROUP BY load_run, url, status
"""

REQUEST_LATENCY_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log),
     b AS (SELECT load_run, url, coalesce(status = 200, false) AS ok,
                  CASE WHEN latency_us / 1000.0 < 10 THEN 10 WHEN latency_us / 1000.0 < 50 THEN 50
                       WHEN latency_us / 1000.0 < 100 THEN 100
                       WHEN latency_us / 1000.0 < 250 THEN 250
                       WHEN latency_us / 1000.0 < 500 THEN 500
                       WHEN latency_us / 1000.0 < 1000 THEN 1000
                       WHEN latency_us / 1000.0 < 2500 THEN 2500
                       WHEN latency_us / 1000.0 < 5000 THEN 5000 END AS upper_ms
           FROM d)
SELECT load_run, url, CAST(upper_ms AS INTEGER) AS upper_ms, count(*) AS requests,
       count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures
FROM b GROUP BY load_run, url, upper_ms
ORDER BY load_run, url, upper_ms NULLS LAST
"""

# A request is open from its start up to its completion; at every instant where the
# number changes, starts and completions are added up first.
LOAD_TEST_CONCURRENCY_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) load_run, epoch_us(started_at) AS s,
                  epoch_us(started_at) + latency_us AS e FROM request_log),
     c AS (SELECT load_run, instant, sum(change) AS change FROM (
             SELECT load_run, s AS instant, 1 AS change FROM d WHERE e > s
             UNION ALL SELECT load_run, e, -1 FROM d WHERE e > s) GROUP BY load_run, instant),
     l AS (SELECT load_run, instant, sum(change) OVER (PARTITION BY load_run ORDER BY instant) AS level FROM c),
     p AS (SELECT DISTINCT ON (load_run) load_run, level, instant FROM l ORDER BY load_run, level DESC, instant),
     t AS (SELECT load_run, count(*) AS requests, max(e) - min(s) AS span, sum(greatest(e - s, 0)) AS open_us
           FROM d GROUP BY load_run)
SELECT t.load_run, requests, CAST(coalesce(level, 0) AS BIGINT) AS peak_open, make_timestamp(instant) AS peak_at,
       CASE WHEN span <> 0 THEN open_us / span END AS mean_open
FROM t LEFT JOIN p ON t.load_run = p.load_run
"""

LOAD_TEST_IMPACT_SQL = """
WITH r AS (SELECT load_run, min(epoch_us(started_at)) AS s, max(epoch_us(started_at) + latency_us) AS e,
                  count(*) AS requests
           FROM (SELECT DISTINCT ON (request_id) * FROM request_log) GROUP BY load_run),
     spans AS (SELECT load_run, 'before' AS part, s - 300000000 AS a, s - 1 AS b FROM r
               UNION ALL SELECT load_run, 'during', s, e FROM r),
     n AS (SELECT load_run, part, instance, cpu, epoch_us(ts) AS instant, max(value) AS v
           FROM node_cpu_seconds JOIN spans ON epoch_us(ts) BETWEEN a AND b
           WHERE mode = 'idle' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY ALL),
     w AS (SELECT *, lag(v) OVER (PARTITION BY load_run, part, instance, cpu ORDER BY instant) AS p FROM n),
     q AS (SELECT load_run, part, sum(CASE WHEN v >= p THEN v - p WHEN v < p THEN v END)
                    / ((max(instant) - min(instant)) / 1000000) AS rate
           FROM w GROUP BY load_run, part, instance, cpu HAVING count(*) > 1),
     u AS (SELECT load_run, 100 - 100 * avg(rate) FILTER (WHERE part = 'before') AS busy_before,
                  100 - 100 * avg(rate) FILTER (WHERE part = 'during') AS busy_during FROM q GROUP BY load_run)
SELECT r.load_run, make_timestamp(s) AS started_at, make_timestamp(e) AS ended_at, requests,
       busy_before, busy_during, busy_during - busy_before AS busy_change
FROM r LEFT JOIN u ON r.load_run = u.load_run
"""

LOAD_TEST_MONITOR_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) *, epoch_us(started_at) + latency_us AS e FROM request_log)
SELECT load_run, make_timestamp(e // 15000000 * 15000000) AS window_start,
       make_timestamp(e // 15000000 * 15000000 + 15000000) AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) / count(*) AS failure_share,
       avg(latency_us) / 1000 AS mean_latency_ms
FROM d GROUP BY load_run, e // 15000000
"""

PARALLEL_FRACTION_SQL = """
WITH m AS (SELECT engine, query, executors AS n, avg(seconds) AS mean FROM run_timings
           WHERE executors >= 1 AND seconds IS NOT NULL AND NOT isnan(CAST(CAST(seconds AS VARCHAR) AS DOUBLE))
           GROUP BY ALL),
     o AS (SELECT engine, query, mean AS one FROM m WHERE n = 1 AND mean > 0),
     b AS (SELECT DISTINCT ON (engine, query) engine, query, n AS fastest_executors
           FROM m ORDER BY engine, query, mean, n),
     f AS (SELECT engine, query, count(*) AS executor_counts,
                  sum((1 - 1 / n) * (1 - mean / one)) / sum((1 - 1 / n) * (1 - 1 / n)) AS p
           FROM m JOIN o USING (engine, query) WHERE n > 1 GROUP BY engine, query)
SELECT engine, query, executor_counts, CASE WHEN p > 0 THEN p END AS parallel_fraction,
       CASE WHEN p > 0 AND p < 1 THEN 1 / (1 - p) END AS max_speedup, fastest_executors
FROM f JOIN b USING (engine, query)
"""
