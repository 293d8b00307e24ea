"""Reference SQL (DuckDB dialect) for the metric queries. Timestamps come out
as UTC wall-clock values without a zone, as Spark returns them.

Windows are listed per sample: a sample at microsecond ``us`` lies in the 20
five-minute windows starting at multiples of 15 s from ``floor(us/15s) - 19``
to ``floor(us/15s)``.
"""

# NaN tests go through a text round trip: DuckDB can fold isnan() on a Parquet
# column to false from the column statistics, which keeps stored NaN rows.

_RATES = """
WITH s AS (SELECT instance, cpu, mode, ts, max(value) AS v
           FROM {source} AS samples WHERE value IS NOT NULL AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) {where}
           GROUP BY instance, cpu, mode, ts),
     l AS (SELECT *, lag(ts) OVER w AS pts, lag(v) OVER w AS pv FROM s
           WINDOW w AS (PARTITION BY instance, cpu, mode ORDER BY ts)),
     st AS (SELECT *, CASE WHEN pv IS NULL THEN NULL WHEN v >= pv THEN v - pv ELSE v END AS step,
                   epoch_us(ts) AS us, epoch_us(pts) AS pus FROM l),
     x AS (SELECT st.*, ws FROM st,
           unnest(range((us // 15000000 - 19) * 15000000, (us // 15000000) * 15000000 + 1,
                        15000000)) AS t(ws))
SELECT instance, cpu, mode, make_timestamp(ws) AS window_start,
       make_timestamp(ws + 300000000) AS window_end,
       sum(step) FILTER (WHERE pus >= ws) / ((max(us) - min(us)) / 1000000.0) AS rate
FROM x GROUP BY instance, cpu, mode, ws HAVING count(*) >= 2
"""

COUNTER_RATE_SQL = _RATES.format(source="node_cpu_seconds", where="")


def cpu_utilization_sql(source: str = "node_cpu_seconds") -> str:
    """Busy percentage per instance and window over the samples in ``source``."""
    return f"""
SELECT instance, window_start, window_end, count(*) AS idle_series,
       100 - 100 * avg(rate) AS cpu_utilization
FROM ({_RATES.format(source=source, where="AND mode = 'idle'")}) r
GROUP BY instance, window_start, window_end
"""


CPU_UTILIZATION_SQL = cpu_utilization_sql()

TOP_MEMORY_SQL = """
WITH w AS (SELECT * FROM container_memory_bytes
           WHERE ts <= TIMESTAMPTZ '2026-09-14 09:00:00+00'
             AND ts > TIMESTAMPTZ '2026-09-14 09:00:00+00' - INTERVAL 300 SECONDS
             AND container IS NOT NULL AND container <> '' AND image IS NOT NULL AND image <> ''),
     l AS (SELECT namespace, pod, container, image,
                  arg_max(value, struct_pack(t := ts, v := value)) AS value
           FROM w GROUP BY namespace, pod, container, image),
     p AS (SELECT namespace, pod, sum(value) AS memory_bytes FROM l GROUP BY namespace, pod)
SELECT CAST(row_number() OVER (ORDER BY memory_bytes DESC, namespace, pod) AS INTEGER) AS rank,
       namespace, pod, memory_bytes
FROM p ORDER BY memory_bytes DESC, namespace, pod LIMIT 15
"""

COUNTER_RESET_EVENTS_SQL = """
WITH s AS (SELECT instance, cpu, mode, ts, max(value) AS v
           FROM node_cpu_seconds
           WHERE value IS NOT NULL AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))
           GROUP BY instance, cpu, mode, ts),
     l AS (SELECT *, lag(ts) OVER w AS previous_ts, lag(v) OVER w AS value_before FROM s
           WINDOW w AS (PARTITION BY instance, cpu, mode ORDER BY ts))
SELECT instance, cpu, mode, ts AT TIME ZONE 'UTC' AS ts,
       previous_ts AT TIME ZONE 'UTC' AS previous_ts, value_before, v AS value_after
FROM l WHERE v < value_before
"""

MEMORY_GROWTH_SQL = """
WITH s AS (SELECT namespace, pod, container, image, ts, max(value) AS v FROM container_memory_bytes
           WHERE container <> '' AND image <> '' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY ALL)
SELECT namespace, pod, container, image, count(*) AS samples, min(ts) AS first_at, max(ts) AS last_at,
       max(v) AS peak_bytes, arg_min(ts, struct_pack(a := -v, b := ts)) AS peak_at,
       CASE WHEN count(*) > 1 THEN regr_slope(v, epoch_us(ts) / 3600000000) END AS growth_bytes_per_hour
FROM s GROUP BY namespace, pod, container, image
"""

# A pod runs from each sample for five minutes; counted at every instant where one may
# have started or stopped.
REPLICA_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT namespace, pod, regexp_replace(pod, '-[^-]*-[^-]*$', '') AS workload, ts
           FROM container_memory_bytes),
     t AS (SELECT DISTINCT namespace, workload, ts AS t FROM s
           UNION SELECT DISTINCT namespace, workload, ts + INTERVAL 5 MINUTE FROM s
                 WHERE ts + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM s)),
     c AS (SELECT t.namespace, t.workload, t.t, count(DISTINCT pod) AS pods
           FROM t LEFT JOIN s ON s.namespace = t.namespace AND s.workload = t.workload
                             AND s.ts <= t.t AND s.ts > t.t - INTERVAL 5 MINUTE GROUP BY ALL),
     p AS (SELECT *, coalesce(lag(pods) OVER (PARTITION BY namespace, workload ORDER BY t), 0) AS pods_before FROM c)
SELECT namespace, workload, t AS changed_at, pods_before, pods FROM p WHERE pods <> pods_before
"""
