"""Reference SQL (DuckDB dialect) for the key-value queries. Timestamps come
out as UTC wall-clock values without a zone, as Spark returns them."""

KV_LATEST_SQL = """
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq,
       arg_max(written_at, seq) AT TIME ZONE 'UTC' AS written_at
FROM kv_writes GROUP BY key
"""

KV_LOOKUP_SQL = f"""
WITH s AS ({KV_LATEST_SQL})
SELECT r.read_id, r.key, s.value, s.seq IS NOT NULL AS found
FROM kv_reads r LEFT JOIN s ON r.key = s.key
"""

KV_GET_REPLAY_SQL = """
SELECT r.read_id, r.key, arg_max(w.value, w.seq) AS value, max(w.seq) AS seq,
       max(w.seq) IS NOT NULL AS found
FROM kv_reads r LEFT JOIN kv_writes w ON w.key = r.key AND w.written_at <= r.read_at
GROUP BY r.read_id, r.key
"""

KV_UPSERT_STATE_SQL = KV_LATEST_SQL

KV_LATEST_STREAM_SQL = KV_LATEST_SQL

KV_HOT_KEYS_SQL = """
SELECT key, count(DISTINCT seq) AS writes, count(DISTINCT client) AS clients,
       min(written_at) AT TIME ZONE 'UTC' AS first_write,
       max(written_at) AT TIME ZONE 'UTC' AS last_write
FROM kv_writes GROUP BY key
ORDER BY writes DESC, key
LIMIT 20
"""

KV_READ_STALENESS_SQL = """
WITH t AS (SELECT key, max(seq) AS current_seq, count(DISTINCT seq) AS total
           FROM kv_writes GROUP BY key),
     s AS (SELECT r.read_id, r.key, max(w.seq) AS seen_seq, count(DISTINCT w.seq) AS n
           FROM kv_reads r LEFT JOIN kv_writes w ON w.key = r.key AND w.written_at <= r.read_at
           GROUP BY r.read_id, r.key)
SELECT s.read_id, s.key, s.seen_seq, t.current_seq, coalesce(t.total, 0) - s.n AS writes_since
FROM s LEFT JOIN t ON s.key = t.key
"""

# Neighbouring writes of equal values are one version of a key.
KV_VALUE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT key, seq, value, written_at FROM kv_writes),
     s AS (SELECT *, CASE WHEN value = lag(value) OVER k THEN 0 ELSE 1 END AS starts FROM d
           WINDOW k AS (PARTITION BY key ORDER BY seq)),
     v AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY seq) AS version FROM s),
     g AS (SELECT key, CAST(version AS BIGINT) AS version, arg_min(value, seq) AS value, min(seq) AS first_seq,
                  count(*) AS writes, arg_min(written_at, seq) AS valid_from FROM v GROUP BY key, version)
SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY version) AS valid_to FROM g
"""
