"""Reference SQL (DuckDB dialect) for monitoring lines, CPU summaries and trends."""

from loadlens.operators.builds_sql import DISCOVERED_SQL, RANK_BUILDS_SQL
from loadlens.operators.summary_sql import LABEL_SUMMARY_SQL, VALID_SAMPLES_SQL

CLASSIFIED_SQL = """
WITH f AS (SELECT build_id, line_no, line, string_split(line, ';') AS f FROM monitor_lines),
k AS (
  SELECT *, CASE
    WHEN strpos(line, 'start') > 0 THEN 'marker'
    WHEN regexp_matches(line, '^\\s*$') THEN 'empty'
    WHEN len(f) = 14 AND f[1] <> '' AND TRY_CAST(f[2] AS DECIMAL(38,6)) IS NOT NULL THEN 'reading'
    WHEN f[2] = 'time' THEN 'header'
    ELSE 'malformed' END AS kind
  FROM f
), readings AS (
  SELECT build_id, line_no, f[1] AS server_name,
    make_timestamp(CAST(TRY_CAST(f[2] AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS ts,
    TRY_CAST(f[3] AS DOUBLE) AS mem_used, TRY_CAST(f[4] AS DOUBLE) AS mem_free,
    TRY_CAST(f[5] AS DOUBLE) AS mem_buff, TRY_CAST(f[6] AS DOUBLE) AS mem_cached,
    TRY_CAST(f[7] AS DOUBLE) AS net_recv, TRY_CAST(f[8] AS DOUBLE) AS net_send,
    TRY_CAST(f[9] AS DOUBLE) AS disk_read, TRY_CAST(f[10] AS DOUBLE) AS disk_write,
    TRY_CAST(f[11] AS DOUBLE) AS load_1m, TRY_CAST(f[12] AS DOUBLE) AS cpu_user,
    TRY_CAST(f[13] AS DOUBLE) AS cpu_system, TRY_CAST(f[14] AS DOUBLE) AS cpu_iowait
  FROM k WHERE kind = 'reading'
), cpu AS (
  SELECT build_id, server_name, avg(cpu_user) AS cpu_user, avg(cpu_system) AS cpu_system,
         avg(cpu_iowait) AS cpu_iowait, avg(cpu_iowait) + avg(cpu_system) + avg(cpu_user) AS cpu_total
  FROM readings GROUP BY build_id, server_name
)
"""

HOST_METRICS_INGEST_SQL = CLASSIFIED_SQL + "SELECT * FROM readings"

MONITOR_LINE_REJECTS_SQL = CLASSIFIED_SQL + """
SELECT build_id, line_no, kind AS reason, line FROM k WHERE kind <> 'reading'
"""

SERVER_CPU_SUMMARY_SQL = CLASSIFIED_SQL + "SELECT * FROM cpu"

SERVER_CPU_SERIES_SQL = CLASSIFIED_SQL + """
SELECT build_id, line_no, server_name, ts, cpu_user, cpu_system, cpu_iowait FROM readings
"""

DISTINCT_SERVERS_SQL = CLASSIFIED_SQL + """
SELECT build_id, server_name, min(ts) AS first_seen, CAST(count(*) AS BIGINT) AS readings
FROM readings GROUP BY build_id, server_name
"""

INGEST_COUNTS_SQL = f"""
WITH valid_n AS (
  SELECT build_id, count(elapsed_ms) AS samples_n FROM ({VALID_SAMPLES_SQL} SELECT * FROM valid)
  GROUP BY build_id
), lines AS (
  {CLASSIFIED_SQL}
  SELECT build_id, count(*) FILTER (WHERE kind = 'reading' AND f[1] IS NOT NULL) AS readings_n,
         count(*) FILTER (WHERE kind IN ('empty', 'header', 'malformed')) AS rejected_lines
  FROM k GROUP BY build_id
)
SELECT d.build_id, CAST(coalesce(v.samples_n, 0) AS BIGINT) AS samples_n,
       CAST(l.readings_n AS BIGINT) AS readings_n, CAST(l.rejected_lines AS BIGINT) AS rejected_lines
FROM ({DISCOVERED_SQL}) d LEFT JOIN valid_n v USING (build_id) LEFT JOIN lines l USING (build_id)
"""

LATENCY_TREND_SQL = f"""
WITH summary AS ({LABEL_SUMMARY_SQL}), ranks AS ({RANK_BUILDS_SQL}),
t AS (SELECT build_id, avg(mean_ms) AS mean_of_means, quantile_cont(mean_ms, 0.5) AS median_of_means
      FROM summary GROUP BY build_id)
SELECT t.build_id, r.job_name,
  CAST(row_number() OVER (PARTITION BY r.job_name ORDER BY r.build_number, t.build_id) AS INTEGER) AS position,
  t.mean_of_means, t.median_of_means
FROM t JOIN ranks r USING (build_id)
"""

SPLIT_TREND_SERIES_SQL = f"""
WITH trend AS ({LATENCY_TREND_SQL}), cpu AS ({CLASSIFIED_SQL} SELECT * FROM cpu),
kept AS (SELECT * FROM trend WHERE build_id IN (SELECT build_id FROM cpu))
SELECT build_id, 'latency' AS family, 'mean_of_means' AS series, mean_of_means AS value FROM kept
UNION ALL SELECT build_id, 'latency', 'median_of_means', median_of_means FROM kept
UNION ALL SELECT build_id, 'cpu', server_name, cpu_total FROM cpu WHERE build_id IN (SELECT build_id FROM kept)
"""
