"""Reference SQL (DuckDB dialect) for discovery, ranks, fingerprints and refresh."""

DISCOVERED_SQL = """
WITH cand AS (
  SELECT *, ends_with(path, '/performance-reports/JMeterCSV/jmeter.jtl.zip') AS zipped FROM build_files
  WHERE (ends_with(path, '/performance-reports/JMeterCSV/jmeter.jtl')
         OR ends_with(path, '/performance-reports/JMeterCSV/jmeter.jtl.zip'))
    AND strpos(path, 'Performance_HTML_Report') = 0 AND size_bytes > 0
), best AS (
  SELECT *, row_number() OVER (PARTITION BY build_id ORDER BY zipped, path) AS rn FROM cand
)
SELECT build_id,
       CAST(nullif(regexp_extract(path, '(^|/)builds/([0-9]+)(/|$)', 2), '') AS BIGINT) AS build_number,
       path AS results_path, zipped, size_bytes, modified_at
FROM best WHERE rn = 1
"""

BUILD_DISCOVERY_SQL = DISCOVERED_SQL

# A job's path may lead through folders, each with a ``jobs`` folder of its own.
JOB_NAME_SQL = "replace(regexp_extract(results_path, '(^|/)jobs/(.+?)/builds/', 2), '/jobs/', '/')"

RANK_BUILDS_SQL = f"""
SELECT build_id, {JOB_NAME_SQL} AS job_name, build_number,
  CAST(row_number() OVER (PARTITION BY {JOB_NAME_SQL}
                          ORDER BY build_number DESC, build_id DESC) - 1 AS INTEGER) AS build_rank
FROM ({DISCOVERED_SQL})
"""

BUILD_NUMBERS_FROM_PATH_SQL = """
SELECT path, CAST(nullif(regexp_extract(path,
    '(^|/)builds/([^/]*[^/0-9][^/]*/)*?([0-9]+)(/|$)', 3), '') AS BIGINT) AS build_number
FROM build_files WHERE ends_with(path, 'jmeter.jtl') OR ends_with(path, 'jmeter.jtl.zip')
"""

SIDECAR_PATHS_SQL = f"""
WITH d AS (
  SELECT build_id, array_to_string(list_filter(string_split(
           regexp_replace(results_path, '/[^/]*$', ''), '/'),
           lambda x: x NOT IN ('performance-reports', 'JMeterCSV')), '/') AS folder
  FROM ({DISCOVERED_SQL})
), present AS (SELECT DISTINCT path FROM build_files WHERE size_bytes > 0)
SELECT build_id, folder || '/monitoring.data' AS monitoring_path, folder || '/build.xml' AS descriptor_path,
  (folder || '/monitoring.data') IN (SELECT path FROM present) AS has_monitoring,
  (folder || '/build.xml') IN (SELECT path FROM present) AS has_descriptor
FROM d
"""

BUILD_FINGERPRINTS_SQL = """
SELECT build_id, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(modified_at) AS last_modified
FROM build_files WHERE strpos(path, '/parsed_data/') = 0 GROUP BY build_id
"""

REFRESH_REASONS_SQL = f"""
WITH fp AS ({BUILD_FINGERPRINTS_SQL}),
stored AS (
  SELECT build_id, arg_max(n_files, refreshed_at) AS m_files, arg_max(total_bytes, refreshed_at) AS m_bytes,
         arg_max(last_modified, refreshed_at) AS m_modified
  FROM refresh_manifest GROUP BY build_id
)
SELECT d.build_id,
  CASE WHEN s.build_id IS NULL THEN 'new'
       WHEN fp.n_files IS NOT DISTINCT FROM s.m_files AND fp.total_bytes IS NOT DISTINCT FROM s.m_bytes
            AND fp.last_modified IS NOT DISTINCT FROM s.m_modified THEN 'unchanged'
       ELSE 'changed' END AS reason,
  fp.n_files, fp.total_bytes, fp.last_modified
FROM ({DISCOVERED_SQL}) d LEFT JOIN fp USING (build_id) LEFT JOIN stored s USING (build_id)
"""

STALE_BUILDS_SQL = f"""
SELECT build_id, reason FROM ({REFRESH_REASONS_SQL}) WHERE reason <> 'unchanged'
"""
