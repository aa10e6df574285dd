"""Reference SQL (DuckDB dialect) for what changes along the builds of a job, and within one."""

from loadlens.operators.builds_sql import DISCOVERED_SQL, RANK_BUILDS_SQL
from loadlens.operators.compare_sql import COMPARE_BUILDS_SQL, REGRESSION_VERDICTS_SQL, verdict_sql
from loadlens.operators.hosts_sql import HOST_METRICS_INGEST_SQL
from loadlens.operators.series_sql import MEAN_SERIES_SQL, dense_sql
from loadlens.operators.summary_sql import LABEL_SUMMARY_SQL, SAMPLE_INGEST_SQL, VALID_SAMPLES_SQL, quantiles_sql

# Every latency is tried as a threshold by counting the samples up to it.
DISTRIBUTION_SHIFT_SQL = VALID_SAMPLES_SQL + f""", ranks AS ({RANK_BUILDS_SQL}),
pairs AS (SELECT a.build_id, b.build_id AS previous_build_id FROM ranks a JOIN ranks b
          ON a.job_name = b.job_name AND b.build_rank = a.build_rank + 1),
timed AS (SELECT build_id, label, elapsed_ms AS v, count(*) AS cnt FROM valid WHERE elapsed_ms IS NOT NULL GROUP BY ALL),
total AS (SELECT build_id, label, sum(cnt) AS n FROM timed GROUP BY ALL),
paired AS (SELECT p.*, a.label, a.n, b.n AS previous_n FROM pairs p JOIN total a USING (build_id)
         JOIN total b ON b.build_id = previous_build_id AND b.label = a.label),
points AS (SELECT DISTINCT paired.*, t.v FROM paired JOIN timed t
           ON t.label = paired.label AND (t.build_id = paired.build_id OR t.build_id = previous_build_id)),
shares AS (
  SELECT p.*, (SELECT coalesce(sum(cnt), 0) FROM timed t WHERE t.build_id = p.previous_build_id AND t.label = p.label AND t.v <= p.v) / p.previous_n
            - (SELECT coalesce(sum(cnt), 0) FROM timed t WHERE t.build_id = p.build_id AND t.label = p.label AND t.v <= p.v) / p.n AS lead
  FROM points p)
SELECT build_id, previous_build_id, label, CAST(n AS BIGINT) AS n, CAST(previous_n AS BIGINT) AS previous_n,
       max(lead) AS slower_by, max(-lead) AS faster_by
FROM shares GROUP BY ALL
"""

REGRESSION_ONSET_SQL = f"""
WITH ranks AS ({RANK_BUILDS_SQL}), summary AS ({LABEL_SUMMARY_SQL}), diffs AS ({COMPARE_BUILDS_SQL}), verdicts AS ({REGRESSION_VERDICTS_SQL}),
bad AS (
  SELECT build_id, label, 'mean' AS metric, mean_diff AS change FROM diffs JOIN verdicts USING (build_id, label) WHERE mean_verdict = 'regressed'
  UNION ALL SELECT build_id, label, 'median', median_diff FROM diffs JOIN verdicts USING (build_id, label) WHERE median_verdict = 'regressed'
  UNION ALL SELECT build_id, label, 'error_pct', error_pct_diff FROM diffs JOIN verdicts USING (build_id, label) WHERE error_verdict = 'regressed'
), measured AS (
  SELECT build_id, label, 'mean' AS metric FROM summary WHERE mean_ms IS NOT NULL
  UNION ALL SELECT build_id, label, 'median' FROM summary WHERE median_ms IS NOT NULL
  UNION ALL SELECT build_id, label, 'error_pct' FROM summary WHERE error_pct IS NOT NULL
), last_good AS (
  SELECT r.job_name, b.label, b.metric, arg_min(b.build_id, build_rank) AS last_good_build, min(build_rank) AS good_rank, arg_min(change, build_rank) AS change
  FROM bad b JOIN ranks r USING (build_id) GROUP BY ALL)
SELECT g.job_name, (SELECT build_id FROM ranks r WHERE r.job_name = g.job_name AND build_rank = 0) AS build_id, g.label, g.metric, g.last_good_build,
  (SELECT arg_max(m.build_id, r.build_rank) FROM measured m JOIN ranks r USING (build_id)
   WHERE r.job_name = g.job_name AND r.build_rank < g.good_rank AND m.label = g.label AND m.metric = g.metric) AS first_bad_build, g.change
FROM last_good g
"""

FAILURE_KINDS_SQL = VALID_SAMPLES_SQL + f""", ranks AS ({RANK_BUILDS_SQL}),
failed AS (SELECT r.job_name, r.build_rank, v.*, regexp_replace(failure_message, '[0-9]+', '#', 'g') AS message_pattern
           FROM valid v JOIN ranks r USING (build_id) WHERE success = false),
kinds AS (SELECT job_name, build_id, build_rank, response_code, message_pattern, count(*) AS failures, count(DISTINCT label) AS labels, min(ts) AS first_seen
          FROM failed GROUP BY ALL)
SELECT job_name, build_id, response_code, message_pattern, failures, labels, first_seen, first_build, first_build = build_id AS is_new FROM (
  SELECT *, (SELECT arg_max(o.build_id, o.build_rank) FROM kinds o WHERE o.job_name = k.job_name
             AND o.response_code IS NOT DISTINCT FROM k.response_code AND o.message_pattern IS NOT DISTINCT FROM k.message_pattern) AS first_build
  FROM kinds k)
"""

BOTTLENECKS_SQL = f"""
WITH latency AS ({MEAN_SERIES_SQL}), readings AS ({HOST_METRICS_INGEST_SQL}),
load AS (SELECT build_id, server_name, time_bucket(INTERVAL '10 minutes', ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket,
                avg(cpu_iowait) + avg(cpu_system) + avg(cpu_user) AS cpu FROM readings GROUP BY ALL),
paired AS (SELECT * FROM load JOIN latency USING (build_id, bucket) WHERE cpu IS NOT NULL AND mean_ms IS NOT NULL)
SELECT build_id, server_name, count(*) AS buckets, max(cpu) AS peak_cpu,
       CASE WHEN max(cpu) - min(cpu) > 1e-9 AND max(mean_ms) - min(mean_ms) > 1e-9 THEN round(corr(cpu, mean_ms), 3) END AS latency_corr
FROM paired GROUP BY ALL
"""

LABEL_REQUEST_SERIES_SQL = VALID_SAMPLES_SQL + f""", grid AS ({dense_sql('build_id, label', 'valid')}),
counts AS (SELECT build_id, label, bucket, count(*) AS requests, count(*) FILTER (WHERE success = false) AS failures FROM valid GROUP BY ALL)
SELECT build_id, label, bucket, coalesce(requests, 0) AS requests, coalesce(failures, 0) AS failures
FROM grid LEFT JOIN counts USING (build_id, label, bucket)
"""

LATENCY_BY_LOAD_SQL = VALID_SAMPLES_SQL + f""", loaded AS (SELECT * FROM valid WHERE all_threads IS NOT NULL),
quants AS ({quantiles_sql('loaded', 'build_id, all_threads', {'median_ms': '0.5', 'p90_ms': '0.9'}, True)}),
stats AS (SELECT build_id, all_threads, count(*) AS requests, round_even(avg(elapsed_ms), 1) AS mean_ms,
                 round_even(100 * count(*) FILTER (WHERE success = false) / nullif(count(success), 0), 1) AS error_pct FROM loaded GROUP BY ALL)
SELECT build_id, all_threads, requests, mean_ms, median_ms, p90_ms, error_pct FROM stats LEFT JOIN quants USING (build_id, all_threads)
"""

CHOSEN_BUILD_SQL = f"""
WITH summary AS ({LABEL_SUMMARY_SQL}), ranks AS ({RANK_BUILDS_SQL}),
ranked AS (SELECT s.*, job_name, build_rank FROM summary s JOIN ranks USING (build_id)),
chosen AS (SELECT job_name, build_id AS chosen_build_id FROM ranks WHERE build_rank = 1),
diffs AS (
  SELECT o.job_name, h.chosen_build_id, o.build_id, o.label, o.mean_ms, o.median_ms, o.error_pct, round_even(c.mean_ms - o.mean_ms, 1) AS mean_diff,
         round_even(c.median_ms - o.median_ms, 1) AS median_diff, c.n - o.n AS n_diff, round_even(c.error_pct - o.error_pct, 1) AS error_pct_diff
  FROM ranked o JOIN chosen h USING (job_name) LEFT JOIN ranked c ON c.build_id = h.chosen_build_id AND c.label = o.label
  WHERE o.build_rank <> 1)
SELECT job_name, chosen_build_id, build_id, label, mean_diff, median_diff, n_diff, error_pct_diff, {verdict_sql('mean_diff', 'mean_ms', 50)} AS mean_verdict,
       {verdict_sql('median_diff', 'median_ms', 50)} AS median_verdict, {verdict_sql('error_pct_diff', 'error_pct', 0)} AS error_verdict
FROM diffs
"""

# Per discovered build, its clean samples and the fingerprint of its files.
STORED_BUILDS_SQL = f"""
WITH found AS ({DISCOVERED_SQL}), samples AS ({SAMPLE_INGEST_SQL})
SELECT f.build_id, (SELECT count(*) FROM samples s WHERE s.build_id = f.build_id) AS n_samples, count(*) AS n_files,
       CAST(sum(b.size_bytes) AS BIGINT) AS total_bytes, max(b.modified_at) AS last_modified
FROM found f JOIN build_files b USING (build_id) WHERE strpos(path, '/parsed_data/') = 0 GROUP BY f.build_id
"""

# The start is read with a pattern, which serves for descriptors that are well-formed.
MISDATED_SAMPLES_SQL = VALID_SAMPLES_SQL + f""", runs AS (
  SELECT f.build_id, epoch_ms(f.modified_at) AS end_time, TRY_CAST(regexp_extract(build_xml, '<startTime>\\s*([0-9]+)\\s*</startTime>', 1) AS BIGINT) AS start_time
  FROM ({DISCOVERED_SQL}) f LEFT JOIN ci_builds USING (build_id))
SELECT build_id, epoch_ms, label, thread_name, CASE WHEN epoch_ms < start_time THEN 'before_start' ELSE 'after_end' END AS reason
FROM valid JOIN runs USING (build_id) WHERE epoch_ms < start_time OR epoch_ms > end_time
"""

PREVIOUS_BUILDS_SQL = f"""
  SELECT a.build_id, b.build_id AS previous_build_id FROM ({RANK_BUILDS_SQL}) a JOIN ({RANK_BUILDS_SQL}) b
  ON a.job_name = b.job_name AND b.build_rank = a.build_rank + 1"""

LATENCY_CHANGE_SQL = VALID_SAMPLES_SQL + f""", timed AS (SELECT build_id, label, elapsed_ms FROM valid WHERE elapsed_ms IS NOT NULL),
overall AS (SELECT build_id, count(*) AS n, avg(elapsed_ms) AS m FROM timed GROUP BY ALL),
means AS (SELECT build_id, label, count(*) AS n, avg(elapsed_ms) AS m FROM timed GROUP BY ALL),
pairs AS (SELECT p.*, a.n AS all_n, b.n AS all_n0, (a.m + b.m) / 2 AS middle FROM ({PREVIOUS_BUILDS_SQL}) p
          JOIN overall a USING (build_id) JOIN overall b ON b.build_id = previous_build_id),
labels AS (SELECT DISTINCT pairs.*, label FROM pairs JOIN means m ON m.build_id IN (pairs.build_id, previous_build_id)),
sides AS (
  SELECT l.*, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS n0, coalesce(a.m, b.m) AS m, coalesce(b.m, a.m) AS m0
  FROM labels l LEFT JOIN means a ON a.build_id = l.build_id AND a.label = l.label LEFT JOIN means b ON b.build_id = previous_build_id AND b.label = l.label)
SELECT build_id, previous_build_id, label, n, n0 AS previous_n, (n / all_n + n0 / all_n0) / 2 * (m - m0) AS slower_ms,
       (n / all_n - n0 / all_n0) * ((m + m0) / 2 - middle) AS mix_ms
FROM sides
"""

WHITE_SPACE_SQL = "[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

LABEL_CHANGES_SQL = VALID_SAMPLES_SQL + f""", labels AS (
  SELECT build_id, label, count(*) AS requests, regexp_replace(lower(nfc_normalize(label)), '{WHITE_SPACE_SQL}', '', 'g') AS spelling FROM valid GROUP BY ALL),
pairs AS (SELECT * FROM ({PREVIOUS_BUILDS_SQL}) WHERE build_id IN (SELECT build_id FROM labels) AND previous_build_id IN (SELECT build_id FROM labels)),
added AS (SELECT p.*, l.* EXCLUDE build_id FROM pairs p JOIN labels l USING (build_id)
          WHERE NOT EXISTS (SELECT 1 FROM labels o WHERE o.build_id = previous_build_id AND o.label = l.label)),
removed AS (SELECT p.*, l.* EXCLUDE build_id FROM pairs p JOIN labels l ON l.build_id = previous_build_id
            WHERE NOT EXISTS (SELECT 1 FROM labels o WHERE o.build_id = p.build_id AND o.label = l.label))
SELECT build_id, previous_build_id, label, 'added' AS change, requests,
       (SELECT min(label) FROM removed r WHERE r.build_id = a.build_id AND r.spelling = a.spelling) AS other_spelling FROM added a
UNION ALL SELECT build_id, previous_build_id, label, 'removed', requests,
       (SELECT min(label) FROM added a WHERE a.build_id = r.build_id AND a.spelling = r.spelling) FROM removed r
"""

RESOURCE_USAGE_SQL = f"""
WITH given AS (
  UNPIVOT (SELECT * EXCLUDE (line_no, cpu_user, cpu_system, cpu_iowait) REPLACE (ts - min(ts) OVER (PARTITION BY build_id) AS ts) FROM ({HOST_METRICS_INGEST_SQL}))
  ON COLUMNS(* EXCLUDE (build_id, server_name, ts)) INTO NAME resource VALUE value)
SELECT build_id, server_name, resource, count(*) AS readings, avg(value) AS mean_value, max(value) AS peak_value,
       CASE WHEN min(ts) = max(ts) THEN NULL WHEN min(value) = max(value) THEN 0 ELSE regr_slope(value, epoch(ts) / 3600) END AS growth_per_hour
FROM given WHERE isfinite(value) GROUP BY ALL
"""

# Down moments belong together if the next moment with a passed request is the same.
OUTAGES_SQL = VALID_SAMPLES_SQL + """, moments AS (
  SELECT build_id, label, epoch_ms, bool_or(success) AS up, count(*) AS failures FROM valid WHERE success IS NOT NULL GROUP BY ALL),
ends AS (SELECT *, min(CASE WHEN up THEN epoch_ms END) OVER (PARTITION BY build_id, label ORDER BY epoch_ms
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_ms FROM moments)
SELECT build_id, label, min(epoch_ms) AS started_ms, max(epoch_ms) AS last_failure_ms, recovered_ms, CAST(sum(failures) AS BIGINT) AS failures
FROM ends WHERE NOT up GROUP BY build_id, label, recovered_ms HAVING count(*) > 1
"""

# Every latency is compared with every other one of its label.
LATENCY_STEPS_SQL = VALID_SAMPLES_SQL + """, timed AS (SELECT build_id, label, epoch_ms, elapsed_ms AS v FROM valid WHERE elapsed_ms IS NOT NULL),
counts AS (SELECT build_id, label, v, count(*) AS cnt FROM timed GROUP BY ALL),
slower AS (SELECT a.build_id, a.label, a.v, sum(b.cnt * sign(b.v - a.v)) AS s FROM counts a JOIN counts b USING (build_id, label) GROUP BY ALL),
parts AS (SELECT build_id, label, epoch_ms, sum(s) AS part FROM timed JOIN slower USING (build_id, label, v) GROUP BY ALL),
splits AS (SELECT *, sum(part) OVER (PARTITION BY build_id, label ORDER BY epoch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d FROM parts),
best AS (SELECT * FROM splits WHERE d <> 0 QUALIFY row_number() OVER (PARTITION BY build_id, label ORDER BY abs(d) DESC, epoch_ms) = 1),
sides AS (
  SELECT build_id, label, b.epoch_ms AS changed_at_ms, d, count(*) FILTER (WHERE t.epoch_ms < b.epoch_ms) AS n_before,
         count(*) FILTER (WHERE t.epoch_ms >= b.epoch_ms) AS n_after, median(v) FILTER (WHERE t.epoch_ms < b.epoch_ms) AS median_before_ms,
         median(v) FILTER (WHERE t.epoch_ms >= b.epoch_ms) AS median_after_ms
  FROM best b JOIN timed t USING (build_id, label) GROUP BY ALL)
SELECT * EXCLUDE d, CAST(d AS DOUBLE) / (n_before * n_after) AS shift,
       least(1, 2 * exp(-6 * CAST(d AS DOUBLE) ** 2 / (CAST(n_before + n_after AS DOUBLE) ** 3 + (n_before + n_after) ** 2))) AS chance
FROM sides
"""

IN_FLIGHT_SQL = VALID_SAMPLES_SQL + """, timed AS (SELECT * FROM valid WHERE elapsed_ms > 0),
changes AS (SELECT build_id, epoch_ms AS t, 1 AS change FROM timed UNION ALL SELECT build_id, epoch_ms + elapsed_ms, -1 FROM timed),
running AS (SELECT DISTINCT build_id, t, sum(change) OVER (PARTITION BY build_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM changes),
busy AS (SELECT timed.build_id, bucket, epoch_ms, all_threads, n FROM timed JOIN running r ON r.build_id = timed.build_id AND t = epoch_ms)
SELECT build_id, bucket, count(*) AS started, CAST(max(n) AS BIGINT) AS peak_in_flight, arg_min(epoch_ms, (-n, epoch_ms)) AS peak_at_ms,
       max(all_threads) AS peak_users
FROM busy GROUP BY ALL
"""
