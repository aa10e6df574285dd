"""Reference SQL (DuckDB dialect) for build comparison and verdicts.

Verdict thresholds are evaluated on DECIMAL(18,1) values so that a change of
exactly ``pct`` percent is not significant, as in the operators.
"""

from loadlens.operators.builds_sql import RANK_BUILDS_SQL
from loadlens.operators.summary_sql import LABEL_SUMMARY_SQL

RANKED_SUMMARY_SQL = f"""
WITH summary AS ({LABEL_SUMMARY_SQL}), ranks AS ({RANK_BUILDS_SQL}),
ranked AS (SELECT s.*, r.job_name, r.build_rank FROM summary s JOIN ranks r USING (build_id)),
cur AS (SELECT * FROM ranked WHERE build_rank = 0)
"""

COMPARE_BUILDS_SQL = RANKED_SUMMARY_SQL + """
SELECT o.build_id, o.label, o.mean_ms, o.median_ms, o.n, o.error_pct,
  round_even(c.mean_ms - o.mean_ms, 1) AS mean_diff,
  round_even(c.median_ms - o.median_ms, 1) AS median_diff,
  c.n - o.n AS n_diff,
  round_even(c.error_pct - o.error_pct, 1) AS error_pct_diff
FROM ranked o LEFT JOIN cur c ON o.job_name = c.job_name AND o.label = c.label
WHERE o.build_rank >= 1
"""

COMPARE_BUILDS_POSITIONAL_SQL = f"""
WITH summary AS ({LABEL_SUMMARY_SQL}), ranks AS ({RANK_BUILDS_SQL}),
ranked AS (SELECT s.*, r.job_name, r.build_rank,
                  CAST(row_number() OVER (PARTITION BY s.build_id ORDER BY s.label COLLATE "binary") AS INTEGER)
                    AS row_pos
           FROM summary s JOIN ranks r USING (build_id)),
cur AS (SELECT * FROM ranked WHERE build_rank = 0)
SELECT o.build_id, o.label, o.row_pos, c.label AS current_label,
  round_even(c.mean_ms - o.mean_ms, 1) AS mean_diff,
  round_even(c.median_ms - o.median_ms, 1) AS median_diff,
  c.n - o.n AS n_diff,
  round_even(c.error_pct - o.error_pct, 1) AS error_pct_diff
FROM ranked o LEFT JOIN cur c ON o.job_name = c.job_name AND o.row_pos = c.row_pos
WHERE o.build_rank >= 1
"""


def _delta(d: str, unit: str, whole: bool = False) -> str:
    body = f"CAST({d} AS VARCHAR)" if whole else f"printf('%.1f', {d} + 0.0)"
    return (f"CASE WHEN {d} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {d} > 0 THEN '+' ELSE '' END) || {body} || '{unit}' END")


COMPARISON_TABLE_SQL = f"""
WITH summary AS ({LABEL_SUMMARY_SQL}), diffs AS ({COMPARE_BUILDS_SQL})
SELECT d.build_id, d.label, s.mean_ms, {_delta('d.mean_diff', ' ms')} AS mean_delta,
  s.median_ms, {_delta('d.median_diff', ' ms')} AS median_delta,
  s.p75_ms, s.p90_ms, s.p99_ms, s.max_ms, s.min_ms, s.n, {_delta('d.n_diff', '', True)} AS n_delta,
  s.error_pct, {_delta('d.error_pct_diff', ' %')} AS error_pct_delta
FROM diffs d JOIN summary s USING (build_id, label)
"""


def verdict_sql(d: str, b: str, floor: int) -> str:
    dd, bb = f"CAST({d} AS DECIMAL(18,1))", f"CAST({b} AS DECIMAL(18,1))"
    return f"""CASE WHEN {d} IS NULL THEN 'no_data'
    WHEN {dd} <> 0 AND abs({dd}) >= {floor} AND ({b} IS NULL OR {bb} = 0 OR abs({dd}) * 100 > 10 * {bb})
      THEN (CASE WHEN {dd} > 0 THEN 'regressed' ELSE 'improved' END)
    ELSE 'neutral' END"""


def _verdict_compat(d: str, b: str) -> str:
    dd = f"CAST(coalesce({d}, 0) AS DECIMAL(18,1))"
    bb = f"CAST(coalesce({b}, 0) AS DECIMAL(18,1))"
    return f"""CASE WHEN {dd} = 0 OR {bb} = 0 THEN 'neutral'
    WHEN abs({dd}) * 100 < 10 * {bb} OR {dd} < 50 THEN 'neutral'
    WHEN abs({dd}) * 100 > 10 * {bb} AND {dd} > 0 THEN 'regressed'
    ELSE 'improved' END"""


REGRESSION_VERDICTS_SQL = f"""
SELECT build_id, label,
  {verdict_sql('mean_diff', 'mean_ms', 50)} AS mean_verdict,
  {verdict_sql('median_diff', 'median_ms', 50)} AS median_verdict,
  {verdict_sql('error_pct_diff', 'error_pct', 0)} AS error_verdict
FROM ({COMPARE_BUILDS_SQL})
"""

REGRESSION_VERDICTS_COMPAT_SQL = f"""
SELECT build_id, label,
  {_verdict_compat('mean_diff', 'mean_ms')} AS mean_verdict,
  {_verdict_compat('median_diff', 'median_ms')} AS median_verdict,
  {_verdict_compat('error_pct_diff', 'error_pct')} AS error_verdict
FROM ({COMPARE_BUILDS_SQL})
"""

VERDICT_COUNTS_SQL = f"""
WITH v AS ({REGRESSION_VERDICTS_SQL}),
long AS (
  SELECT build_id, 'mean' AS metric, mean_verdict AS verdict FROM v
  UNION ALL SELECT build_id, 'median', median_verdict FROM v
  UNION ALL SELECT build_id, 'error_pct', error_verdict FROM v
)
SELECT build_id, metric, verdict, CAST(count(*) AS BIGINT) AS labels FROM long GROUP BY ALL
"""

HIGH_ERROR_LABELS_SQL = RANKED_SUMMARY_SQL + """
SELECT build_id, label, error_pct, coalesce(error_pct, 0) > 10 AS high_error FROM cur
"""

REGRESSION_REPORT_SQL = f"""
WITH ranks AS ({RANK_BUILDS_SQL}), d AS ({COMPARE_BUILDS_SQL}), v AS ({REGRESSION_VERDICTS_SQL})
SELECT r.job_name, d.build_id, d.label, d.mean_diff, d.median_diff, d.n_diff, d.error_pct_diff,
       v.mean_verdict, v.median_verdict, v.error_verdict
FROM d JOIN v USING (build_id, label) JOIN ranks r USING (build_id)
"""
