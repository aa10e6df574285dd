"""Reference SQL (DuckDB dialect) for the valid samples and label statistics.

Used by the tests as an independent statement of what the Spark operators
return, over the input tables registered as views under their names.
Quantiles are spelled out with row numbers and exact DECIMAL arithmetic, so
half-way values round to even exactly, as the operators do.
"""

from fractions import Fraction

# Valid samples: the chosen results file per build, null and warm-up labels dropped.
VALID_SAMPLES_SQL = """
WITH plain_builds AS (
  SELECT DISTINCT build_id FROM request_samples
  WHERE source_file = 'performance-reports/JMeterCSV/jmeter.jtl'
), chosen AS (
  SELECT s.* FROM request_samples s LEFT JOIN plain_builds p USING (build_id)
  WHERE s.source_file = 'performance-reports/JMeterCSV/jmeter.jtl'
     OR (p.build_id IS NULL AND s.source_file = 'performance-reports/JMeterCSV/jmeter.jtl.zip')
), valid AS (
  SELECT *, to_timestamp(floor(epoch_ms / 1000)) AS ts,
         to_timestamp(epoch_ms // 600000 * 600) AS bucket
  FROM chosen WHERE label IS NOT NULL AND strpos(label, 'exclude_') = 0
)
"""


def ranked_sql(source: str, keys: str, value: str = "elapsed_ms") -> str:
    """Non-null values of ``source`` numbered from 0 within each group."""
    return f"""
  SELECT {keys}, {value} AS v,
         row_number() OVER (PARTITION BY {keys} ORDER BY {value}) - 1 AS rn,
         count(*) OVER (PARTITION BY {keys}) AS k
  FROM {source} WHERE {value} IS NOT NULL"""


def quantile_parts_sql(q: str, name: str) -> str:
    f = Fraction(q)
    a, b = f.numerator, f.denominator
    return (
        f"max(v) FILTER (WHERE rn = ({a} * (k - 1)) // {b}) AS {name}_lo, "
        f"max(v) FILTER (WHERE rn = ({a} * (k - 1)) // {b} + 1) AS {name}_hi, "
        f"any_value(({a} * (k - 1)) % {b}) AS {name}_r"
    )


def quantile_value_sql(q: str, name: str, rounded: bool) -> str:
    b = Fraction(q).denominator
    exact = (f"CAST({b} * {name}_lo + {name}_r * coalesce({name}_hi - {name}_lo, 0) AS DECIMAL(38,0))"
             f" * CAST(1.0 / {b} AS DECIMAL(38,12))")
    if rounded:
        return f"CAST(round_even({exact}, 1) AS DOUBLE) AS {name}"
    return f"CAST({exact} AS DOUBLE) AS {name}"


def quantiles_sql(source: str, keys: str, qs: dict, rounded: bool, value: str = "elapsed_ms") -> str:
    """One row per group of ``source`` holding a non-null value, with the quantiles."""
    parts = ", ".join(quantile_parts_sql(q, n) for n, q in qs.items())
    vals = ", ".join(quantile_value_sql(q, n, rounded) for n, q in qs.items())
    return f"""
  SELECT {keys}, {vals} FROM (
    SELECT {keys}, {parts} FROM ({ranked_sql(source, keys, value)}) GROUP BY {keys})"""


_SUMMARY_QS = {"median_ms": "0.5", "p75_ms": "0.75", "p90_ms": "0.9", "p99_ms": "0.99"}


def _summary_sql(compat: bool) -> str:
    err = "round_even(100.0 * (count(success) - count_if(success)) / nullif(count(success), 0), 1)"
    if compat:
        err = f"CASE WHEN count_if(success) = 0 THEN NULL ELSE {err} END"
    return VALID_SAMPLES_SQL + f""", quants AS ({quantiles_sql('valid', 'build_id, label', _SUMMARY_QS, True)}
), stats AS (
  SELECT build_id, label,
    round_even(avg(elapsed_ms), 1) AS mean_ms,
    max(elapsed_ms) AS max_ms, min(elapsed_ms) AS min_ms,
    CAST(count(success) AS BIGINT) AS n,
    {err} AS error_pct
  FROM valid GROUP BY build_id, label
)
SELECT s.build_id, s.label, s.mean_ms, q.median_ms, q.p75_ms, q.p90_ms, q.p99_ms,
       s.max_ms, s.min_ms, s.n, s.error_pct
FROM stats s LEFT JOIN quants q USING (build_id, label)
"""


LABEL_SUMMARY_SQL = _summary_sql(False)
LABEL_SUMMARY_COMPAT_SQL = _summary_sql(True)

LABEL_PERCENTILES_SQL = VALID_SAMPLES_SQL + f""", quants AS ({quantiles_sql(
    'valid', 'build_id, label',
    {"p50_ms": "0.5", "p75_ms": "0.75", "p90_ms": "0.9", "p99_ms": "0.99"}, False)})
SELECT g.build_id, g.label, q.p50_ms, q.p75_ms, q.p90_ms, q.p99_ms
FROM (SELECT DISTINCT build_id, label FROM valid) g LEFT JOIN quants q USING (build_id, label)
"""

LABEL_PERCENTILE_95_SQL = VALID_SAMPLES_SQL + f""", quants AS ({quantiles_sql(
    'valid', 'build_id, label', {"percentile_95": "0.95"}, False)})
SELECT g.build_id, g.label, q.percentile_95
FROM (SELECT DISTINCT build_id, label FROM valid) g LEFT JOIN quants q USING (build_id, label)
"""

LABEL_ERROR_RATE_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, label, CAST(count(success) AS BIGINT) AS n,
  CAST(count_if(success) AS BIGINT) AS successes, CAST(count_if(NOT success) AS BIGINT) AS failures,
  round_even(100.0 * count_if(NOT success) / nullif(count(success), 0), 1) AS error_pct
FROM valid GROUP BY build_id, label
"""

LABEL_MEANS_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, label, round_even(avg(elapsed_ms), 1) AS mean_ms FROM valid GROUP BY build_id, label
"""

SORTED_LABEL_SUMMARY_SQL = f"""
SELECT build_id, CAST(row_number() OVER (PARTITION BY build_id
    ORDER BY error_pct DESC NULLS LAST, lower(trim(label)), label COLLATE "binary") AS INTEGER) AS position,
  label, mean_ms, median_ms, p75_ms, p90_ms, p99_ms, max_ms, min_ms, n, error_pct
FROM ({LABEL_SUMMARY_SQL})
"""

DISTINCT_LABELS_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, label, min(ts) AS first_seen, max(ts) AS last_seen, CAST(count(*) AS BIGINT) AS n_rows
FROM valid GROUP BY build_id, label
"""

EXCLUDED_SAMPLES_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, label, CAST(count(*) AS BIGINT) AS rows FROM chosen
WHERE strpos(label, 'exclude_') > 0 GROUP BY build_id, label
"""

FAILED_SAMPLES_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, ts, epoch_ms, elapsed_ms, label, response_code, thread_name, failure_message
FROM valid WHERE success = false
"""

LABEL_SAMPLES_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, ts, elapsed_ms, response_code, success FROM valid
WHERE label = '/api/v2/catalog/search'
"""

SAMPLE_INGEST_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, ts, epoch_ms, elapsed_ms, label, response_code, success, thread_name,
       failure_message, group_threads, all_threads FROM valid
"""

SAMPLE_COMPACTION_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, to_timestamp(floor(epoch_ms / 1000)) AS ts, epoch_ms, elapsed_ms, label,
       response_code, success, thread_name, failure_message, group_threads, all_threads FROM chosen
"""

DUPLICATE_SAMPLE_REPORT_SQL = VALID_SAMPLES_SQL + """, flagged AS (
  SELECT r.*, (r.source_file = 'performance-reports/JMeterCSV/jmeter.jtl'
               OR (p.build_id IS NULL AND r.source_file = 'performance-reports/JMeterCSV/jmeter.jtl.zip'))
              AS is_chosen
  FROM request_samples r LEFT JOIN plain_builds p USING (build_id)
), repeats AS (
  SELECT build_id, sum(c - 1) AS repeated FROM (
    SELECT build_id, count(*) AS c FROM flagged WHERE is_chosen
    GROUP BY build_id, source_file, epoch_ms, elapsed_ms, label, response_code, success,
             thread_name, failure_message, group_threads, all_threads) GROUP BY build_id
)
SELECT f.build_id, CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(is_chosen) AS BIGINT) AS chosen_rows,
       CAST(count(*) - count_if(is_chosen) AS BIGINT) AS unused_rows,
       CAST(coalesce(any_value(r.repeated), 0) AS BIGINT) AS repeated_rows
FROM flagged f LEFT JOIN repeats r USING (build_id) GROUP BY f.build_id
"""

SLOWEST_LABELS_SQL = f"""
SELECT * FROM (
  SELECT build_id,
    CAST(row_number() OVER (PARTITION BY build_id ORDER BY p99_ms DESC NULLS LAST, mean_ms DESC NULLS LAST,
                            label COLLATE "binary") AS INTEGER) AS rank,
    label, p99_ms, mean_ms, n,
    round_even(100.0 * n / nullif(sum(n) OVER (PARTITION BY build_id), 0), 1) AS request_share_pct
  FROM ({LABEL_SUMMARY_SQL}))
WHERE rank <= 10
"""
