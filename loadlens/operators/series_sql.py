"""Reference SQL (DuckDB dialect) for the bucketed series and breakdowns.

Over the input tables registered as views; builds on the valid samples of
``summary_sql``.  Buckets come from ``generate_series`` between each series'
first and last bucket.
"""

from loadlens.operators.summary_sql import VALID_SAMPLES_SQL, quantiles_sql


def dense_sql(keys: str, source: str, where: str = "TRUE") -> str:
    return f"""
  SELECT {keys}, unnest(generate_series(lo, hi, INTERVAL '10 minutes')) AS bucket
  FROM (SELECT {keys}, min(bucket) AS lo, max(bucket) AS hi FROM {source} WHERE {where} GROUP BY {keys})"""


def _latency(keys: str, cols: str, qs: dict, rounded: bool = True, mean: bool = True) -> str:
    on = keys + ", bucket"
    mean_cte = f", means AS (SELECT {on}, round_even(avg(elapsed_ms), 1) AS mean_ms FROM valid GROUP BY {on})"
    q_cte = f", quants AS ({quantiles_sql('valid', on, qs, rounded)})" if qs else ""
    joins = (" LEFT JOIN means USING (" + on + ")" if mean else "") + (
        " LEFT JOIN quants USING (" + on + ")" if qs else "")
    return VALID_SAMPLES_SQL + f""", grid AS ({dense_sql(keys, 'valid')}){mean_cte}{q_cte}
SELECT {cols} FROM grid{joins}
"""


def _errors(keys: str) -> str:
    on = keys + ", bucket"
    return VALID_SAMPLES_SQL + f""", failed AS (SELECT * FROM valid WHERE success = false),
grid AS ({dense_sql(keys, 'failed')}),
counts AS (SELECT {on}, count(*) AS errors FROM failed GROUP BY {on})
SELECT {on}, CAST(coalesce(errors, 0) AS BIGINT) AS errors FROM grid LEFT JOIN counts USING ({on})
"""


MEAN_SERIES_SQL = _latency("build_id", "build_id, bucket, mean_ms", {})
MEDIAN_SERIES_SQL = _latency("build_id", "build_id, bucket, median_ms", {"median_ms": "0.5"}, mean=False)
LATENCY_OVERVIEW_SQL = _latency("build_id", "build_id, bucket, mean_ms, median_ms", {"median_ms": "0.5"})
LATENCY_P95_SERIES_SQL = _latency("build_id", "build_id, bucket, p95_ms", {"p95_ms": "0.95"},
                                  rounded=False, mean=False)
LABEL_MEAN_SERIES_SQL = _latency("build_id, label", "build_id, label, bucket, mean_ms", {})
LABEL_MEDIAN_SERIES_SQL = _latency("build_id, label", "build_id, label, bucket, median_ms",
                                   {"median_ms": "0.5"}, mean=False)
LABEL_P95_SERIES_SQL = _latency("build_id, label", "build_id, label, bucket, p95_ms", {"p95_ms": "0.95"},
                                rounded=False, mean=False)
ERROR_SERIES_SQL = _errors("build_id")
LABEL_ERROR_SERIES_SQL = _errors("build_id, label")

# Wall-clock buckets in Asia/Kathmandu, aligned to local midnight, zone-less.
MEAN_SERIES_IN_ZONE_SQL = VALID_SAMPLES_SQL + """, local AS (
  SELECT build_id, elapsed_ms,
         make_timestamp(epoch_us(timezone('Asia/Kathmandu', to_timestamp(floor(epoch_ms / 1000))))
                        // 600000000 * 600000000) AS bucket
  FROM valid
), grid AS (
  SELECT build_id, unnest(generate_series(lo, hi, INTERVAL '10 minutes')) AS bucket
  FROM (SELECT build_id, min(bucket) AS lo, max(bucket) AS hi FROM local GROUP BY build_id)
), means AS (SELECT build_id, bucket, round_even(avg(elapsed_ms), 1) AS mean_ms FROM local GROUP BY ALL)
SELECT build_id, bucket, mean_ms FROM grid LEFT JOIN means USING (build_id, bucket)
"""

LABEL_SERIES_EXPORT_SQL = VALID_SAMPLES_SQL + f""", grid AS ({dense_sql('build_id, label', 'valid')}),
means AS (SELECT build_id, label, bucket, round_even(avg(elapsed_ms), 1) AS mean_ms FROM valid GROUP BY ALL),
quants AS ({quantiles_sql('valid', 'build_id, label, bucket', {'median_ms': '0.5'}, True)}),
failed AS (SELECT * FROM valid WHERE success = false),
egrid AS ({dense_sql('build_id, label', 'failed')}),
ecounts AS (SELECT build_id, label, bucket, count(*) AS errors FROM failed GROUP BY ALL),
errs AS (SELECT build_id, label, bucket, CAST(coalesce(errors, 0) AS BIGINT) AS errors
         FROM egrid LEFT JOIN ecounts USING (build_id, label, bucket))
SELECT build_id, label, replace(replace(replace(label, '?', '_'), '/', '_'), '"', '_') AS label_slug,
       bucket, mean_ms, median_ms, errors
FROM grid LEFT JOIN means USING (build_id, label, bucket) LEFT JOIN quants USING (build_id, label, bucket)
     LEFT JOIN errs USING (build_id, label, bucket)
"""

RESPONSE_CODE_COUNTS_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, response_code, CAST(count(elapsed_ms) AS BIGINT) AS n FROM valid
WHERE response_code IS NOT NULL GROUP BY build_id, response_code
"""

OUTCOME_COUNTS_SQL = VALID_SAMPLES_SQL + """
SELECT build_id, success, CAST(count(elapsed_ms) AS BIGINT) AS n FROM valid
WHERE success IS NOT NULL GROUP BY build_id, success
"""

RESPONSE_CODE_SHARES_SQL = f"""
SELECT build_id, response_code, n,
  round_even(100.0 * n / nullif(sum(n) OVER (PARTITION BY build_id), 0), 1) AS share_pct
FROM ({RESPONSE_CODE_COUNTS_SQL})
"""

OUTCOME_SHARES_SQL = f"""
SELECT build_id, success, n,
  round_even(100.0 * n / nullif(sum(n) OVER (PARTITION BY build_id), 0), 1) AS share_pct
FROM ({OUTCOME_COUNTS_SQL})
"""

OUTCOME_COUNTS_WIDE_SQL = f"""
SELECT build_id, max(n) FILTER (WHERE success) AS n_true, max(n) FILTER (WHERE NOT success) AS n_false
FROM ({OUTCOME_COUNTS_SQL}) GROUP BY build_id
"""

LABEL_SLUGS_SQL = VALID_SAMPLES_SQL + """, labels AS (
  SELECT DISTINCT build_id, label, replace(replace(replace(label, '?', '_'), '/', '_'), '"', '_') AS label_slug
  FROM valid)
SELECT build_id, label, label_slug, count(*) OVER (PARTITION BY build_id, label_slug) > 1 AS clash FROM labels
"""

BUILD_THROUGHPUT_SQL = VALID_SAMPLES_SQL + """, agg AS (
  SELECT build_id, min(ts) AS first_sample, max(ts) AS last_sample, count(*) AS requests,
         count_if(success = false) AS failures FROM valid GROUP BY build_id)
SELECT build_id, first_sample, last_sample,
  CAST(epoch(last_sample) - epoch(first_sample) AS BIGINT) AS span_s,
  CAST(requests AS BIGINT) AS requests, CAST(failures AS BIGINT) AS failures,
  CAST(round_even(CAST(requests * 60 AS DECIMAL(38,0))
       / greatest(CAST(epoch(last_sample) - epoch(first_sample) AS BIGINT), 1), 1) AS DOUBLE)
    AS requests_per_minute
FROM agg
"""
