"""Per build and label statistics: the label summary and its parts.

All statistics come from one histogram of the valid samples keyed by
``(build_id, label, elapsed_ms, success)``.  It is built with a map-side
combine and shuffled on the full key, so a label holding a large share of all
rows is still spread over many tasks; the per-label step that follows works on
at most one row per distinct latency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions import quantiles as Q
from loadlens.functions.scalar import round_ratio_tenth

SUMMARY_QUANTILES = {"median_ms": "0.5", "p75_ms": "0.75", "p90_ms": "0.9", "p99_ms": "0.99"}
PERCENTILE_QUANTILES = {"p50_ms": "0.5", "p75_ms": "0.75", "p90_ms": "0.9", "p99_ms": "0.99"}

SUMMARY_COLUMNS = [
    "build_id", "label", "mean_ms", "median_ms", "p75_ms", "p90_ms", "p99_ms",
    "max_ms", "min_ms", "n", "error_pct",
]


def sample_histogram(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Count valid samples per (keys, elapsed_ms, success)."""
    return valid.groupBy(*keys, "elapsed_ms", "success").agg(F.count(F.lit(1)).alias("cnt"))


def _stats_aggs() -> list[Column]:
    has_v = F.col("elapsed_ms").isNotNull()
    return [
        F.sum("cnt").alias("requests"),
        F.sum(F.when(has_v, F.col("cnt"))).alias("k"),
        F.sum(F.when(has_v, F.col("elapsed_ms") * F.col("cnt"))).alias("total_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.min("elapsed_ms").alias("min_ms"),
        F.coalesce(F.sum(F.when(F.col("success").isNotNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("cnt"))), F.lit(0)).cast("long").alias("successes"),
    ]


def histogram_stats(hist: DataFrame, keys: list[str], quantiles: dict[str, str]) -> DataFrame:
    """Per group: count, sum, extremes, outcome counts and quantile parts."""
    pos = Q.histogram_positions(hist, keys, "elapsed_ms", "cnt")
    aggs = _stats_aggs()
    for name, q in quantiles.items():
        aggs += Q.quantile_parts(q, "elapsed_ms", name)
    return pos.groupBy(*keys).agg(*aggs)


def error_pct(compat: bool = False) -> Column:
    """Error rate in percent, exactly rounded.

    Default: ``100 * failures / n``, so a label that always fails gives 100.0.
    ``compat=True`` keeps the legacy result: no rate at all for a
    label without a single success.
    """
    failures = F.col("n") - F.col("successes")
    pct = round_ratio_tenth(failures * 100, F.col("n"))
    if compat:
        pct = F.when(F.col("successes") == 0, F.lit(None).cast("double")).otherwise(pct)
    return pct


def summary_from_stats(stats: DataFrame, keys: list[str], compat: bool = False) -> DataFrame:
    cols = [F.col(k) for k in keys] + [round_ratio_tenth("total_ms", "k").alias("mean_ms")]
    cols += [Q.interpolate_tenth(q, name) for name, q in SUMMARY_QUANTILES.items()]
    cols += [
        F.col("max_ms"), F.col("min_ms"), F.col("n"), error_pct(compat).alias("error_pct"),
    ]
    return stats.select(*cols)


def label_summary(valid: DataFrame, compat: bool = False) -> DataFrame:
    """Per (build, label): mean, median, p75, p90, p99, max, min, n, error rate.

    Failed requests count towards latency statistics.  ``n`` counts rows with a
    non-null success flag.  Every double is rounded to one decimal, half to
    even, from the exact value.
    """
    return label_summary_from_histogram(sample_histogram(valid, ["build_id", "label"]), compat)


def label_summary_from_histogram(hist: DataFrame, compat: bool = False) -> DataFrame:
    """Label summary from counts per (build_id, label, elapsed_ms, success).

    Lets a summary be rebuilt from any source of such counts, such as the
    running state of a streaming job, without touching the samples again.
    """
    keys = ["build_id", "label"]
    return summary_from_stats(histogram_stats(hist, keys, SUMMARY_QUANTILES), keys, compat)


def latency_by_load(valid: DataFrame) -> DataFrame:
    """Per build and number of active virtual users: requests, latency and error rate.

    Requests without that number are left out; those without a latency or an
    outcome count as requests only.
    """
    keys, quantiles = ["build_id", "all_threads"], {"median_ms": "0.5", "p90_ms": "0.9"}
    stats = histogram_stats(sample_histogram(valid.where("all_threads IS NOT NULL"), keys), keys, quantiles)
    return stats.select(
        *keys, "requests", round_ratio_tenth("total_ms", "k").alias("mean_ms"),
        *[Q.interpolate_tenth(q, name) for name, q in quantiles.items()], error_pct().alias("error_pct"))


def label_percentiles(valid: DataFrame) -> DataFrame:
    """Exact, unrounded quantiles 0.5, 0.75, 0.9 and 0.99 per build and label."""
    keys = ["build_id", "label"]
    hist = valid.groupBy(*keys, "elapsed_ms").agg(F.count(F.lit(1)).alias("cnt"))
    pos = Q.histogram_positions(hist, keys, "elapsed_ms", "cnt")
    aggs = []
    for name, q in PERCENTILE_QUANTILES.items():
        aggs += Q.quantile_parts(q, "elapsed_ms", name)
    stats = pos.groupBy(*keys).agg(*aggs)
    return stats.select(*keys, *[Q.interpolate(q, n) for n, q in PERCENTILE_QUANTILES.items()])


def percentile_name(n) -> str:
    """Column name of the n-th percentile: ``percentile_95``, ``percentile_99.9``."""
    text = str(n)
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return f"percentile_{text}"


def label_percentile_n(valid: DataFrame, n=95) -> DataFrame:
    """Any percentile n in [0, 100] per build and label, named ``percentile_<n>``."""
    from fractions import Fraction

    q = Fraction(str(n)) / 100
    keys = ["build_id", "label"]
    name = percentile_name(n)
    hist = valid.groupBy(*keys, "elapsed_ms").agg(F.count(F.lit(1)).alias("cnt"))
    pos = Q.histogram_positions(hist, keys, "elapsed_ms", "cnt")
    stats = pos.groupBy(*keys).agg(*Q.quantile_parts(q, "elapsed_ms", "pct"))
    return stats.select(*keys, Q.interpolate(q, "pct").alias(name))


def label_error_rate(valid: DataFrame) -> DataFrame:
    """Per build and label: judged requests, successes, failures, error rate."""
    agg = valid.groupBy("build_id", "label").agg(
        F.count("success").alias("n"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
    )
    return agg.select(
        "build_id", "label", "n", "successes", "failures",
        round_ratio_tenth(F.col("failures") * 100, F.col("n")).alias("error_pct"),
    )


def label_means(summary: DataFrame) -> DataFrame:
    """Rounded mean latency per label: the data of the per-request bar chart."""
    return summary.select("build_id", "label", "mean_ms")


def sorted_label_summary(summary: DataFrame) -> DataFrame:
    """The summary in report-table order, with a 1-based position per build.

    Order: error rate descending with nulls last, then the label trimmed and
    lower-cased, then the exact label as a final tie-break.
    """
    from loadlens.operators.sorting import sort_table

    ranked = sort_table(summary, [("error_pct", False)], within=["build_id"], tie="label")
    return ranked.select("build_id", "position", *SUMMARY_COLUMNS[1:])


def distinct_labels(valid_with_ts: DataFrame) -> DataFrame:
    """Distinct labels per build with first and last sample time and row count."""
    return valid_with_ts.groupBy("build_id", "label").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_label_percentiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 per build and label (bounded-memory sketch).

    Uses Spark's Greenwald-Khanna summary; each result is one of the group's
    values with rank error at most ``k / accuracy``.
    """
    v = valid.where(F.col("elapsed_ms").isNotNull())
    agg = v.groupBy("build_id", "label").agg(
        F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "build_id", "label",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"),
    )
