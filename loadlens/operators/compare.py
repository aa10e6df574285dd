"""Build-to-build comparison of label summaries, and regression verdicts.

The current build of a job (rank 0) is compared with every older build of the
same job.  Diffs are current minus older, taken from the rounded statistics
and computed in whole tenths so they are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.scalar import format_delta, tenths

METRICS = {"mean": "mean_ms", "median": "median_ms", "error_pct": "error_pct"}


def _tenth_diff(cur: str, old: str) -> Column:
    return ((tenths(F.col(cur)) - tenths(F.col(old))).cast("double") / 10 + F.lit(0.0))


def _with_ranks(summary: DataFrame, ranks: DataFrame) -> DataFrame:
    return summary.join(ranks.select("build_id", "job_name", "build_rank"), "build_id")


def _current(ranked: DataFrame, cols: list[str]) -> DataFrame:
    return ranked.where(F.col("build_rank") == 0).select(
        "job_name", *[F.col(c).alias(f"cur_{c}") if c not in ("job_name",) else F.col(c) for c in cols])


def compare_builds(summary: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per older build and label: its statistics and the current build's diffs.

    Matched on the exact label.  Diffs are null when the current build lacks
    the label or either value is null; labels only in the current build give
    no row.
    """
    ranked = _with_ranks(summary, ranks)
    cur = _current(ranked, ["label", "mean_ms", "median_ms", "n", "error_pct"]).withColumnRenamed(
        "cur_label", "label")
    older = ranked.where(F.col("build_rank") >= 1)
    j = older.join(cur, ["job_name", "label"], "left")
    return j.select(
        "build_id", "label", "mean_ms", "median_ms", "n", "error_pct",
        _tenth_diff("cur_mean_ms", "mean_ms").alias("mean_diff"),
        _tenth_diff("cur_median_ms", "median_ms").alias("median_diff"),
        (F.col("cur_n") - F.col("n")).alias("n_diff"),
        _tenth_diff("cur_error_pct", "error_pct").alias("error_pct_diff"),
        "job_name",
    )


def compare_builds_positional(summary: DataFrame, ranks: DataFrame) -> DataFrame:
    """Diffs aligned by row position in label order, the legacy alignment.

    Each build's summary rows are numbered in ascending code-point order of the
    label; row i of an older build is paired with row i of the current build,
    whatever its label.
    """
    w = Window.partitionBy("build_id").orderBy(F.col("label").asc())
    ranked = _with_ranks(summary, ranks).withColumn("row_pos", F.row_number().over(w).cast("int"))
    cur = _current(ranked, ["row_pos", "label", "mean_ms", "median_ms", "n", "error_pct"]).withColumnRenamed(
        "cur_row_pos", "row_pos")
    older = ranked.where(F.col("build_rank") >= 1)
    j = older.join(cur, ["job_name", "row_pos"], "left")
    return j.select(
        "build_id", "label", "row_pos", F.col("cur_label").alias("current_label"),
        _tenth_diff("cur_mean_ms", "mean_ms").alias("mean_diff"),
        _tenth_diff("cur_median_ms", "median_ms").alias("median_diff"),
        (F.col("cur_n") - F.col("n")).alias("n_diff"),
        _tenth_diff("cur_error_pct", "error_pct").alias("error_pct_diff"),
    )


def verdict(diff, base, floor, pct: float = config.REGRESSION_PCT) -> Column:
    """``regressed``, ``improved``, ``neutral`` or ``no_data`` for one diff.

    A change is significant when it is non-zero, at least ``floor`` in size
    and either the older value is 0 or null, or the relative change
    ``|d| / b * 100`` exceeds ``pct``.  Values are one-decimal numbers, so
    the tests run on whole tenths and are exact.
    """
    d, b = tenths(diff), tenths(base)
    rel = (F.abs(d) * 100).cast("double") > F.lit(float(pct)) * b
    significant = (d != 0) & (F.abs(d) >= F.lit(round(floor * 10))) & (b.isNull() | (b == 0) | rel)
    return (
        F.when(d.isNull(), F.lit("no_data"))
        .when(significant & (d > 0), F.lit("regressed"))
        .when(significant & (d < 0), F.lit("improved"))
        .otherwise(F.lit("neutral"))
    )


def verdict_compat(diff, base, pct: float = config.REGRESSION_PCT,
                   floor: float = config.LATENCY_FLOOR_MS) -> Column:
    """The legacy cell-colour rule, kept to compare with older reports.

    Missing values read as 0; the first matching rule wins: ``d = 0`` or
    ``b = 0`` is neutral; ``r < pct`` or ``d < 50`` (signed) is neutral;
    ``r > pct`` and ``d > 0`` is regressed; anything else is improved.
    """
    d = F.coalesce(tenths(diff), F.lit(0))
    b = F.coalesce(tenths(base), F.lit(0))
    r100 = (F.abs(d) * 100).cast("double")
    limit = F.lit(float(pct)) * b
    return (
        F.when((d == 0) | (b == 0), F.lit("neutral"))
        .when((r100 < limit) | (d < F.lit(round(floor * 10))), F.lit("neutral"))
        .when((r100 > limit) & (d > 0), F.lit("regressed"))
        .otherwise(F.lit("improved"))
    )


def regression_verdicts(
    diffs: DataFrame, pct: float = config.REGRESSION_PCT, floor_ms: float = config.LATENCY_FLOOR_MS,
    compat: bool = False,
) -> DataFrame:
    """Verdict columns for the mean, median and error-rate diffs."""
    if compat:
        cols = [
            verdict_compat("mean_diff", "mean_ms", pct).alias("mean_verdict"),
            verdict_compat("median_diff", "median_ms", pct).alias("median_verdict"),
            verdict_compat("error_pct_diff", "error_pct", pct).alias("error_verdict"),
        ]
    else:
        cols = [
            verdict("mean_diff", "mean_ms", floor_ms, pct).alias("mean_verdict"),
            verdict("median_diff", "median_ms", floor_ms, pct).alias("median_verdict"),
            verdict("error_pct_diff", "error_pct", config.ERROR_FLOOR_PCT, pct).alias("error_verdict"),
        ]
    return diffs.select("build_id", "label", *cols)


def comparison_table(diffs: DataFrame, summary: DataFrame) -> DataFrame:
    """The 14-column table of an older build: each statistic then its diff text."""
    j = diffs.select("build_id", "label", "mean_diff", "median_diff", "n_diff", "error_pct_diff").join(
        summary, ["build_id", "label"])
    return j.select(
        "build_id", "label",
        "mean_ms", format_delta("mean_diff", " ms").alias("mean_delta"),
        "median_ms", format_delta("median_diff", " ms").alias("median_delta"),
        "p75_ms", "p90_ms", "p99_ms", "max_ms", "min_ms",
        "n", format_delta("n_diff", "", decimals=0).alias("n_delta"),
        "error_pct", format_delta("error_pct_diff", " %").alias("error_pct_delta"),
    )


def high_error_labels(summary: DataFrame, ranks: DataFrame,
                      threshold: float = config.HIGH_ERROR_THRESHOLD) -> DataFrame:
    """Labels of each job's current build whose error rate exceeds ``threshold``."""
    cur = summary.join(ranks.where(F.col("build_rank") == 0).select("build_id"), "build_id", "left_semi")
    return cur.select(
        "build_id", "label", "error_pct",
        (F.coalesce(F.col("error_pct"), F.lit(0.0)) > F.lit(threshold)).alias("high_error"),
    )


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Per older build and metric, how many labels got each verdict."""
    long = verdicts.select(
        "build_id",
        F.explode(F.array(
            F.struct(F.lit("mean").alias("metric"), F.col("mean_verdict").alias("verdict")),
            F.struct(F.lit("median").alias("metric"), F.col("median_verdict").alias("verdict")),
            F.struct(F.lit("error_pct").alias("metric"), F.col("error_verdict").alias("verdict")),
        )).alias("v"),
    )
    return long.groupBy("build_id", F.col("v.metric").alias("metric"), F.col("v.verdict").alias("verdict")).agg(
        F.count(F.lit(1)).alias("labels"))
