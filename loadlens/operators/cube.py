"""The latency cube: one pass over the samples for every latency report.

Counts of valid samples per (build, label, bucket, latency, outcome) hold
everything the label summary, the overall and per-label latency series and
the failure series need.  Building it is a single scan with a map-side
combine; a report job stores it once and derives all of those tables from
it, instead of scanning the samples once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import config
from loadlens.operators import series as TS
from loadlens.operators import summary as M

CUBE_KEYS = ["build_id", "label", "bucket", "elapsed_ms", "success"]


def latency_cube(valid: DataFrame, width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Sample counts per (build, label, bucket, elapsed_ms, success)."""
    return (
        valid.select("build_id", "label", TS.bucket_column(width_s).alias("bucket"), "elapsed_ms", "success")
        .groupBy(*CUBE_KEYS)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def summary_from_cube(cube: DataFrame, compat: bool = False) -> DataFrame:
    hist = cube.groupBy("build_id", "label", "elapsed_ms", "success").agg(F.sum("cnt").alias("cnt"))
    return M.label_summary_from_histogram(hist, compat)


def outcomes_from_cube(cube: DataFrame) -> DataFrame:
    """Rows with a latency per (build, outcome), as :func:`~loadlens.operators.breakdowns.outcome_counts` gives them."""
    with_latency = F.when(F.col("elapsed_ms").isNotNull(), F.col("cnt")).otherwise(0)
    return cube.where(F.col("success").isNotNull()).groupBy("build_id", "success").agg(F.sum(with_latency).alias("n"))


def series_from_cube(cube: DataFrame, keys: list[str], quantiles: dict[str, str] | None = None,
                     width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Dense latency series with failure counts beside them, from the cube.

    A series' failures lie within its samples, so the failure span never
    extends the latency span; the join only adds the counts.
    """
    lat = TS.latency_series_from_histogram(cube, keys, quantiles, width_s=width_s)
    failures = cube.where(F.col("success") == F.lit(False)).groupBy(*keys, "bucket").agg(
        F.sum("cnt").alias("errors"))
    err = TS.error_series_from_counts(failures, keys, width_s)
    return lat.join(err, [*keys, "bucket"], "left")
