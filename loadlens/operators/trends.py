"""Trends across builds of a job: latency of label means and CPU per server."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions import quantiles as Q
from loadlens.functions.scalar import distinct_names, tenths


def latency_trend(summary: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per build: unweighted mean and median of its labels' rounded means.

    Averages whole tenths, so the result does not depend on summation order.
    ``position`` numbers a job's builds from the oldest (lowest build number).
    """
    t = summary.select("build_id", tenths("mean_ms").alias("v"))
    hist = t.groupBy("build_id", "v").agg(F.count(F.lit(1)).alias("cnt"))
    pos = Q.histogram_positions(hist, ["build_id"], "v", "cnt")
    stats = pos.groupBy("build_id").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("cnt"))).alias("k"),
        F.sum(F.col("v") * F.col("cnt")).alias("s"),
        *Q.quantile_parts("0.5", "v", "median_of_means"),
    )
    stats = stats.select(
        "build_id",
        (F.col("s").cast("double") / (F.col("k") * 10)).alias("mean_of_means"),
        Q.interpolate("0.5", "median_of_means", scale=10),
    )
    w = Window.partitionBy("job_name").orderBy("build_number", "build_id")
    return (
        stats.join(ranks.select("build_id", "job_name", "build_number"), "build_id")
        .select("build_id", "job_name", F.row_number().over(w).cast("int").alias("position"),
                "mean_of_means", "median_of_means")
    )


def release_trend(latency: DataFrame, cpu_summary: DataFrame, ranks: DataFrame,
                  names: DataFrame) -> DataFrame:
    """Long-form release overview for builds having both latency and CPU data.

    Rows of family ``latency`` (series ``mean_of_means``, ``median_of_means``)
    and ``cpu`` (series = server, value = total CPU).  ``position`` counts the
    kept builds of a job from the oldest.
    """
    lat = latency.select("build_id", "mean_of_means", "median_of_means")
    cpu_builds = cpu_summary.select("build_id").distinct()
    kept = lat.join(cpu_builds, "build_id", "left_semi")
    meta = ranks.select("build_id", "job_name", "build_number").join(names, "build_id", "left")
    w = Window.partitionBy("job_name").orderBy("build_number", "build_id")
    builds = kept.select("build_id").join(meta, "build_id").select(
        "build_id", "job_name", F.coalesce("display_name", F.lit("unknown")).alias("display_name"),
        F.row_number().over(w).cast("int").alias("position"))
    lat_long = kept.select(
        "build_id", F.lit("latency").alias("family"),
        F.explode(F.array(
            F.struct(F.lit("mean_of_means").alias("series"), F.col("mean_of_means").alias("value")),
            F.struct(F.lit("median_of_means").alias("series"), F.col("median_of_means").alias("value")),
        )).alias("s"),
    ).select("build_id", "family", "s.series", "s.value")
    cpu_long = cpu_summary.select(
        "build_id", F.lit("cpu").alias("family"), F.col("server_name").alias("series"),
        F.col("cpu_total").alias("value"))
    return builds.join(lat_long.unionByName(cpu_long), "build_id").select(
        "job_name", "build_id", "display_name", "position", "family", "series", "value")


def release_overview(trend_long: DataFrame) -> DataFrame:
    """Wide overview: latency trend and one total-CPU column per server."""
    servers = sorted(r[0] for r in trend_long.where(F.col("family") == "cpu")
                     .select("series").distinct().collect() if r[0] is not None)
    keys = ["job_name", "build_id", "display_name", "position"]
    values = ["mean_of_means", "median_of_means", *servers]
    wide = trend_long.groupBy(*keys).pivot("series", values).agg(F.first("value"))
    return wide.toDF(*keys, "mean_of_means", "median_of_means", *distinct_names([f"cpu_{s}" for s in servers]))


def split_trend_series(trend_long: DataFrame) -> DataFrame:
    """The release overview as latency and CPU series for two charts."""
    return trend_long.select("build_id", "family", "series", "value")
