"""Incremental refresh: recompute only builds whose inputs changed.

A build's fingerprint is the count, total size and latest change of its input
files in the folder listing.  A build is refreshed when it has no stored
fingerprint or a different one.  The refresh

1. records the reasons of this run (``<store>/refresh_runs``),
2. recomputes the latency cube, summaries, series and counts of the
   refreshed builds only and overwrites just their partitions under
   ``<store>/results``,
3. appends the new fingerprints to ``<store>/refresh_manifest`` last.

Every result row names its run.  :func:`current_results` returns each listed
build's rows of its latest refresh, so builds that are gone, or have no valid
rows left, have none.

A stop before step 3 leaves the old fingerprints in place, so the next run
redoes those builds; rewriting a partition twice gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import config
from loadlens.operators import breakdowns as B
from loadlens.operators import builds as BL
from loadlens.operators import cube as CB
from loadlens.operators import hosts as H
from loadlens.operators import samples as S
from loadlens.operators.joins import rows_of_builds
from loadlens.plans.store import RUN, read_store, write_store
from loadlens.sources.tables import REFRESH_MANIFEST, Tables


def derived_results(cube: DataFrame, valid: DataFrame) -> dict[str, DataFrame]:
    """Per-build result tables kept in the store.

    Summary and series derive from the latency cube.  Failure counts sit
    beside latency in the series tables, so every build with samples has rows
    in every table and its partitions are always replaced on refresh.
    """
    return {
        "label_summary": CB.summary_from_cube(cube),
        "series": CB.series_from_cube(cube, ["build_id"], {"median_ms": "0.5"}),
        "label_series": CB.series_from_cube(cube, ["build_id", "label"], {"median_ms": "0.5"}),
        "response_code_counts": B.response_code_counts(valid),
        "outcome_counts": B.outcome_counts(valid),
    }


def stored_manifest(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return read_store(spark, store + "/refresh_manifest", schema=REFRESH_MANIFEST)
    except AnalysisException:
        return None


def current_results(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A result table (``label_summary``, ``series`` ...) for the builds of the last listing."""
    runs = spark.read.parquet(store + "/refresh_runs").withColumn("run_id", F.col("run_id").cast("string"))
    refreshed = F.max(F.when(F.col("reason") != "unchanged", F.col("run_id")))
    builds = runs.groupBy("build_id").agg(F.max("run_id").alias("listed_in"), refreshed.alias(RUN))
    last = runs.agg(F.max("run_id").alias("listed_in"))
    current = builds.join(last, "listed_in").select("build_id", RUN)
    return spark.read.parquet(f"{store}/results/{name}").join(current, ["build_id", RUN], "left_semi").drop(RUN)


def build_refresh(spark: SparkSession, tables_dir: str, store: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Refresh stale builds; return one row per discovered build with its reason."""
    t = Tables(spark, tables_dir)
    store = store or config.store_root(spark, tables_dir)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")

    manifest = t.refresh_manifest
    earlier = stored_manifest(spark, store)
    if earlier is not None:
        manifest = manifest.unionByName(earlier)
    discovered = BL.discover_builds(t.build_files)
    reasons = BL.refresh_reasons(discovered, t.build_files, manifest)

    runs = store + "/refresh_runs"
    write_store(reasons.withColumn("run_id", F.lit(run_id)), runs, partition_by=["run_id"])
    reasons = read_store(spark, runs).where(F.col("run_id") == run_id).select(*reasons.columns)

    stale = reasons.where(F.col("reason") != "unchanged")
    stale_ids = stale.select("build_id")
    if stale_ids.limit(1).count() == 0:
        return reasons

    valid = S.valid_samples(rows_of_builds(t.request_samples, stale_ids))
    cube_path = f"{store}/results/latency_cube"
    new_cube = CB.latency_cube(valid).withColumn(RUN, F.lit(run_id))
    write_store(new_cube, cube_path, balance="range")
    cube = read_store(spark, cube_path, like=new_cube).where(F.col(RUN) == run_id).drop(RUN)
    for name, df in derived_results(cube, valid).items():
        write_store(df.withColumn(RUN, F.lit(run_id)), f"{store}/results/{name}")
    cpu = H.server_cpu_summary(H.host_readings(rows_of_builds(t.monitor_lines, stale_ids))).withColumn(RUN, F.lit(run_id))
    write_store(cpu, f"{store}/results/server_cpu_summary")

    fresh = stale.select(
        "build_id", F.current_timestamp().alias("refreshed_at"), "n_files", "total_bytes", "last_modified")
    write_store(fresh, store + "/refresh_manifest", partition_by=None, mode="append")
    return reasons
