"""The build catalog: discovery from the folder listing, ranks, names, fingerprints.

All of these work on per-build metadata (one row per file or per build), a
few orders of magnitude smaller than the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.scalar import (
    build_caption, build_number_from_path, contains_text, job_name_from_path,
)
from loadlens.sources import descriptors

PARSED_OUTPUTS = "/parsed_data/"


def discover_builds(files: DataFrame) -> DataFrame:
    """Each build's results file: the plain file, else its zip.

    Candidates end with the plain or zipped results name, lie outside report
    copies and are not empty.
    """
    plain_end = "/" + config.PLAIN_RESULTS
    zip_end = "/" + config.ZIPPED_RESULTS
    cand = files.where(
        (F.col("path").endswith(plain_end) | F.col("path").endswith(zip_end))
        & ~contains_text("path", config.REPORT_COPY_MARKER)
        & (F.col("size_bytes") > 0)
    ).withColumn("zipped", F.col("path").endswith(zip_end))
    best = cand.groupBy("build_id").agg(
        F.min_by(F.struct("path", "size_bytes", "modified_at", "zipped"),
                 F.struct("zipped", "path")).alias("f"))
    return best.select(
        "build_id",
        build_number_from_path(F.col("f.path")).alias("build_number"),
        F.col("f.path").alias("results_path"),
        F.col("f.zipped").alias("zipped"),
        F.col("f.size_bytes").alias("size_bytes"),
        F.col("f.modified_at").alias("modified_at"),
    )


def rank_builds(discovered: DataFrame, current: int | None = None) -> DataFrame:
    """Rank builds newest first within their job; rank 0 is the current build.

    The current build is the highest build number, or the build ``current``
    when given; the others keep their descending order from 1.
    """
    job = job_name_from_path("results_path")
    df = discovered.withColumn("job_name", job)
    first = F.lit(0) if current is None else F.when(F.col("build_id") == F.lit(current), 0).otherwise(1)
    w = Window.partitionBy("job_name").orderBy(first, F.col("build_number").desc_nulls_last(),
                                               F.col("build_id").desc())
    return df.select(
        "build_id", "job_name", "build_number",
        (F.row_number().over(w) - 1).cast("int").alias("build_rank"),
    )


def rank_from(ranks: DataFrame, chosen: Column) -> DataFrame:
    """Ranks in which the build that ``chosen`` selects is 0 in its job, the newest if it selects several.

    The others keep their order from 1.  Jobs without a chosen build are left out.
    """
    own = F.col("build_rank")
    at = F.min(F.when(chosen, own)).over(Window.partitionBy("job_name"))
    rank = F.when(own == F.col("at"), 0).when(own < F.col("at"), own + 1).otherwise(own)
    return ranks.withColumn("at", at).where("at IS NOT NULL").withColumn("build_rank", rank.cast("int")).drop("at")


def sidecar_paths(discovered: DataFrame, files: DataFrame) -> DataFrame:
    """Expected monitoring file and descriptor of each build, and whether present.

    The folder is the results file's folder without the ``performance-reports``
    and ``JMeterCSV`` segments.
    """
    folder = F.regexp_replace(
        F.regexp_replace(F.col("results_path"), "/[^/]*$", ""),
        "(^|/)(performance-reports|JMeterCSV)(?=/|$)", "")
    base = discovered.select("build_id", folder.alias("folder"))
    present = files.where(F.col("size_bytes") > 0).select("path").distinct()
    mon = present.select(F.col("path").alias("monitoring_path"), F.lit(True).alias("has_monitoring"))
    desc = present.select(F.col("path").alias("descriptor_path"), F.lit(True).alias("has_descriptor"))
    out = base.select(
        "build_id",
        F.concat("folder", F.lit("/monitoring.data")).alias("monitoring_path"),
        F.concat("folder", F.lit("/build.xml")).alias("descriptor_path"),
    )
    return (
        out.join(mon, "monitoring_path", "left")
        .join(desc, "descriptor_path", "left")
        .select(
            "build_id", "monitoring_path", "descriptor_path",
            F.coalesce("has_monitoring", F.lit(False)).alias("has_monitoring"),
            F.coalesce("has_descriptor", F.lit(False)).alias("has_descriptor"),
        )
    )


def build_catalog(discovered: DataFrame, builds: DataFrame, files: DataFrame) -> DataFrame:
    """One row per discovered build with name, parameters, rank and sidecars."""
    ranks = rank_builds(discovered)
    parsed = builds.select(
        "build_id", F.col("job_name").alias("_job"), descriptors.descriptor("build_xml").alias("d"))
    mon = (
        files.where((F.col("size_bytes") > 0) & F.col("path").endswith("/monitoring.data"))
        .select("build_id", F.col("path").alias("monitoring_path"))
    )
    dirs = builds.select("build_id", F.concat("build_dir", F.lit("/monitoring.data")).alias("monitoring_path"))
    mon = mon.join(dirs, ["build_id", "monitoring_path"], "left_semi")
    empty = F.array().cast(descriptors.DESCRIPTOR["parameters"].dataType)
    return (
        discovered.select("build_id", "results_path")
        .join(ranks, "build_id")
        .join(parsed, "build_id", "left")
        .join(mon, "build_id", "left")
        .select(
            "build_id",
            F.coalesce("_job", "job_name").alias("job_name"),
            "build_number", "build_rank",
            F.coalesce(F.col("d.display_name"), F.lit(descriptors.UNNAMED)).alias("display_name"),
            F.coalesce(F.col("d.parameters"), empty).alias("parameters"),
            "results_path", "monitoring_path",
        )
    )


def build_captions(catalog: DataFrame) -> DataFrame:
    return catalog.select("build_id", build_caption("display_name", "build_rank").alias("caption"))


def build_numbers_from_path(files: DataFrame) -> DataFrame:
    """Build number of every results file in the listing."""
    return files.where(F.col("path").endswith("jmeter.jtl") | F.col("path").endswith("jmeter.jtl.zip")).select(
        "path", build_number_from_path("path").alias("build_number"))


def build_fingerprints(files: DataFrame) -> DataFrame:
    """File count, total size and latest change of each build's input files.

    Earlier outputs under ``parsed_data`` are not inputs and are left out.
    """
    return (
        files.where(~contains_text("path", PARSED_OUTPUTS))
        .groupBy("build_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """The stored fingerprint of each build: its most recent manifest entry."""
    return manifest.groupBy("build_id").agg(
        F.max_by(F.struct("n_files", "total_bytes", "last_modified"), "refreshed_at").alias("m"))


def refresh_reasons(discovered: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per discovered build: ``new``, ``changed`` or ``unchanged``, with its fingerprint."""
    fp = build_fingerprints(files)
    stored = latest_manifest(manifest)
    joined = discovered.select("build_id").join(fp, "build_id", "left").join(stored, "build_id", "left")
    same = (
        F.col("n_files").eqNullSafe(F.col("m.n_files"))
        & F.col("total_bytes").eqNullSafe(F.col("m.total_bytes"))
        & F.col("last_modified").eqNullSafe(F.col("m.last_modified"))
    )
    reason = F.when(F.col("m").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return joined.select("build_id", reason.alias("reason"), "n_files", "total_bytes", "last_modified")


def stale_builds(discovered: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Builds whose inputs are new or changed since their last refresh."""
    return refresh_reasons(discovered, files, manifest).where(F.col("reason") != "unchanged").select(
        "build_id", "reason")
