"""Stored samples that follow their input: only new and changed builds are parsed.

A store holds three tables.

* ``samples``: clean samples in folders by run and build.  A run only adds folders.
* ``builds``: for every run, each listed build with its fingerprint, its number of
  stored rows and the run that stored them.
* ``runs``: one row for each finished run, written last.

What counts is the list of the last finished run.  So a build that has left the
input, or has no valid rows any more, has none in :func:`stored_samples`; a
result read earlier stays readable; and after a stop the next run starts again
from the last finished one.  Folders that no list needs any longer are named by
:func:`unused_folders`; the library itself never deletes what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens import config
from loadlens.operators import builds as BL
from loadlens.operators import samples as S
from loadlens.operators.joins import rows_of_builds
from loadlens.plans.store import write_store
from loadlens.sources.files import list_files, read_results
from loadlens.sources.tables import REQUEST_SAMPLES, Tables

FINGERPRINT = ["n_files", "total_bytes", "last_modified"]
BUILDS = "build_id long, n_samples long, n_files long, total_bytes long, last_modified timestamp, stored_in string"
SAMPLES = T.StructType([T.StructField("ts", T.TimestampType()), *REQUEST_SAMPLES.fields])


def _read(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has been stored yet
        return spark.createDataFrame([], schema)


def last_run(spark: SparkSession, store: str) -> str | None:
    """Name of the last finished run; names ascend with time."""
    return _read(spark, f"{store}/runs", "run string").agg(F.max("run")).first()[0]


def stored_builds(spark: SparkSession, store: str) -> DataFrame:
    """Each build of the last finished run, with its fingerprint and number of stored samples."""
    run = last_run(spark, store)
    return _read(spark, f"{store}/builds/{run}", BUILDS) if run else spark.createDataFrame([], BUILDS)


def stored_samples(spark: SparkSession, store: str) -> DataFrame:
    """The clean samples of all builds that the last finished run listed."""
    builds = stored_builds(spark, store).where("n_samples > 0").select("build_id", "stored_in")
    # One folder for each run that stored something still in use.
    runs = sorted(r[0] for r in builds.select("stored_in").distinct().collect())
    if not runs:
        return spark.createDataFrame([], SAMPLES).select(*S.SAMPLE_COLUMNS)
    schema = T.StructType([*SAMPLES.fields, T.StructField("stored_in", T.StringType())])
    reader = spark.read.schema(schema).option("basePath", f"{store}/samples")
    rows = reader.parquet(*[f"{store}/samples/stored_in={run}" for run in runs])
    return rows.join(builds, ["build_id", "stored_in"], "left_semi").select(*S.SAMPLE_COLUMNS)


def unused_folders(spark: SparkSession, store: str) -> DataFrame:
    """Folders of samples (``path``) that the last finished run does not need, for clearing by hand."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    place = r"^(.*/stored_in=([^/]+)/build_id=(-?\d+))/"
    parts = files.load(f"{store}/samples").select(
        *[F.regexp_extract("path", place, group).alias(name) for group, name in enumerate(("path", "stored_in", "build_id"), 1)])
    used = stored_builds(spark, store).where("n_samples > 0").select(F.col("build_id").cast("string"), "stored_in")
    return parts.distinct().join(used, ["build_id", "stored_in"], "left_anti").select("path")


def update_samples(spark: SparkSession, files: DataFrame, read: Callable[[DataFrame], DataFrame], store: str) -> DataFrame:
    """Bring the store up to date with a folder listing; return the list of its builds.

    ``read`` gets the builds to parse (``build_id``) and returns their raw samples.  It
    is called only if there are any: builds without a record, or whose files
    differ from it in number, size or time of the latest change.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    known = stored_builds(spark, store).select("build_id", "n_samples", "stored_in", F.struct(*FINGERPRINT).alias("known"))
    listed = BL.discover_builds(files).select("build_id").join(BL.build_fingerprints(files), "build_id")
    compared = listed.join(known, "build_id", "left").withColumn("is_known", F.col("known").eqNullSafe(F.struct(*FINGERPRINT)))
    # Written first: the folder may change while the run goes on.
    write_store(compared.drop("known"), f"{store}/listed/{run}", partition_by=None)
    listed = spark.read.parquet(f"{store}/listed/{run}")
    current = listed.where("is_known").select("build_id", "n_samples", *FINGERPRINT, "stored_in")

    changed = listed.where("NOT is_known")
    if not changed.isEmpty():
        folder = f"{store}/samples/stored_in={run}"
        rows = S.ingested_samples(read(changed.select("build_id")))
        write_store(rows, folder, order_by=["epoch_ms"], balance="range")
        counts = spark.read.schema(SAMPLES).parquet(folder).groupBy("build_id").agg(F.count("*").alias("n_samples"))
        parsed = changed.select("build_id", *FINGERPRINT).join(counts, "build_id", "left")
        current = current.union(parsed.select("build_id", F.coalesce("n_samples", F.lit(0)), *FINGERPRINT, F.lit(run)))

    write_store(current, f"{store}/builds/{run}", partition_by=None)
    write_store(spark.createDataFrame([(run,)], "run string").coalesce(1), f"{store}/runs", partition_by=None, mode="append")
    return spark.read.schema(BUILDS).parquet(f"{store}/builds/{run}")


def update_from_tree(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the store up to date with raw build folders.

    ``root`` holds ``jobs/<job>/builds/<n>/`` folders, or is one job's folder or
    its ``builds`` folder.  Results files of unchanged builds are not opened.
    """
    files = list_files(spark, root).cache()
    builds = update_samples(spark, files, lambda changed: read_results(spark, files.join(changed, "build_id", "left_semi")), store)
    files.unpersist()
    return builds.drop("stored_in")


def incremental_sample_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored samples up to date; return every discovered build with its rows and fingerprint."""
    t = Tables(spark, tables_dir)
    store = store or config.store_root(spark, tables_dir) + "/current_samples"
    builds = update_samples(spark, t.build_files, lambda changed: rows_of_builds(t.request_samples, changed), store)
    return builds.drop("stored_in")
