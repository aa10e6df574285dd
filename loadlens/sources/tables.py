"""Access to the load-test tables kept as Parquet under one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Schemas are fixed here and applied on read, so a table written by another
tool cannot change the types the operators see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CI_BUILDS = T.StructType([
    T.StructField("build_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("build_number", T.LongType()),
    T.StructField("build_dir", T.StringType()),
    T.StructField("build_xml", T.StringType()),
])

BUILD_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("build_id", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

REQUEST_SAMPLES = T.StructType([
    T.StructField("build_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("response_code", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("thread_name", T.StringType()),
    T.StructField("failure_message", T.StringType()),
    T.StructField("group_threads", T.IntegerType()),
    T.StructField("all_threads", T.IntegerType()),
])

MONITOR_LINES = T.StructType([
    T.StructField("build_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REFRESH_MANIFEST = T.StructType([
    T.StructField("build_id", T.LongType()),
    T.StructField("refreshed_at", T.TimestampType()),
    T.StructField("n_files", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

SCHEMAS = {
    "ci_builds": CI_BUILDS,
    "build_files": BUILD_FILES,
    "request_samples": REQUEST_SAMPLES,
    "monitor_lines": MONITOR_LINES,
    "refresh_manifest": REFRESH_MANIFEST,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The five input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
