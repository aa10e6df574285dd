"""Small input tables built in the tests, in the shape of the real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadlens import config
from loadlens.sources.tables import BUILD_FILES, CI_BUILDS, MONITOR_LINES, REFRESH_MANIFEST, REQUEST_SAMPLES

PLAIN = config.PLAIN_RESULTS
ZIP = config.ZIPPED_RESULTS

# Samples of two builds of one job, worked by hand (build 10 is the newest).
BUILD_10 = [
    (1704153600000, 100, "/home", "200", True, "tg 1-1", None, 1, 1),
    (1704153601000, 9999, "warm_exclude_me", "200", True, "tg 1-1", None, 1, 1),
    (1704153660000, 550, "/search", "200", True, "tg 1-1", None, 1, 1),
    (1704154199999, 200, "/home", "200", True, "tg 1-2", None, 2, 2),
    (1704154200000, 300, "/home", "500", False, "tg 1-1", 'expected "ok", got none', 2, 2),
    (1704155400000, 400, "/home", "200", True, "tg 1-2", None, 2, 2),
    (1704155460000, 900, "/pay?x=1", "Non HTTP response code", False, "tg 1-1", "timeout", 2, 2),
]
BUILD_9 = [
    (1704067200000, 80, "/cart", "200", True, "tg 1-1", None, 1, 1),
    (1704067260000, 150, "/home", "200", True, "tg 1-1", None, 1, 1),
    (1704067320000, 2000, "/pay?x=1", "200", True, "tg 1-1", None, 1, 1),
    (1704067380000, 500, "/search", "200", True, "tg 1-1", None, 1, 1),
]

MONITORING_10 = [
    "start 1704153600",
    "host;time;used;free;buff;cached;recv;send;read;write;la1;user;system;iowait",
    "app1;1704153600;512;256;16;64;10;20;1;2;0.5;10;2;1",
    "app1;1704153660;512;256;16;64;10;20;1;2;0.7;30;4;",
    "db1;1704153600;900;100;16;64;10;20;5;9;1.5;50;10;5",
    "restart1;1704153600;1;1;1;1;1;1;1;1;1;99;1;0",
]

DESCRIPTOR_10 = """<?xml version='1.0' encoding='UTF-8'?>
<build>
  <actions>
    <ci.model.ParametersAction>
      <parameters>
        <ci.model.StringParameterValue><name>USERS</name><value>50</value></ci.model.StringParameterValue>
        <ci.model.StringParameterValue><name>NOTE</name><value/></ci.model.StringParameterValue>
        <ci.model.BooleanParameterValue><name>WARM</name><value>true</value></ci.model.BooleanParameterValue>
      </parameters>
    </ci.model.ParametersAction>
  </actions>
  <displayName>release-2</displayName>
</build>
"""

T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def samples_df(spark: SparkSession, builds: dict[int, list], source: str = PLAIN) -> DataFrame:
    rows = [(b, source, *r) for b, rs in builds.items() for r in rs]
    return spark.createDataFrame(rows, REQUEST_SAMPLES)


def files_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (path, build_id, size_bytes); times are fixed."""
    return spark.createDataFrame([(p, b, s, T0) for p, b, s in rows], BUILD_FILES)


def lines_df(spark: SparkSession, build_id: int, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(build_id, i + 1, ln) for i, ln in enumerate(lines)], MONITOR_LINES)


def builds_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CI_BUILDS)


def manifest_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REFRESH_MANIFEST)


ROOT = "jobs/app2/builds"

FIXTURE_FILES = [
    (f"{ROOT}/10/{PLAIN}", 10, 1000),
    (f"{ROOT}/10/{ZIP}", 10, 300),
    (f"{ROOT}/10/Performance_HTML_Report/jmeter.jtl", 10, 500),
    (f"{ROOT}/10/build.xml", 10, 700),
    (f"{ROOT}/10/monitoring.data", 10, 400),
    (f"{ROOT}/10/parsed_data/aggregate_table.csv", 10, 50),
    (f"{ROOT}/9/{ZIP}", 9, 200),
    (f"{ROOT}/8/{PLAIN}", 8, 0),
]


def write_tables(spark: SparkSession, folder: str, samples: DataFrame, files: DataFrame,
                 lines: DataFrame | None = None, builds: DataFrame | None = None,
                 manifest: DataFrame | None = None) -> str:
    """Write the five input tables under ``folder`` as the jobs expect them."""
    lines = lines if lines is not None else spark.createDataFrame([], MONITOR_LINES)
    builds = builds if builds is not None else spark.createDataFrame([], CI_BUILDS)
    manifest = manifest if manifest is not None else spark.createDataFrame([], REFRESH_MANIFEST)
    for name, df in [("request_samples", samples), ("build_files", files), ("monitor_lines", lines),
                     ("ci_builds", builds), ("refresh_manifest", manifest)]:
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def fixture_tables(spark: SparkSession, folder: str) -> str:
    """The hand-worked two-build job as a folder of tables."""
    samples = samples_df(spark, {10: BUILD_10}).unionByName(samples_df(spark, {9: BUILD_9}, ZIP))
    copies = samples_df(spark, {10: BUILD_10[:2]}, "Performance_HTML_Report/jmeter.jtl")
    zipped_10 = samples_df(spark, {10: BUILD_10}, ZIP)
    builds = builds_df(spark, [
        (10, "app2", 10, f"{ROOT}/10", DESCRIPTOR_10),
        (9, "app2", 9, f"{ROOT}/9", None),
    ])
    return write_tables(spark, folder, samples.unionByName(copies).unionByName(zipped_10),
                        files_df(spark, FIXTURE_FILES), lines_df(spark, 10, MONITORING_10), builds)
