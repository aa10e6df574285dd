"""Shared constants and session-level settings.

The defaults are the conventions of the load-test reports: ten minute
buckets, the ``exclude_`` warm-up pattern, the two results file names and the
regression thresholds.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Results files of a build, relative to its folder: plain CSV and its zip.
PLAIN_RESULTS = "performance-reports/JMeterCSV/jmeter.jtl"
ZIPPED_RESULTS = "performance-reports/JMeterCSV/jmeter.jtl.zip"
# Folder of report copies whose results files are never inputs.
REPORT_COPY_MARKER = "Performance_HTML_Report"
# Labels containing this text are warm-up requests, dropped before statistics.
EXCLUDE_PATTERN = "exclude_"
# Monitoring lines containing this text are run markers, not readings.
MARKER_TEXT = "start"
# Width of every latency and error series bucket, in seconds.
BUCKET_SECONDS = 600
# Regression rule: relative change in percent and absolute latency floor in ms.
REGRESSION_PCT = 10
LATENCY_FLOOR_MS = 50
ERROR_FLOOR_PCT = 0
# Error rate above which a label of the current build is flagged.
HIGH_ERROR_THRESHOLD = 10

# Session keys read by the library (all optional).
STORE_DIR_KEY = "loadlens.store.dir"
BROADCAST_ROWS_KEY = "loadlens.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 500_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Stores below it outlive the session, so a later run finds what an earlier
    one wrote.
    The library never invents a machine-local folder: callers running on a
    cluster must configure one.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found and not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    if not found:
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "loadlens needs a shared folder for stores and checkpoints: "
            "set spark.checkpoint.dir (or loadlens.store.dir)"
        )
    return found.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def store_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Folder holding the stores written by the jobs.

    ``loadlens.store.dir`` wins; otherwise a ``loadlens`` folder under the
    checkpoint folder.  With ``tables_dir`` the store is specific to that set
    of input tables, so two inputs never mix their builds.
    """
    root = spark.conf.get(STORE_DIR_KEY, None)
    if not root:
        root = checkpoint_dir(spark) + "/loadlens"
    root = root.rstrip("/")
    if tables_dir is None:
        return root
    # A path with a scheme is complete as it is; only a local one depends on the working folder.
    place = tables_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{root}/tables-{key}"


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count of a derived table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))
