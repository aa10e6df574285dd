"""Join helpers that broadcast a derived side only behind a size check."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import config


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The table is checkpointed to the shared checkpoint folder and counted, so
    its size is measured rather than estimated, it is computed once, and a
    lost executor does not force it to be recomputed.  Without a configured
    checkpoint folder it is cached in memory instead.  Beyond the limit it is
    returned unmarked and the join falls back to a shuffle join, where
    adaptive execution splits skewed keys.
    """
    spark = df.sparkSession
    limit = config.broadcast_row_limit(spark) if max_rows is None else max_rows
    if config.has_checkpoint_dir(spark):
        config.checkpoint_dir(spark)
        # Persisted first, so the checkpoint write does not recompute it.
        df = df.persist()
        stored = df.checkpoint(eager=True)
        df.unpersist()
    else:
        stored = df.cache()
    if stored.count() <= limit:
        return F.broadcast(stored)
    return stored


def rows_of_builds(rows: DataFrame, builds: DataFrame) -> DataFrame:
    """``rows`` of the listed builds (``build_id``).

    The range of their ids is pushed down to the scan, which then skips the
    parts of a table ordered by build that hold none of them.
    """
    low, high = builds.agg(F.min("build_id"), F.max("build_id")).first()
    return rows.where(F.col("build_id").between(low, high)).join(builds, "build_id", "left_semi")


# Rows that one task groups and sorts at a time; they take a few hundred bytes each.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """``rows`` spread over tasks by ``keys``, with a number of tasks that grows with the rows.

    ``count`` is their number, if there is a cheaper way to know it than to count them.

    Spark sizes tasks by compressed bytes, and sorted numbers compress so well that
    a task would get far more rows than it has memory for.
    """
    return rows.repartition((rows.count() if count is None else count) // ROWS_PER_TASK + 1, *keys)


def by_label_number(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``report`` work on samples whose ``label`` is a number, and put the labels back into its rows.

    Numbers take a fraction of the memory and time of long labels when samples
    are grouped and sorted.  Their order is not that of the labels.
    """
    @functools.wraps(report)
    def named(samples: DataFrame, *args, **options) -> DataFrame:
        # Sorted, so a part that has to be computed again gets the same numbers.
        labels = samples.select("label").distinct().sortWithinPartitions("label")
        labels = bounded_broadcast(labels.select("label", F.monotonically_increasing_id().alias("_number")))
        others = [c for c in samples.columns if c != "label"]
        rows = report(samples.join(labels, "label").select(*others, F.col("_number").alias("label")), *args, **options)
        return rows.withColumnRenamed("label", "_number").join(labels, "_number").select(*rows.columns)

    return named
