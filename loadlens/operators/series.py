"""Bucketed time series: latency mean and quantiles, failure counts.

Buckets are left-closed, named by their start and aligned to the epoch (or to
local midnight for a wall-clock series).  A series is dense between the bucket
of its first and of its last sample: empty buckets get a null latency or a
zero failure count.  Gaps are filled between aggregated rows, of which there
is one per bucket, never per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions import quantiles as Q
from loadlens.functions.scalar import bucket_time, distinct_names, local_wall_clock, round_ratio_tenth
from loadlens.operators.joins import by_label_number, dealt


# Empty buckets that are listed at once when a gap is filled.
GAP_BUCKETS = 10_000


def bucket_column(width_s: int = config.BUCKET_SECONDS, tz: str | None = None) -> Column:
    """Bucket start of each sample.

    Without ``tz``: a UTC instant aligned to the epoch.  With ``tz``: a
    zone-less wall-clock time in ``tz``, aligned to local midnight.
    """
    if tz is None:
        return bucket_time("epoch_ms", width_s)
    local = local_wall_clock("epoch_ms", tz)
    secs_of_day = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    return F.timestamp_add("SECOND", -F.pmod(secs_of_day, F.lit(width_s)), local)


def fill_span(rows: DataFrame, keys: list[str], width_s: int) -> DataFrame:
    """``rows`` (one per keys and bucket) plus every empty bucket between them.

    Each row also emits the empty buckets up to the next row of its series
    (found with ``lead`` over the series' buckets in order), with null
    values.  One window over the aggregated rows does it: no join back, and
    no second aggregate that the optimizer could turn into another scan.  A gap
    is first cut into stretches of ``GAP_BUCKETS``, so a time far off, such as one
    recorded in microseconds, never makes one long array.  Rows without a
    bucket, as their time is beyond any timestamp, are left out.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(width_s))
    stretch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(width_s * GAP_BUCKETS))
    rows = rows.where(F.col("bucket").isNotNull())
    w = Window.partitionBy(*keys).orderBy("bucket")
    last = F.coalesce(F.lead("bucket").over(w) - step, F.col("bucket"))
    values = [c for c in rows.columns if c not in (*keys, "bucket")]
    ends = rows.withColumn("_last", last)
    out = ends.withColumn("_from", F.explode(F.sequence("bucket", "_last", stretch)))
    out = out.withColumn("_fill", F.explode(F.sequence("_from", F.least(F.col("_from") + stretch - step, F.col("_last")), step)))
    return out.select(
        *keys, F.col("_fill").alias("bucket"),
        *[F.when(F.col("_fill") == F.col("bucket"), F.col(c)).alias(c) for c in values],
    )


def latency_series(
    valid: DataFrame,
    keys: list[str],
    quantiles: dict[str, str] | None = None,
    rounded: bool = True,
    mean: bool = True,
    width_s: int = config.BUCKET_SECONDS,
    tz: str | None = None,
) -> DataFrame:
    """Latency per bucket for each series named by ``keys``.

    ``mean_ms`` is the mean of non-null latencies (failures included) and each
    entry of ``quantiles`` an exactly interpolated quantile; both are rounded
    to one decimal half to even unless ``rounded`` is false.  Every valid row
    counts for the span, even one without a latency.
    """
    def series(samples: DataFrame) -> DataFrame:
        b = samples.select(*keys, bucket_column(width_s, tz).alias("bucket"), "elapsed_ms")
        if "label" in keys:
            # A label's samples of one bucket are few, and few of them share a latency.
            b = dealt(b, *keys, "bucket")
        hist = b.groupBy(*keys, "bucket", "elapsed_ms").agg(F.count(F.lit(1)).alias("cnt"))
        return latency_series_from_histogram(hist, keys, quantiles, rounded, mean, width_s)

    return by_label_number(series)(valid) if "label" in keys else series(valid)


def latency_series_from_histogram(
    hist: DataFrame,
    keys: list[str],
    quantiles: dict[str, str] | None = None,
    rounded: bool = True,
    mean: bool = True,
    width_s: int = config.BUCKET_SECONDS,
) -> DataFrame:
    """:func:`latency_series` from counts per (keys, bucket, elapsed_ms) in ``cnt``."""
    quantiles = quantiles or {}
    hist = hist.groupBy(*keys, "bucket", "elapsed_ms").agg(F.sum("cnt").alias("cnt"))
    gkeys = [*keys, "bucket"]
    aggs = [
        F.sum(F.when(F.col("elapsed_ms").isNotNull(), F.col("cnt"))).alias("k"),
        F.sum(F.col("elapsed_ms") * F.col("cnt")).alias("total_ms"),
    ]
    if quantiles:
        pos = Q.histogram_positions(hist, gkeys, "elapsed_ms", "cnt")
        for name, q in quantiles.items():
            aggs += Q.quantile_parts(q, "elapsed_ms", name)
    else:
        pos = hist
    stats = pos.groupBy(*gkeys).agg(*aggs)
    cols = []
    if mean:
        cols.append(round_ratio_tenth("total_ms", "k").alias("mean_ms") if rounded
                    else (F.col("total_ms") / F.col("k")).alias("mean_ms"))
    for name, q in quantiles.items():
        cols.append(Q.interpolate_tenth(q, name) if rounded else Q.interpolate(q, name))
    # Every bucket holding a valid row has a stats row, so the span is theirs.
    return fill_span(stats.select(*gkeys, *cols), keys, width_s)


def approx_quantile_series(
    valid: DataFrame, keys: list[str], q: float, name: str, accuracy: int = 10000,
    width_s: int = config.BUCKET_SECONDS,
) -> DataFrame:
    """Approximate quantile per bucket with a bounded-memory sketch, dense span."""
    b = valid.select(*keys, bucket_column(width_s).alias("bucket"), "elapsed_ms")
    stats = b.groupBy(*keys, "bucket").agg(F.percentile_approx("elapsed_ms", q, accuracy).alias(name))
    return fill_span(stats, keys, width_s)


def error_series(valid: DataFrame, keys: list[str], width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Failures per bucket from the first to the last failure, zero-filled.

    Only rows with ``success`` false count; a series without failures has no
    rows.
    """
    return error_series_from_counts(failure_counts(valid, keys, width_s), keys, width_s)


def error_series_from_counts(counts: DataFrame, keys: list[str],
                             width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Dense failure series from failures per (keys, bucket) in ``errors``."""
    counts = counts.where(F.col("errors") > 0).groupBy(*keys, "bucket").agg(F.sum("errors").alias("errors"))
    return fill_span(counts, keys, width_s).select(
        *keys, "bucket", F.coalesce("errors", F.lit(0)).cast("long").alias("errors"))


def failure_counts(valid: DataFrame, keys: list[str], width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Failures per bucket, only buckets holding at least one failure."""
    return (
        valid.where(F.col("success") == F.lit(False))
        .groupBy(*keys, bucket_column(width_s).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def request_series(valid: DataFrame, keys: list[str], width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Requests and failures per bucket from the first to the last request, zero-filled.

    Every valid row is a request, also one without a latency or an outcome.
    """
    counts = valid.groupBy(*keys, bucket_column(width_s).alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("failures"))
    return fill_span(counts, keys, width_s).select(
        *keys, "bucket", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("requests", "failures")])


def unique_aliases(labels: list[str], suffix: str) -> list[str]:
    """Column names for pivoted labels: slug plus suffix, unique ignoring case.

    Spark resolves column names case-insensitively, so labels differing only
    by case, or sharing a slug, get a ``~2``, ``~3`` ... tail.
    """
    slugs = str.maketrans('?/".`', "_____")
    return distinct_names([label.translate(slugs) + suffix for label in labels])


def label_matrix(series: DataFrame, metric: str, suffix: str, labels: list[str] | None = None) -> DataFrame:
    """Wide view of a per-label series: one row per (build, bucket), a column per label.

    The long table stays primary; this pivot is for the charting front end.
    Pivot values are the distinct labels (collected when not given), in code
    point order, so the column set is stable.
    """
    if labels is None:
        labels = sorted(r[0] for r in series.select("label").distinct().collect())
    aliases = unique_aliases(labels, suffix)
    wide = series.groupBy("build_id", "bucket").pivot("label", labels).agg(F.first(metric))
    return wide.toDF("build_id", "bucket", *aliases)
