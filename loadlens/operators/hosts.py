"""Server monitoring: parsing raw lines into readings, CPU summaries and series.

A reading is 14 ``;``-separated fields: server name, epoch seconds, memory
used, free, buffers, cached, network received and sent, disk read and
written, 1-minute load, and CPU user, system and iowait percent.  Lines
containing the run marker ``start`` are dropped first (even a server whose
name holds it), then header, empty and malformed lines are set aside with a
reason.  Parsing is a pure projection with built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.scalar import contains_text, distinct_names

METRIC_FIELDS = [
    "mem_used", "mem_free", "mem_buff", "mem_cached", "net_recv", "net_send",
    "disk_read", "disk_write", "load_1m", "cpu_user", "cpu_system", "cpu_iowait",
]
READING_COLUMNS = ["build_id", "line_no", "server_name", "ts", *METRIC_FIELDS]
N_FIELDS = 14
# Loads or latencies that differ by no more are the same.
SAME = 1e-9


# First and last second of the years 1 to 9999, which a timestamp can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(i + 1))


def classify_lines(lines: DataFrame, marker: str = config.MARKER_TEXT) -> DataFrame:
    """Split each line and give it a kind: reading, marker, empty, header, malformed."""
    f = lines.withColumn("_f", F.split(F.col("line"), ";", -1))
    n = F.size("_f")
    epoch = _field(1).try_cast("decimal(38,6)")
    kind = (
        F.when(contains_text("line", marker), F.lit("marker"))
        .when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .when((n == N_FIELDS) & (_field(0) != "") & F.coalesce(epoch.between(FIRST_SECOND, LAST_SECOND), F.lit(False)), F.lit("reading"))
        .when(_field(1) == "time", F.lit("header"))
        .otherwise(F.lit("malformed"))
    )
    return f.withColumn("kind", kind).withColumn("_epoch", epoch)


def readings_from_classified(classified: DataFrame) -> DataFrame:
    r = classified.where(F.col("kind") == "reading")
    metrics = [_field(i + 2).try_cast("double").alias(name) for i, name in enumerate(METRIC_FIELDS)]
    return r.select(
        "build_id", "line_no", _field(0).alias("server_name"),
        F.timestamp_seconds(F.col("_epoch")).alias("ts"), *metrics,
    )


def host_readings(lines: DataFrame, marker: str = config.MARKER_TEXT) -> DataFrame:
    """Typed host readings, one per reading line (repeated lines included).

    ``ts`` is the epoch seconds field as a UTC timestamp, kept to the
    microsecond; an empty or unparsable metric is null.
    """
    return readings_from_classified(classify_lines(lines, marker))


def line_rejects(lines: DataFrame, marker: str = config.MARKER_TEXT) -> DataFrame:
    """Lines that are not readings, with the reason each was set aside."""
    c = classify_lines(lines, marker)
    return c.where(F.col("kind") != "reading").select(
        "build_id", "line_no", F.col("kind").alias("reason"), "line")


def reject_counts(lines: DataFrame, marker: str = config.MARKER_TEXT) -> DataFrame:
    """Per build: readings with a server name, and rejected non-marker lines."""
    c = classify_lines(lines, marker)
    return c.groupBy("build_id").agg(
        F.count_if((F.col("kind") == "reading") & (_field(0).isNotNull())).alias("readings_n"),
        F.count_if(F.col("kind").isin("empty", "header", "malformed")).alias("rejected_lines"),
    )


def server_cpu_summary(readings: DataFrame, keys: Sequence[str] = ("build_id", "server_name")) -> DataFrame:
    """Mean user, system and iowait CPU per build and server, and their sum.

    ``cpu_total`` adds the three means (iowait + system + user), which differs
    from the mean of per-reading totals when a field is missing.
    """
    agg = readings.groupBy(*keys).agg(
        F.avg("cpu_user").alias("cpu_user"),
        F.avg("cpu_system").alias("cpu_system"),
        F.avg("cpu_iowait").alias("cpu_iowait"),
    )
    return agg.withColumn("cpu_total", F.col("cpu_iowait") + F.col("cpu_system") + F.col("cpu_user"))


def load_and_latency(readings: DataFrame, latency: DataFrame, width_s: int = config.BUCKET_SECONDS) -> DataFrame:
    """Each server's CPU load beside the mean latency of its build, bucket by bucket.

    ``latency`` has ``mean_ms`` per ``build_id`` and ``bucket``.  Only buckets with both values are kept.
    """
    start = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (width_s * 1_000_000)) * width_s)
    load = server_cpu_summary(readings.withColumn("bucket", start), ["build_id", "server_name", "bucket"])
    both = load.select("build_id", "server_name", "bucket", F.col("cpu_total").alias("cpu")).join(latency, ["build_id", "bucket"])
    return both.where("cpu IS NOT NULL AND mean_ms IS NOT NULL").select("build_id", "server_name", "bucket", "cpu", "mean_ms")


def bottlenecks(series: DataFrame) -> DataFrame:
    """How closely each server's load follows latency, from :func:`load_and_latency`.

    ``latency_corr`` is the Pearson correlation over the buckets, null when either
    side is constant to within ``SAME``.  Both sides are centred first, so values
    that hardly differ keep their accuracy.
    """
    server = Window.partitionBy("build_id", "server_name")
    x, y = (F.col(c) - F.avg(c).over(server) for c in ("cpu", "mean_ms"))
    sums = series.select("*", x.alias("x"), y.alias("y")).groupBy("build_id", "server_name").agg(
        F.count("*").alias("buckets"), F.max("cpu").alias("peak_cpu"), F.sum(F.col("x") * F.col("y")).alias("xy"),
        *[F.sum(F.col(c) * F.col(c)).alias(c * 2) for c in "xy"], *[(F.max(c) - F.min(c)).alias(f"{c}_range") for c in ("cpu", "mean_ms")])
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy")))
    varies = (F.col("cpu_range") > SAME) & (F.col("mean_ms_range") > SAME)
    return sums.select("build_id", "server_name", "buckets", "peak_cpu", F.when(varies, F.round(corr, 3) + F.lit(0.0)).alias("latency_corr"))


def server_cpu_series(readings: DataFrame, server: str | None = None) -> DataFrame:
    """Raw CPU readings over time, optionally of one exact server name."""
    r = readings if server is None else readings.where(F.col("server_name") == F.lit(server))
    return r.select("build_id", "line_no", "server_name", "ts", "cpu_user", "cpu_system", "cpu_iowait")


def distinct_servers(readings: DataFrame) -> DataFrame:
    """Servers monitored per build with their first reading time and count."""
    return readings.groupBy("build_id", "server_name").agg(
        F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("readings"))


def cpu_matrix(cpu_summary: DataFrame, servers: list[str] | None = None) -> DataFrame:
    """One row per build with each server's total CPU in its own column.

    Server names are the distinct names (collected when not given), in text
    order; a server absent from a build is null there.
    """
    if servers is None:
        servers = sorted(r[0] for r in cpu_summary.select("server_name").distinct().collect()
                         if r[0] is not None)
    wide = (
        cpu_summary.where(F.col("server_name").isNotNull())
        .groupBy("build_id").pivot("server_name", servers).agg(F.first("cpu_total"))
    )
    return wide.toDF("build_id", *distinct_names([f"cpu_{s}" for s in servers]))


def resource_usage(readings: DataFrame) -> DataFrame:
    """Mean, peak and growth of each server's memory, network, disk and load during a run.

    ``growth_per_hour`` is the slope of the least-squares line through the readings;
    null when all were taken at one time.  Null and non-finite readings do not count,
    and a resource without any other has no row.  Time is counted from the build's first
    reading, as the slope would lose digits to the long time since 1970.
    """
    starts = readings.groupBy("build_id").agg(F.min("ts").alias("start"))
    at = (F.unix_micros("ts") - F.unix_micros("start")) / 3.6e9

    def usage(name: str) -> Column:
        value = F.when(F.abs(name) < float("inf"), F.col(name))
        taken = F.when(value.isNotNull(), at)
        growth = F.when(F.min(taken) == F.max(taken), None).when(F.min(value) == F.max(value), 0.0).otherwise(F.regr_slope(value, at))
        return F.struct(F.lit(name).alias("resource"), F.count(value).alias("readings"), F.avg(value).alias("mean_value"),
                        F.max(value).alias("peak_value"), growth.alias("growth_per_hour"))

    resources = [name for name in METRIC_FIELDS if not name.startswith("cpu_")]
    usages = readings.join(starts, "build_id").groupBy("build_id", "server_name").agg(F.array(*map(usage, resources)).alias("usages"))
    return usages.select("build_id", "server_name", F.inline("usages")).where("readings > 0")
