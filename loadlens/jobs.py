"""Ready-to-run jobs over a folder of load-test tables.

Each function takes a SparkSession and the folder holding the input tables
(``ci_builds``, ``build_files``, ``request_samples``, ``monitor_lines`` and
``refresh_manifest`` as Parquet) and returns a DataFrame.  Jobs that persist
results write below the store folder (see :func:`loadlens.config.store_root`);
the rest are lazy and leave all execution to the caller's action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.scalar import label_slug, round_ratio_tenth
from loadlens.operators import breakdowns as B
from loadlens.operators import builds as BL
from loadlens.operators import compare as C
from loadlens.operators import history as HI
from loadlens.operators import hosts as H
from loadlens.operators import runs as R
from loadlens.operators import samples as S
from loadlens.operators import series as TS
from loadlens.operators import summary as M
from loadlens.operators import trends as TR
from loadlens.sources import descriptors as D
from loadlens.sources.tables import Tables

DEFAULT_LABEL = "/api/v2/catalog/search"
DEFAULT_ZONE = "Asia/Kathmandu"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.valid_samples(_t(spark, tables_dir).request_samples)


def _summary(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    return M.label_summary(_valid(spark, tables_dir), compat)


def _discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.discover_builds(_t(spark, tables_dir).build_files)


def _ranks(spark: SparkSession, tables_dir: str, current: int | None = None) -> DataFrame:
    return BL.rank_builds(_discovered(spark, tables_dir), current)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.host_readings(_t(spark, tables_dir).monitor_lines)


def _cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.server_cpu_summary(_readings(spark, tables_dir))


# ---------------------------------------------------------------- samples


def valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean samples table (not stored): valid rows with ``ts``."""
    return S.ingested_samples(_t(spark, tables_dir).request_samples)


def excluded_samples(spark: SparkSession, tables_dir: str, pattern: str = config.EXCLUDE_PATTERN) -> DataFrame:
    """Per build and label, rows the warm-up pattern removed before statistics."""
    return S.excluded_samples(_t(spark, tables_dir).request_samples, pattern)


def failed_samples(spark: SparkSession, tables_dir: str, success: bool = False) -> DataFrame:
    """All failed requests (or passed ones) of all builds, for error triage."""
    return S.outcome_samples(_t(spark, tables_dir).request_samples, success)


def label_samples(spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """All valid samples of one exact request label across builds."""
    return S.label_samples(_t(spark, tables_dir).request_samples, label)


def filter_by(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    """Valid samples selected by a caller's condition (default: slow requests).

    ``predicate`` is a Column or a function of the table returning one.
    """
    if predicate is None:
        predicate = (lambda df: df["elapsed_ms"] >= 1000)
    return S.filter_by(valid_samples(spark, tables_dir), predicate)


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build, rows set aside as copies: other files and exact repeats."""
    return S.duplicate_sample_report(_t(spark, tables_dir).request_samples)


def misdated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests recorded at a time outside their build's run, as by a load agent with a wrong clock."""
    t = _t(spark, tables_dir)
    return S.misdated_samples(t.request_samples, BL.discover_builds(t.build_files), D.build_starts(t.ci_builds))


# ---------------------------------------------------------------- label statistics


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles, extremes, count and error rate per build and label."""
    return _summary(spark, tables_dir)


def label_summary_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label summary where a label without any success has no error rate."""
    return _summary(spark, tables_dir, compat=True)


def label_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, unrounded latency quantiles 0.5, 0.75, 0.9 and 0.99 per label."""
    return M.label_percentiles(_valid(spark, tables_dir))


def label_percentile_n(spark: SparkSession, tables_dir: str, n=95) -> DataFrame:
    """The n-th latency percentile per build and label, named ``percentile_<n>``."""
    return M.label_percentile_n(_valid(spark, tables_dir), n)


def label_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged requests, successes, failures and error rate per label."""
    return M.label_error_rate(_valid(spark, tables_dir))


def label_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean latency per build and label (per-request bar chart)."""
    return M.label_means(_summary(spark, tables_dir))


def sorted_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label summary in report order (error rate first) with positions."""
    return M.sorted_label_summary(_summary(spark, tables_dir))


def slowest_labels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per build, the ``k`` labels with the highest p99 latency (a top-k report).

    Ranked by p99, then mean, descending, then label; ``request_share_pct``
    is the label's share of the build's judged requests, exactly rounded.
    """
    summary = _summary(spark, tables_dir)
    w = Window.partitionBy("build_id").orderBy(
        F.col("p99_ms").desc_nulls_last(), F.col("mean_ms").desc_nulls_last(), F.col("label"))
    total = F.sum("n").over(Window.partitionBy("build_id"))
    ranked = summary.select(
        "build_id", F.row_number().over(w).cast("int").alias("rank"), "label", "p99_ms", "mean_ms", "n",
        round_ratio_tenth(F.col("n") * 100, total).alias("request_share_pct"))
    return ranked.where(F.col("rank") <= k)


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels per build with first and last time seen."""
    return M.distinct_labels(S.with_time(_valid(spark, tables_dir)))


def approx_label_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 per label with a bounded-memory sketch."""
    return M.approx_label_percentiles(_valid(spark, tables_dir))


def latency_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and error rate at each number of active virtual users."""
    return M.latency_by_load(_valid(spark, tables_dir))


def label_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name slug of each build's labels, flagging slugs shared by labels."""
    labels = _valid(spark, tables_dir).select("build_id", "label").distinct()
    w = Window.partitionBy("build_id", "label_slug")
    return labels.withColumn("label_slug", label_slug("label")).withColumn(
        "clash", F.count(F.lit(1)).over(w) > 1)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discovered build: loaded latencies, server readings and rejected lines."""
    t = _t(spark, tables_dir)
    samples_n = S.valid_samples(t.request_samples).groupBy("build_id").agg(
        F.count("elapsed_ms").alias("samples_n"))
    lines = H.reject_counts(t.monitor_lines)
    return (
        _discovered(spark, tables_dir).select("build_id")
        .join(samples_n, "build_id", "left")
        .join(lines, "build_id", "left")
        .select("build_id", F.coalesce("samples_n", F.lit(0)).alias("samples_n"),
                "readings_n", "rejected_lines")
    )


# ---------------------------------------------------------------- time series


def mean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per build in dense 10-minute buckets."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id"]).select("build_id", "bucket", "mean_ms")


def median_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median latency per build in dense 10-minute buckets."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id"], {"median_ms": "0.5"}, mean=False)


def latency_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median latency per build side by side on one time axis."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id"], {"median_ms": "0.5"})


def latency_p95_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 95th-percentile latency per build and bucket, unrounded."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id"], {"p95_ms": "0.95"},
                             rounded=False, mean=False)


def approx_latency_p95_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 95th-percentile latency per build and bucket (sketch)."""
    return TS.approx_quantile_series(_valid(spark, tables_dir), ["build_id"], 0.95, "p95_ms")


def mean_series_in_zone(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Mean latency per build bucketed on the wall clock of ``tz``."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id"], tz=tz).select(
        "build_id", "bucket", "mean_ms")


def label_p95_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 95th-percentile latency per build, label and bucket, unrounded."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id", "label"], {"p95_ms": "0.95"},
                             rounded=False, mean=False)


def build_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build: first and last sample time, span, requests, failures and rate.

    ``requests_per_minute`` divides the valid requests by the span in
    minutes (at least one second), rounded to one decimal half to even.
    """
    agg = S.with_time(_valid(spark, tables_dir)).groupBy("build_id").agg(
        F.min("ts").alias("first_sample"), F.max("ts").alias("last_sample"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success") == F.lit(False)).alias("failures"),
    )
    span = (F.unix_seconds("last_sample") - F.unix_seconds("first_sample")).alias("span_s")
    return agg.select(
        "build_id", "first_sample", "last_sample", span, "requests", "failures",
        round_ratio_tenth(F.col("requests") * 60, F.greatest(span, F.lit(1))).alias("requests_per_minute"),
    )


def error_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per build and bucket, from the first to the last failure."""
    return TS.error_series(_valid(spark, tables_dir), ["build_id"])


def label_mean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per build, label and bucket over the label's own span."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id", "label"]).select(
        "build_id", "label", "bucket", "mean_ms")


def label_median_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median latency per build, label and bucket over the label's own span."""
    return TS.latency_series(_valid(spark, tables_dir), ["build_id", "label"], {"median_ms": "0.5"},
                             mean=False)


def label_error_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per build, label and bucket, zero-filled over failing spans."""
    return TS.error_series(_valid(spark, tables_dir), ["build_id", "label"])


def label_request_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failures per build, label and bucket over the label's own span."""
    return TS.request_series(_valid(spark, tables_dir), ["build_id", "label"])


def label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label mean, median and failures on one axis, with the label slug."""
    valid = _valid(spark, tables_dir)
    lat = TS.latency_series(valid, ["build_id", "label"], {"median_ms": "0.5"})
    err = TS.error_series(valid, ["build_id", "label"])
    keys = ["build_id", "label", "bucket"]
    return lat.join(err, keys, "full").select(
        "build_id", "label", label_slug("label").alias("label_slug"), "bucket",
        "mean_ms", "median_ms", "errors")


def _labels(valid: DataFrame) -> list[str]:
    """Distinct labels, in code point order: the columns of a label matrix."""
    return sorted(r[0] for r in valid.select("label").distinct().collect())


def label_mean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build and bucket, one mean-latency column per label."""
    valid = _valid(spark, tables_dir)
    series = TS.latency_series(valid, ["build_id", "label"]).select("build_id", "label", "bucket", "mean_ms")
    return TS.label_matrix(series, "mean_ms", "_avg", _labels(valid))


def label_median_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build and bucket, one median-latency column per label."""
    valid = _valid(spark, tables_dir)
    series = TS.latency_series(valid, ["build_id", "label"], {"median_ms": "0.5"}, mean=False)
    return TS.label_matrix(series, "median_ms", "_med", _labels(valid))


def label_error_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build and bucket, one failure-count column per label that ever failed."""
    valid = _valid(spark, tables_dir)
    failing = _labels(valid.where(F.col("success") == F.lit(False)))
    return TS.label_matrix(TS.error_series(valid, ["build_id", "label"]), "errors", "_err", failing)


# ---------------------------------------------------------------- breakdowns


def response_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a latency per build and response code."""
    return B.response_code_counts(_valid(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a latency per build and outcome."""
    return B.outcome_counts(_valid(spark, tables_dir))


def response_code_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response code's share of the build's counted requests."""
    return B.category_shares(B.response_code_counts(_valid(spark, tables_dir)))


def outcome_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of passed and failed requests per build."""
    return B.category_shares(B.outcome_counts(_valid(spark, tables_dir)))


def outcome_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed counts as one row per build."""
    return B.outcome_counts_wide(B.outcome_counts(_valid(spark, tables_dir)))


def response_code_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by response code as one row per build, a column per code."""
    return B.response_code_counts_wide(B.response_code_counts(_valid(spark, tables_dir)))


# ---------------------------------------------------------------- builds


def build_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each build's results file from the folder listing (plain wins over zip)."""
    return _discovered(spark, tables_dir)


def rank_builds(spark: SparkSession, tables_dir: str, current: int | None = None) -> DataFrame:
    """Builds of each job newest first; rank 0 is the current build."""
    return _ranks(spark, tables_dir, current)


def build_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of each build from its descriptor, or ``unknown``."""
    return D.build_names(_t(spark, tables_dir).ci_builds)


def build_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run parameters of each build in document order."""
    return D.build_parameters(_t(spark, tables_dir).ci_builds)


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per discovered build (not stored; see ``plans.ingest``)."""
    t = _t(spark, tables_dir)
    return BL.build_catalog(BL.discover_builds(t.build_files), t.ci_builds, t.build_files)


def build_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption above each build's report section."""
    return BL.build_captions(build_catalog(spark, tables_dir))


def build_numbers_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build number of each results file, read from its path."""
    return BL.build_numbers_from_path(_t(spark, tables_dir).build_files)


def sidecar_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monitoring file and descriptor of each build, and presence."""
    t = _t(spark, tables_dir)
    return BL.sidecar_paths(BL.discover_builds(t.build_files), t.build_files)


def build_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count, total bytes and latest change of each build's inputs."""
    return BL.build_fingerprints(_t(spark, tables_dir).build_files)


def stale_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds whose inputs are new or changed since their last refresh."""
    t = _t(spark, tables_dir)
    return BL.stale_builds(BL.discover_builds(t.build_files), t.build_files, t.refresh_manifest)


# ---------------------------------------------------------------- comparison


def compare_builds(spark: SparkSession, tables_dir: str, current: int | None = None) -> DataFrame:
    """Current build's rounded statistics minus each older build's, by label."""
    return C.compare_builds(_summary(spark, tables_dir), _ranks(spark, tables_dir, current)).drop("job_name")


def compare_builds_positional(spark: SparkSession, tables_dir: str, current: int | None = None) -> DataFrame:
    """Diffs aligned by row position in label order (legacy alignment)."""
    return C.compare_builds_positional(_summary(spark, tables_dir), _ranks(spark, tables_dir, current))


def comparison_table(spark: SparkSession, tables_dir: str, current: int | None = None) -> DataFrame:
    """Older build statistics, each followed by its formatted diff."""
    summary = _summary(spark, tables_dir)
    return C.comparison_table(C.compare_builds(summary, _ranks(spark, tables_dir, current)), summary)


def regression_verdicts(spark: SparkSession, tables_dir: str, current: int | None = None,
                        pct: float = config.REGRESSION_PCT, floor_ms: float = config.LATENCY_FLOOR_MS) -> DataFrame:
    """Verdict of each mean, median and error-rate diff."""
    return C.regression_verdicts(C.compare_builds(_summary(spark, tables_dir), _ranks(spark, tables_dir, current)),
                                 pct, floor_ms)


def regression_verdicts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy colour rule for each diff, kept to compare with older reports."""
    return C.regression_verdicts(
        C.compare_builds(_summary(spark, tables_dir), _ranks(spark, tables_dir)), compat=True)


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels per older build, metric and verdict."""
    return C.verdict_counts(regression_verdicts(spark, tables_dir))


def latency_distribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each label's whole latency distribution moved since the build before."""
    return HI.distribution_shift(_valid(spark, tables_dir), _ranks(spark, tables_dir))


def regression_onset(spark: SparkSession, tables_dir: str, pct: float = config.REGRESSION_PCT,
                     floor_ms: float = config.LATENCY_FLOOR_MS) -> DataFrame:
    """The build in which each regression of a job's current build came in."""
    return HI.regression_onset(_summary(spark, tables_dir), _ranks(spark, tables_dir), pct, floor_ms)


def new_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of failure per build, and whether earlier builds of the job had them."""
    return HI.failure_kinds(_valid(spark, tables_dir), _ranks(spark, tables_dir))


def latency_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a build's mean latency moved: slower requests or another mix of them, by label."""
    return HI.latency_change_parts(_valid(spark, tables_dir), _ranks(spark, tables_dir))


def label_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that came, went or were respelled since the build before."""
    return HI.label_changes(distinct_labels(spark, tables_dir), _ranks(spark, tables_dir))


def settings_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run parameters that changed since the build before."""
    builds = _t(spark, tables_dir).ci_builds
    return HI.setting_changes(D.build_settings(builds), D.readable_builds(builds), _ranks(spark, tables_dir))


def outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which every request of a label failed."""
    return R.outages(_valid(spark, tables_dir))


def latency_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each label's latency changed most during a run, and whether that is more than chance."""
    return R.latency_steps(_valid(spark, tables_dir))


def requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most requests handled at once per build over time, next to the virtual users."""
    return R.requests_in_flight(_valid(spark, tables_dir))


def high_error_labels(spark: SparkSession, tables_dir: str, current: int | None = None,
                      threshold: float = config.HIGH_ERROR_THRESHOLD) -> DataFrame:
    """Labels of each job's current build with an error rate above ``threshold`` percent."""
    return C.high_error_labels(_summary(spark, tables_dir), _ranks(spark, tables_dir, current), threshold)


# ---------------------------------------------------------------- hosts and trends


def host_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed host readings (not stored; see ``plans.ingest``)."""
    return _readings(spark, tables_dir)


def monitor_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring lines that are not readings, with the reason."""
    return H.line_rejects(_t(spark, tables_dir).monitor_lines)


def server_cpu_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CPU per build and server, and their sum."""
    return _cpu(spark, tables_dir)


def server_resource_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, peak and growth of every server's memory, network, disk and load."""
    return H.resource_usage(_readings(spark, tables_dir))


def server_cpu_series(spark: SparkSession, tables_dir: str, server: str | None = None) -> DataFrame:
    """Raw CPU readings of every server over time."""
    return H.server_cpu_series(_readings(spark, tables_dir), server)


def distinct_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers per build with first reading time and reading count."""
    return H.distinct_servers(_readings(spark, tables_dir))


def cpu_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per build, one total-CPU column per server."""
    return H.cpu_matrix(_cpu(spark, tables_dir))


def latency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of label means per build, positioned oldest first."""
    return TR.latency_trend(_summary(spark, tables_dir), _ranks(spark, tables_dir))


def release_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form latency and CPU trend for builds having both."""
    ranks = _ranks(spark, tables_dir)
    return TR.release_trend(
        TR.latency_trend(_summary(spark, tables_dir), ranks), _cpu(spark, tables_dir), ranks,
        build_names(spark, tables_dir))


def release_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide release overview: latency trend and a CPU column per server."""
    return TR.release_overview(release_trend_report(spark, tables_dir))


def split_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release overview split into latency and CPU chart series."""
    return TR.split_trend_series(release_trend_report(spark, tables_dir))
