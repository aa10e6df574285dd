"""Live summaries over streamed results and monitoring lines.

Each job keeps running counts in a streaming aggregation.  The counts are
fine-grained enough that the batch definition can be applied to them at any
time: for samples, counts per (build, results file, label, latency, outcome),
from which the plain-or-zip choice, exact percentiles and rounding follow.  A
zip row read before its build's plain rows therefore stops counting as soon
as a plain row arrives, and no row is dropped for arriving late.

Every micro-batch writes the keys it updated to ``<sink>/batch=<id>``,
replacing that folder if the batch is replayed after a failure; together with
the checkpoint this makes a restart resume without double counting.  The
current result reads, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import config
from loadlens.operators import hosts as H
from loadlens.operators import samples as S
from loadlens.operators import summary as M
from loadlens.operators.joins import bounded_broadcast, dealt
from loadlens.functions.scalar import bucket_time
from loadlens.sources.tables import MONITOR_LINES, REQUEST_SAMPLES, table_path


def _kind() -> Column:
    return (
        F.when(F.col("source_file") == config.PLAIN_RESULTS, F.lit("plain"))
        .when(F.col("source_file") == config.ZIPPED_RESULTS, F.lit("zip"))
    )


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def run_to_end(counts: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available, then stop (resumable from ``checkpoint``)."""
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()


def current_state(spark: SparkSession, sink: str, keys: list[str], schema=None, gathered_by: int = 0) -> DataFrame:
    """The latest written row of every key of a live job's output.

    ``schema`` (of the running counts) gives an empty state before the first
    batch has been written.  ``gathered_by`` is for a caller that goes on to work
    on groups of the first so many keys, in the order of the next: one shuffle
    and one sort then serve both.
    """
    try:
        df = spark.read.parquet(sink)
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    cols = [c for c in df.columns if c != "batch"]
    if gathered_by:
        # Rows in order compress far better in the shuffle.
        df = dealt(df.sortWithinPartitions(*keys), *keys[:gathered_by])
    latest = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch").alias("_v"))
    return latest.select(*keys, "_v.*")


def _plain_builds(state: DataFrame) -> DataFrame:
    """Builds whose plain results file has any row (``_p``)."""
    return state.where(F.col("kind") == "plain").select("build_id").distinct().withColumn("_p", F.lit(True))


def _chosen(state: DataFrame, plain: DataFrame | None = None) -> DataFrame:
    """Rows of each build's chosen results file (plain if it has any row).

    ``plain`` has the builds with a plain file, if they are known already.
    """
    return (
        state.join(_plain_builds(state) if plain is None else plain, "build_id", "left")
        .where(F.when(F.col("_p"), F.col("kind") == "plain").otherwise(F.col("kind") == "zip"))
        .drop("_p")
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file.

    A file source watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if not _is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return r.option("pathGlobFilter", name).parquet(folder or ".")
    return r.parquet(source)


def stream_samples(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return stream_parquet(spark, source, REQUEST_SAMPLES, max_files)


def stream_lines(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return stream_parquet(spark, source, MONITOR_LINES, max_files)


def _listing(spark: SparkSession, source: str) -> DataFrame:
    """Path, size and time of a table's files; their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source)
    return files.select("path", "length", "modificationTime")


def state_folders(spark: SparkSession, source: str, root: str) -> tuple[str, str]:
    """Folders of a job's running counts and checkpoint for the table ``source``.

    They stay the same while the table only gains files.  Once a file that was
    counted has gone or changed, the table has been written again; its counts
    then start anew in folders of their own, as no row can be taken back.
    """
    listing = _listing(spark, source)
    try:
        known = spark.read.parquet(f"{root}/inputs")
        version = known.agg(F.max("version")).first()[0]
        known = known.where(F.col("version") == version).drop("version")
        if not known.join(listing, listing.columns, "left_anti").isEmpty():
            version, known = version + 1, known.limit(0)
        listing = listing.join(known, listing.columns, "left_anti")
    except AnalysisException:  # the first run
        version = 0
    listing.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/inputs")
    return f"{root}/{version}/state", f"{root}/{version}/checkpoint"


def _paths(spark: SparkSession, tables_dir: str, store: str | None, name: str, table: str = "request_samples") -> tuple[str, str, str]:
    source = table_path(tables_dir, table)
    return source, *state_folders(spark, source, f"{store or config.store_root(spark, tables_dir)}/live/{name}")


def sample_counts(samples: DataFrame) -> DataFrame:
    """Running counts per (build, file, valid label, latency, outcome).

    Rows of other files are ignored; rows with an invalid label collapse into
    one count per build and file, enough to know the file has rows.
    """
    ok = S.valid_label()
    return (
        samples.where(_kind().isNotNull())
        .select(
            "build_id", _kind().alias("kind"),
            F.when(ok, F.col("label")).alias("label"),
            F.when(ok, F.col("elapsed_ms")).alias("elapsed_ms"),
            F.when(ok, F.col("success")).alias("success"),
        )
        .groupBy("build_id", "kind", "label", "elapsed_ms", "success")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def live_label_summary_from(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    counts = sample_counts(stream_samples(spark, source, max_files))
    run_to_end(counts, sink, checkpoint)
    # Counted first, so that a join with few builds does not move the state again.
    plain = bounded_broadcast(_plain_builds(current_state(spark, sink, ["build_id", "kind"], counts.schema)))
    # Quantiles are read off the counts of each label in the order of latency.
    state = current_state(spark, sink, ["build_id", "label", "elapsed_ms", "kind", "success"], counts.schema, gathered_by=2)
    hist = _chosen(state, plain).where(F.col("label").isNotNull())
    return M.label_summary_from_histogram(hist)


def live_label_summary(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Label summary kept current over streamed samples; equals the batch summary."""
    source, sink, ckpt = _paths(spark, tables_dir, store, "label_summary")
    return live_label_summary_from(spark, source, sink, ckpt)


def failure_counts(samples: DataFrame) -> DataFrame:
    """Running failures per (build, file, bucket); other rows only mark the file."""
    failed = S.valid_label() & (F.col("success") == F.lit(False))
    return (
        samples.where(_kind().isNotNull())
        .select("build_id", _kind().alias("kind"), F.when(failed, bucket_time("epoch_ms")).alias("bucket"))
        .groupBy("build_id", "kind", "bucket")
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def live_error_series_from(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    counts = failure_counts(stream_samples(spark, source, max_files))
    run_to_end(counts, sink, checkpoint)
    state = current_state(spark, sink, ["build_id", "kind", "bucket"], counts.schema)
    return _chosen(state).where(F.col("bucket").isNotNull()).select("build_id", "bucket", "errors")


def live_error_series(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Failures per build and 10-minute bucket over streamed samples, late rows counted."""
    source, sink, ckpt = _paths(spark, tables_dir, store, "error_series")
    return live_error_series_from(spark, source, sink, ckpt)


def code_counts(samples: DataFrame) -> DataFrame:
    """Running rows per (build, file, response code of a valid row, has latency)."""
    ok = S.valid_label()
    return (
        samples.where(_kind().isNotNull())
        .select("build_id", _kind().alias("kind"),
                F.when(ok, F.col("response_code")).alias("response_code"),
                F.when(ok, F.col("elapsed_ms").isNotNull()).alias("timed"))
        .groupBy("build_id", "kind", "response_code", "timed")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def live_response_codes_from(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    counts = code_counts(stream_samples(spark, source, max_files))
    run_to_end(counts, sink, checkpoint)
    state = current_state(spark, sink, ["build_id", "kind", "response_code", "timed"], counts.schema)
    return (
        _chosen(state).where(F.col("response_code").isNotNull())
        .groupBy("build_id", "response_code")
        .agg(F.coalesce(F.sum(F.when(F.col("timed"), F.col("cnt"))), F.lit(0)).cast("long").alias("n"))
    )


def live_response_codes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Response-code counts per build over streamed samples."""
    source, sink, ckpt = _paths(spark, tables_dir, store, "response_codes")
    return live_response_codes_from(spark, source, sink, ckpt)


def cpu_sums(lines: DataFrame) -> DataFrame:
    """Running sums and counts of the CPU fields per (build, server)."""
    r = H.host_readings(lines)
    aggs = []
    for c in ("cpu_user", "cpu_system", "cpu_iowait"):
        aggs += [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n")]
    return r.groupBy("build_id", "server_name").agg(*aggs)


def live_host_cpu_from(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    counts = cpu_sums(stream_lines(spark, source, max_files))
    run_to_end(counts, sink, checkpoint)
    state = current_state(spark, sink, ["build_id", "server_name"], counts.schema)
    means = state.select(
        "build_id", "server_name",
        *[(F.col(f"{c}_sum") / F.nullif(F.col(f"{c}_n"), F.lit(0))).alias(c)
          for c in ("cpu_user", "cpu_system", "cpu_iowait")],
    )
    return means.withColumn("cpu_total", F.col("cpu_iowait") + F.col("cpu_system") + F.col("cpu_user"))


def live_host_cpu(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per-server CPU summary of each build over streamed monitoring lines."""
    source, sink, ckpt = _paths(spark, tables_dir, store, "host_cpu", "monitor_lines")
    return live_host_cpu_from(spark, source, sink, ckpt)
