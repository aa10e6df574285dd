"""Valid request samples: the plain-or-zip choice, exclusions and times.

A build's results may be present twice, once from the plain results file and
once from its zip, plus partial copies kept in report folders.  The rows of a
build come from the plain file when it contributed any row, else from the zip;
other files never count.  Warm-up labels (containing ``exclude_``) and null
labels are then dropped.  Repeated rows are kept: they were recorded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.scalar import contains_text, sample_time
from loadlens.operators.joins import bounded_broadcast

SAMPLE_COLUMNS = [
    "build_id", "ts", "epoch_ms", "elapsed_ms", "label", "response_code", "success",
    "thread_name", "failure_message", "group_threads", "all_threads",
]


def results_choice(samples: DataFrame) -> DataFrame:
    """One row per build (``_build``): the results file its samples come from (``_chosen``)."""
    return (
        samples.where(F.col("source_file").isin(config.PLAIN_RESULTS, config.ZIPPED_RESULTS))
        .groupBy("build_id")
        .agg(F.max((F.col("source_file") == config.PLAIN_RESULTS).cast("int")).alias("_plain"))
        .select(
            F.col("build_id").alias("_build"),
            F.when(F.col("_plain") == 1, F.lit(config.PLAIN_RESULTS))
            .otherwise(F.lit(config.ZIPPED_RESULTS))
            .alias("_chosen"),
        )
    )


def chosen_results(samples: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """Rows of each build's chosen results file, before any exclusion.

    The per-build choice table is broadcast when its measured size allows;
    the join then runs map-side with no shuffle of the samples.
    """
    if choice is None:
        choice = bounded_broadcast(results_choice(samples))
    cond = (F.col("build_id") == F.col("_build")) & (F.col("source_file") == F.col("_chosen"))
    return samples.join(choice, cond, "left_semi")


def valid_label(pattern: str = config.EXCLUDE_PATTERN) -> Column:
    return F.col("label").isNotNull() & ~contains_text("label", pattern)


def valid_samples(samples: DataFrame, pattern: str = config.EXCLUDE_PATTERN) -> DataFrame:
    """Chosen rows with a non-null label free of the exclusion pattern."""
    results = samples.where(F.col("source_file").isin(config.PLAIN_RESULTS, config.ZIPPED_RESULTS))
    return chosen_results(results).where(valid_label(pattern))


def with_time(samples: DataFrame) -> DataFrame:
    """Add ``ts``: request start as a UTC timestamp floored to the second."""
    return samples.withColumn("ts", sample_time("epoch_ms"))


def ingested_samples(samples: DataFrame, pattern: str = config.EXCLUDE_PATTERN) -> DataFrame:
    """The clean samples table: valid rows, all columns, plus ``ts``."""
    return with_time(valid_samples(samples, pattern)).select(*SAMPLE_COLUMNS)


def excluded_samples(samples: DataFrame, pattern: str = config.EXCLUDE_PATTERN) -> DataFrame:
    """Per build and label, rows the exclusion pattern removed (repeats counted)."""
    chosen = chosen_results(samples)
    return (
        chosen.where(contains_text("label", pattern))
        .groupBy("build_id", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def outcome_samples(samples: DataFrame, success: bool = False) -> DataFrame:
    """Valid samples that failed (or passed); a null flag is in neither set."""
    return (
        with_time(valid_samples(samples))
        .where(F.col("success") == F.lit(success))
        .select("build_id", "ts", "epoch_ms", "elapsed_ms", "label", "response_code",
                "thread_name", "failure_message")
    )


def misdated_samples(samples: DataFrame, discovered: DataFrame, starts: DataFrame) -> DataFrame:
    """Valid samples recorded before their build began or after its results file was last written.

    ``starts`` has each build's ``start_time`` in epoch milliseconds, null where it is
    not known; then only the end is tested.  Times are compared as numbers, so
    any recorded time is judged, even one that no timestamp can hold.
    """
    runs = discovered.select("build_id", F.unix_millis("modified_at").alias("end_time")).join(starts, "build_id", "left")
    reason = F.when(F.col("epoch_ms") < F.col("start_time"), "before_start").when(F.col("epoch_ms") > F.col("end_time"), "after_end")
    judged = valid_samples(samples).join(runs, "build_id").withColumn("reason", reason)
    return judged.where("reason IS NOT NULL").select("build_id", "epoch_ms", "label", "thread_name", "reason")


def label_samples(samples: DataFrame, label: str) -> DataFrame:
    """Valid samples of one exact label across builds."""
    return (
        with_time(valid_samples(samples).where(F.col("label") == F.lit(label)))
        .select("build_id", "ts", "elapsed_ms", "response_code", "success")
    )


def filter_by(samples: DataFrame, predicate) -> DataFrame:
    """Keep rows selected by ``predicate``: a Column, or a function of the table."""
    cond = predicate(samples) if callable(predicate) else predicate
    return samples.where(cond)


def archived_samples(samples: DataFrame) -> DataFrame:
    """Chosen rows before exclusion (null labels kept), with ``ts``."""
    return with_time(chosen_results(samples)).select(*SAMPLE_COLUMNS)


def duplicate_sample_report(samples: DataFrame) -> DataFrame:
    """Per build: all rows, rows of the chosen file, the rest, and exact repeats.

    Repeats are counted by grouping on the build and 128 bits of hashes over every
    column, which take far less room than the rows and spread them as well.
    """
    choice = bounded_broadcast(results_choice(samples))
    flagged = samples.join(choice, F.col("build_id") == F.col("_build"), "left").drop("_build").withColumn(
        "_is_chosen", F.coalesce(F.col("source_file") == F.col("_chosen"), F.lit(False))
    )
    totals = flagged.groupBy("build_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("_is_chosen").alias("chosen_rows"),
    )
    # Hashes pass over nulls, so which columns are null is hashed as well.
    row = [*samples.columns, *[F.col(c).isNull() for c in samples.columns]]
    repeats = (
        flagged.where("_is_chosen")
        .groupBy("build_id", F.xxhash64(F.lit(1), *row).alias("_first"), F.xxhash64(F.lit(2), *row).alias("_second"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("build_id")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )
    return (
        totals.join(repeats, "build_id", "left")
        .select(
            "build_id", "total_rows", "chosen_rows",
            (F.col("total_rows") - F.col("chosen_rows")).alias("unused_rows"),
            F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        )
    )
