"""Per-build counts by response code and by outcome, shares and wide views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.scalar import distinct_names, round_ratio_tenth


def category_counts(valid: DataFrame, key: str) -> DataFrame:
    """Rows with a latency per (build, category); a null category forms no group."""
    return (
        valid.where(F.col(key).isNotNull())
        .groupBy("build_id", key)
        .agg(F.count("elapsed_ms").alias("n"))
    )


def response_code_counts(valid: DataFrame) -> DataFrame:
    return category_counts(valid, "response_code")


def outcome_counts(valid: DataFrame) -> DataFrame:
    return category_counts(valid, "success")


def category_shares(counts: DataFrame) -> DataFrame:
    """Each category's share of its build's total, in percent, exactly rounded.

    The window runs over the per-category counts, one row per category.
    """
    total = F.sum("n").over(Window.partitionBy("build_id"))
    return counts.withColumn("share_pct", round_ratio_tenth(F.col("n") * 100, total))


def outcome_counts_wide(counts: DataFrame) -> DataFrame:
    """Passed and failed counts as one row per build; null when absent."""
    return counts.groupBy("build_id").agg(
        F.max(F.when(F.col("success"), F.col("n"))).alias("n_true"),
        F.max(F.when(~F.col("success"), F.col("n"))).alias("n_false"),
    )


def response_code_counts_wide(counts: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Counts by response code as one row per build with a column per code.

    Codes are the distinct codes seen (collected when not given), in text
    order; a build without a code has null there.
    """
    if codes is None:
        codes = sorted(r[0] for r in counts.select("response_code").distinct().collect())
    wide = counts.groupBy("build_id").pivot("response_code", codes).agg(F.first("n"))
    return wide.toDF("build_id", *distinct_names([f"code_{c}" for c in codes]))
