"""Laws that hold on any input, checked on the real tables and random samples."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadlens import jobs
from loadlens.operators import samples as S
from loadlens.operators import series as TS
from loadlens.operators import summary as M
from tests import builders as B


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_are_ordered(spark, folder):
    bad = jobs.label_percentiles(spark, folder).join(
        jobs.label_summary(spark, folder).select("build_id", "label", "max_ms", "min_ms"), ["build_id", "label"]).where(
        (F.col("p50_ms") > F.col("p75_ms")) | (F.col("p75_ms") > F.col("p90_ms"))
        | (F.col("p90_ms") > F.col("p99_ms")) | (F.col("p99_ms") > F.col("max_ms"))
        | (F.col("p50_ms") < F.col("min_ms")))
    assert bad.count() == 0


def test_bucket_errors_add_up_to_failures(spark, folder):
    per_label = jobs.label_error_series(spark, folder).groupBy("build_id", "label").agg(F.sum("errors").alias("e"))
    rates = jobs.label_error_rate(spark, folder).where("failures > 0").select("build_id", "label", "failures")
    assert per_label.join(rates, ["build_id", "label"], "full").where("e IS NULL OR failures IS NULL OR e <> failures"
                                                                      ).count() == 0
    total = jobs.error_series(spark, folder).agg(F.sum("errors")).first()[0] or 0
    assert total == jobs.failed_samples(spark, folder).count()


def test_verdict_counts_cover_every_label(spark, folder):
    counts = jobs.verdict_counts(spark, folder).groupBy("build_id", "metric").agg(F.sum("labels").alias("l"))
    per_build = jobs.compare_builds(spark, folder).groupBy("build_id").count()
    assert counts.join(per_build, "build_id").where("l <> count").count() == 0


def test_shares_add_up_to_about_100(spark, folder):
    sums = jobs.outcome_shares(spark, folder).groupBy("build_id").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 0.2 for r in sums)


def test_approx_percentiles_are_within_rank_bounds(spark, folder):
    valid = S.valid_samples(spark.read.parquet(f"{folder}/request_samples.parquet"))
    approx = jobs.approx_label_percentiles(spark, folder).collect()
    sorted_vals = {}
    for r in valid.where("elapsed_ms IS NOT NULL").groupBy("build_id", "label").agg(
            F.sort_array(F.collect_list("elapsed_ms")).alias("v")).collect():
        sorted_vals[(r["build_id"], r["label"])] = r["v"]
    for r in approx:
        vals = sorted_vals[(r["build_id"], r["label"])]
        k = len(vals)
        for q, got in [(0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            slack = max(1, 0.01 * k)
            assert any(abs(rank - q * k) <= slack for rank in ranks), (r, q)


def _exact(values, q):
    v = sorted(values)
    pos = Fraction(q) * (len(v) - 1)
    i = pos.numerator // pos.denominator
    f = pos - i
    hi = v[i + 1] if i + 1 < len(v) else v[i]
    return v[i] + f * (hi - v[i])


def _half_even(x: Fraction) -> float:
    return float(round(x * 10)) / 10


def test_exact_quantiles_against_brute_force(spark):
    rng = random.Random(7)
    data = {}
    rows = []
    for g in range(12):
        n = rng.choice([1, 2, 3, 7, 50, 333])
        vals = [rng.choice([rng.randint(0, 30), rng.randint(0, 5000)]) for _ in range(n)]
        data[f"/l{g}"] = vals
        rows += [(1704153600000 + i, v, f"/l{g}", "200", True, "t", None, 1, 1) for i, v in enumerate(vals)]
    valid = S.valid_samples(B.samples_df(spark, {1: rows}))
    got = {r["label"]: r for r in M.label_summary(valid).collect()}
    exact = {r["label"]: r for r in M.label_percentiles(valid).collect()}
    for label, vals in data.items():
        for col, q in [("median_ms", "0.5"), ("p75_ms", "0.75"), ("p90_ms", "0.9"), ("p99_ms", "0.99")]:
            assert got[label][col] == _half_even(_exact(vals, q)), (label, col)
        assert exact[label]["p99_ms"] == pytest.approx(float(_exact(vals, "0.99")), abs=1e-9)
        assert got[label]["mean_ms"] == _half_even(Fraction(sum(vals), len(vals)))


def test_results_ignore_partitioning(spark, folder):
    samples = spark.read.parquet(f"{folder}/request_samples.parquet")
    a = M.label_summary(S.valid_samples(samples)).collect()
    b = M.label_summary(S.valid_samples(samples.repartition(13, "epoch_ms"))).collect()
    def key(r):
        return (r["build_id"], r["label"])

    assert sorted(a, key=key) == sorted(b, key=key)


def test_series_span_first_to_last(spark, folder):
    s = jobs.mean_series(spark, folder).groupBy("build_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    bad = s.where(F.col("n") != (F.unix_seconds("hi") - F.unix_seconds("lo")) / 600 + 1)
    assert bad.count() == 0
