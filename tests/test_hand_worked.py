"""Hand-worked results on a two-build job, including the odd cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadlens import jobs
from loadlens.operators import compare as C
from loadlens.operators import samples as S
from loadlens.operators import series as TS
from loadlens.operators import summary as M
from tests import builders as B


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return B.fixture_tables(spark, str(tmp_path_factory.mktemp("tables")))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def utc(h, m):
    return dt.datetime(2024, 1, 2, h, m)


def test_label_summary(spark, tables):
    got = rows(jobs.label_summary(spark, tables).where("build_id = 10"), "label")
    assert got == [
        (10, "/home", 250.0, 250.0, 325.0, 370.0, 397.0, 400, 100, 4, 25.0),
        (10, "/pay?x=1", 900.0, 900.0, 900.0, 900.0, 900.0, 900, 900, 1, 100.0),
        (10, "/search", 550.0, 550.0, 550.0, 550.0, 550.0, 550, 550, 1, 0.0),
    ]


def test_label_summary_compat_has_no_rate_without_success(spark, tables):
    got = dict(rows(jobs.label_summary_compat(spark, tables).where("build_id = 10").select("label", "error_pct"),
                    "label"))
    assert got == {"/home": 25.0, "/pay?x=1": None, "/search": 0.0}


def test_zip_is_used_only_without_plain_rows(spark, tables):
    counts = dict(rows(jobs.valid_samples(spark, tables).groupBy("build_id").count(), "build_id"))
    assert counts == {9: 4, 10: 6}


def test_mean_rounds_half_to_even_from_exact_value(spark):
    rows_ = [(1704153600000 + i, v, "/a", "200", True, "t", None, 1, 1) for i, v in enumerate([100, 100, 100, 101])]
    valid = S.valid_samples(B.samples_df(spark, {1: rows_}))
    assert M.label_summary(valid).first()["mean_ms"] == 100.2
    # 0.25 and 0.35 tenths: exact ties round to even.
    tie = [(1704153600000, v, "/t", "200", True, "t", None, 1, 1) for v in [100, 101, 100, 101]]
    s = M.label_summary(S.valid_samples(B.samples_df(spark, {1: tie}))).first()
    assert s["mean_ms"] == 100.5 and s["median_ms"] == 100.5
    assert s["p75_ms"] == 101.0 and s["p90_ms"] == 101.0


def test_latency_series_is_dense(spark, tables):
    got = rows(jobs.latency_overview(spark, tables).where("build_id = 10"), "bucket")
    assert got == [
        (10, utc(0, 0), 283.3, 200.0),
        (10, utc(0, 10), 300.0, 300.0),
        (10, utc(0, 20), None, None),
        (10, utc(0, 30), 650.0, 650.0),
    ]


def test_error_series_spans_failures_only(spark, tables):
    got = rows(jobs.error_series(spark, tables).where("build_id = 10"), "bucket")
    assert got == [(10, utc(0, 10), 1), (10, utc(0, 20), 0), (10, utc(0, 30), 1)]
    assert jobs.error_series(spark, tables).where("build_id = 9").count() == 0


def test_zone_buckets_follow_local_midnight(spark):
    r = [(1704153600000, 10, "/a", "200", True, "t", None, 1, 1)]  # 2024-01-02 00:00 UTC
    valid = S.valid_samples(B.samples_df(spark, {1: r}))
    got = TS.latency_series(valid, ["build_id"], tz="Asia/Kathmandu").first()
    assert got["bucket"] == dt.datetime(2024, 1, 2, 5, 40)


def test_response_code_shares(spark, tables):
    got = rows(jobs.response_code_shares(spark, tables).where("build_id = 10").drop("build_id"), "response_code")
    assert got == [("200", 4, 66.7), ("500", 1, 16.7), ("Non HTTP response code", 1, 16.7)]
    outcomes = dict(rows(jobs.outcome_counts(spark, tables).where("build_id = 10").drop("build_id"), "success"))
    assert outcomes == {False: 2, True: 4}


def test_mean_verdicts_both_modes(spark, tables):
    diffs = jobs.compare_builds(spark, tables).select("build_id", "label", "mean_ms", "mean_diff")
    got = {r["label"]: (r["mean_ms"], r["mean_diff"]) for r in diffs.collect()}
    assert got == {"/cart": (80.0, None), "/home": (150.0, 100.0), "/pay?x=1": (2000.0, -1100.0),
                   "/search": (500.0, 50.0)}
    pos = {r["label"]: r["mean_diff"] for r in jobs.compare_builds_positional(spark, tables).collect()}
    assert pos == {"/cart": 170.0, "/home": 750.0, "/pay?x=1": -1450.0, "/search": None}
    default = {r["label"]: r["mean_verdict"] for r in jobs.regression_verdicts(spark, tables).collect()}
    compat = {r["label"]: r["mean_verdict"] for r in jobs.regression_verdicts_compat(spark, tables).collect()}
    assert default == {"/cart": "no_data", "/home": "regressed", "/pay?x=1": "improved", "/search": "neutral"}
    assert compat == {"/cart": "neutral", "/home": "regressed", "/pay?x=1": "neutral", "/search": "improved"}


def test_error_rate_verdict_rules(spark):
    df = spark.createDataFrame([(1, "/a", 5.0, 35.0)], "build_id long, label string, error_pct double, d double")
    got = df.select(C.verdict("d", "error_pct", 0).alias("v"), C.verdict_compat("d", "error_pct").alias("c")).first()
    assert (got["v"], got["c"]) == ("regressed", "neutral")


def test_comparison_table_formats_diffs(spark, tables):
    t = {r["label"]: r for r in jobs.comparison_table(spark, tables).collect()}
    assert t["/home"]["mean_delta"] == "+100.0 ms"
    assert t["/pay?x=1"]["mean_delta"] == "-1100.0 ms"
    assert t["/cart"]["mean_delta"] is None
    assert t["/home"]["n_delta"] == "+3"
    assert t["/search"]["error_pct_delta"] == "0.0 %"


def test_latency_trend(spark, tables):
    got = rows(jobs.latency_trend(spark, tables).select("build_id", "position", "mean_of_means",
                                                        "median_of_means"), "build_id")
    assert got == [(9, 1, 682.5, 325.0), (10, 2, pytest.approx(566.6666666), 550.0)]


def test_server_cpu_summary(spark, tables):
    got = rows(jobs.server_cpu_summary(spark, tables).drop("build_id"), "server_name")
    assert got == [("app1", 20.0, 3.0, 1.0, 24.0), ("db1", 50.0, 10.0, 5.0, 65.0)]
    reasons = dict(rows(jobs.monitor_line_rejects(spark, tables).select("line_no", "reason"), "line_no"))
    assert reasons == {1: "marker", 2: "header", 6: "marker"}


def test_release_trend_keeps_builds_with_monitoring(spark, tables):
    got = jobs.split_trend_series(spark, tables).select("build_id").distinct().collect()
    assert [r[0] for r in got] == [10]


def test_descriptor_name_and_parameters(spark, tables):
    names = dict(rows(jobs.build_names(spark, tables), "build_id"))
    assert names == {9: "unknown", 10: "release-2"}
    params = rows(jobs.build_parameters(spark, tables).drop("build_id"), "pos")
    assert params == [(0, "USERS", "50"), (1, "NOTE", None), (2, "WARM", "true")]


def test_descriptors_that_do_not_parse(spark):
    # Made-up descriptors: broken, without parameters, empty name, zero-width space.
    builds = B.builds_df(spark, [
        (1, "j", 1, "jobs/j/builds/1", "<build><displayName>x</build>"),
        (2, "j", 2, "jobs/j/builds/2", "<?xml version='1.1'?><build><actions/><displayName/></build>"),
        (3, "j", 3, "jobs/j/builds/3", "<build><displayName>a​b &amp; c</displayName></build>"),
        (4, "j", 4, "jobs/j/builds/4", None),
    ])
    from loadlens.sources import descriptors as D
    assert dict(rows(D.build_names(builds), "build_id")) == {1: "unknown", 2: "", 3: "a​b & c", 4: "unknown"}
    assert D.build_parameters(builds).count() == 0


def test_discovery_and_ranks(spark, tables):
    d = rows(jobs.build_discovery(spark, tables).select("build_id", "build_number", "zipped"), "build_id")
    assert d == [(9, 9, True), (10, 10, False)]
    r = rows(jobs.rank_builds(spark, tables).select("build_id", "job_name", "build_rank"), "build_id")
    assert r == [(9, "app2", 1), (10, "app2", 0)]
    cur = rows(jobs.rank_builds(spark, tables, current=9).select("build_id", "build_rank"), "build_id")
    assert cur == [(9, 0), (10, 1)]


def test_build_numbers_ignore_digits_in_job_names(spark):
    files = B.files_df(spark, [("jobs/storefront-v2/builds/17/performance-reports/JMeterCSV/jmeter.jtl", 1, 5),
                               ("jobs/app/builds/100/x/jmeter.jtl.zip", 2, 5)])
    from loadlens.operators import builds as BL
    assert dict(rows(BL.build_numbers_from_path(files), "path")) == {
        "jobs/app/builds/100/x/jmeter.jtl.zip": 100,
        "jobs/storefront-v2/builds/17/performance-reports/JMeterCSV/jmeter.jtl": 17}


def test_captions(spark, tables):
    caps = dict(rows(jobs.build_captions(spark, tables), "build_id"))
    assert caps == {9: "vs. unknown", 10: "release-2 (current)"}
    named = spark.createDataFrame([("a​b", 1), ("unknown", 0)], "display_name string, build_rank int")
    from loadlens.functions.scalar import build_caption
    assert [r[0] for r in named.select(build_caption()).collect()] == ["vs. a*b", "CURRENT"]


def test_null_keys_form_no_group(spark):
    r = [
        (1704153600000, 10, None, "200", True, "t", None, 1, 1),
        (1704153600000, 20, "/a", None, None, "t", None, 1, 1),
        (1704153600000, 30, "/a", "200", True, "t", None, 1, 1),
    ]
    valid = S.valid_samples(B.samples_df(spark, {1: r}))
    s = M.label_summary(valid).collect()
    assert [(x["label"], x["n"], x["mean_ms"]) for x in s] == [("/a", 1, 25.0)]
    from loadlens.operators import breakdowns as BD
    assert [tuple(x) for x in BD.response_code_counts(valid).collect()] == [(1, "200", 1)]


def test_filter_by_takes_a_function(spark, tables):
    df = jobs.filter_by(spark, tables, lambda d: d["label"] == F.lit("/home"))
    assert df.count() == 5  # four in build 10, one in build 9


def test_sort_table_puts_nulls_last_both_ways(spark):
    from loadlens.operators.sorting import sort_table
    df = spark.createDataFrame([(1, " b", 2.0), (1, "A", None), (1, "a", 2.0), (1, "c", 1.0)],
                               "build_id long, label string, d double")
    asc = [r["label"] for r in sort_table(df, [("d", True)], ["build_id"]).orderBy("position").collect()]
    desc = [r["label"] for r in sort_table(df, [("d", False)], ["build_id"]).orderBy("position").collect()]
    assert asc == ["c", "a", " b", "A"]
    assert desc == ["a", " b", "c", "A"]
    by_label = [r["label"] for r in sort_table(df, [("label", True)], ["build_id"], tie=None)
                .orderBy("position").collect()]
    assert by_label == ["A", "a", " b", "c"]


def test_cube_gives_the_same_tables(spark, tables):
    from loadlens.operators import cube as CB
    from loadlens.operators.breakdowns import outcome_counts
    valid = S.valid_samples(spark.read.parquet(tables + "/request_samples.parquet"))
    cube = CB.latency_cube(valid)
    def key(r):
        return repr(tuple(r))

    assert sorted(CB.summary_from_cube(cube).collect(), key=key) == sorted(M.label_summary(valid).collect(), key=key)
    assert sorted(CB.outcomes_from_cube(cube).collect(), key=key) == sorted(outcome_counts(valid).collect(), key=key)
    overview = CB.series_from_cube(cube, ["build_id"], {"median_ms": "0.5"}).where("build_id = 10")
    assert rows(overview, "bucket") == [
        (10, utc(0, 0), 283.3, 200.0, None),
        (10, utc(0, 10), 300.0, 300.0, 1),
        (10, utc(0, 20), None, None, 0),
        (10, utc(0, 30), 650.0, 650.0, 1),
    ]


def test_a_build_against_its_copy_has_zero_diffs(spark, scratch):
    # Build 11 is an exact copy of build 10 in the same job; it becomes the current build.
    samples = B.samples_df(spark, {10: B.BUILD_10, 11: B.BUILD_10})
    files = B.files_df(spark, [(f"{B.ROOT}/10/{B.PLAIN}", 10, 5), (f"{B.ROOT}/11/{B.PLAIN}", 11, 5)])
    tables = B.write_tables(spark, scratch + "/t", samples, files)
    diffs = jobs.compare_builds(spark, tables).collect()
    assert {r["build_id"] for r in diffs} == {10}
    assert all(r["mean_diff"] == 0 and r["median_diff"] == 0 and r["n_diff"] == 0 for r in diffs)
    verdicts = jobs.regression_verdicts(spark, tables).collect()
    assert {r["mean_verdict"] for r in verdicts} == {"neutral"}


def test_label_matrix_keeps_case_variants_apart(spark):
    r = [(1704153600000, v, lab, "200", True, "t", None, 1, 1) for v, lab in [(10, "/a"), (30, "/A"), (50, "a.b")]]
    valid = S.valid_samples(B.samples_df(spark, {1: r}))
    wide = TS.label_matrix(TS.latency_series(valid, ["build_id", "label"]), "mean_ms", "_avg")
    assert wide.columns == ["build_id", "bucket", "_A_avg", "_a_avg~2", "a_b_avg"]
    row = wide.first()
    assert (row["_A_avg"], row["_a_avg~2"], row["a_b_avg"]) == (30.0, 10.0, 50.0)
