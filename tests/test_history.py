"""Comparisons along a job's builds, and odd times, worked by hand."""

import datetime as dt

from pyspark.sql import functions as F

from loadlens import jobs
from loadlens.functions.scalar import job_name_from_path
from loadlens.operators import history as HI
from loadlens.operators import hosts as H
from loadlens.operators import series as TS
from tests import builders as B

START = 1_704_153_600_000


def _sample(elapsed, label="/a", at=START, ok=True, code="200", message=None):
    return (at, elapsed, label, code, ok, "vu 1", message, 1, 1)


def _tables(spark, folder, samples, **more):
    files = B.files_df(spark, [(f"jobs/app/builds/{n}/{B.PLAIN}", n, 9) for n in samples])
    return B.write_tables(spark, folder, B.samples_df(spark, samples), files, **more)


def test_shift_is_the_greatest_distance_of_shares(spark, scratch):
    values = {1: [10, 20, 30, 40], 2: [10, 10, 50, 50, None], 3: [50, 10] * 3, 4: [7]}
    tables = _tables(spark, scratch, {n: [_sample(v) for v in own] for n, own in values.items()})
    found = {r["build_id"]: r for r in jobs.latency_distribution_shift(spark, tables).collect()}
    own, old = [v for v in values[2] if v], values[1]
    leads = [sum(v <= x for v in old) / 4 - sum(v <= x for v in own) / 4 for x in {*own, *old}]
    assert (found[2]["slower_by"], found[2]["faster_by"]) == (max(leads), -min(leads)) == (0.5, 0.25)
    assert (found[3]["slower_by"], found[3]["faster_by"], found[3]["n"]) == (0.0, 0.0, 6) and set(found) == {2, 3, 4}
    # With the builds the other way round, the two distances change places.
    valid = B.samples_df(spark, {n: [_sample(v) for v in values[n]] for n in (1, 2)})
    ranks = spark.createDataFrame([(1, "app", 0), (2, "app", 1)], "build_id long, job_name string, build_rank int")
    assert HI.distribution_shift(valid, ranks).select("slower_by", "faster_by").first() == (0.25, 0.5)


def test_onset_passes_over_builds_without_the_label(spark, scratch):
    builds = {1: [_sample(100)], 2: [_sample(120)], 3: [_sample(5, "/b")], 4: [_sample(None)], 5: [_sample(900)], 6: [_sample(910), _sample(5, "/b")]}
    found = {r["metric"]: r for r in jobs.regression_onset(spark, _tables(spark, scratch, builds)).collect()}
    assert set(found) == {"mean", "median"}
    for row in found.values():
        assert (row["build_id"], row["last_good_build"], row["first_bad_build"], row["change"]) == (6, 2, 5, 790.0)


def test_each_kind_of_failure_is_new_once(spark, scratch):
    def failed(code, message, label="/a"):
        return _sample(1, label, ok=False, code=code, message=message)

    builds = {
        1: [failed("500", "id 17 of 9"), failed("500", None), _sample(1)],
        2: [failed("500", "id 3 of 12345"), failed("500", "", "/b"), failed("500", "", "/c"), failed(None, "ID 1 of 1\n")],
    }
    found = {(r["build_id"], r["response_code"], r["message_pattern"]): r for r in jobs.new_failure_report(spark, _tables(spark, scratch, builds)).collect()}
    assert {k: (r["is_new"], r["first_build"], r["failures"], r["labels"]) for k, r in found.items()} == {
        (1, "500", "id # of #"): (True, 1, 1, 1), (1, "500", None): (True, 1, 1, 1), (2, "500", "id # of #"): (False, 1, 1, 1),
        (2, "500", ""): (True, 2, 2, 2), (2, None, "ID # of #\n"): (True, 2, 1, 1)}


def test_any_recorded_time_is_judged(spark, scratch):
    end = int(B.T0.timestamp() * 1000)
    times = [end - 5001, end - 5000, end, end + 1, end * 1000, 2**63 - 1, -(2**63)]
    xml = f"<build><a><startTime>1</startTime></a><startTime> {end - 5000} </startTime></build>"
    builds = B.builds_df(spark, [(1, "app", 1, "jobs/app/builds/1", xml), (2, "app", 2, "jobs/app/builds/2", "<build><startTime>soon</startTime>")])
    tables = _tables(spark, scratch, {n: [_sample(1, at=t) for t in times] for n in (1, 2)}, builds=builds)
    found = sorted((r["build_id"], r["epoch_ms"], r["reason"]) for r in jobs.misdated_samples(spark, tables).collect())
    after = [(end + 1, "after_end"), (end * 1000, "after_end"), (2**63 - 1, "after_end")]
    assert found == [(1, -(2**63), "before_start"), (1, end - 5001, "before_start"), *[(1, *a) for a in after], *[(2, *a) for a in after]]


def test_odd_times_do_not_stop_a_series(spark, scratch):
    tables = _tables(spark, scratch, {1: [_sample(1), _sample(2, at=2**62)], 2: [_sample(3), _sample(4, at=START * 1000)]})
    series = jobs.mean_series(spark, tables)
    assert [r["mean_ms"] for r in series.where("build_id = 1").collect()] == [1.0]
    # The gap of build 2 holds nearly three billion buckets; its beginning can be read.
    assert series.where("build_id = 2").limit(30_000).count() == 30_000


def test_long_gaps_are_filled_once(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [(1, first, 5), (1, first + dt.timedelta(minutes=10 * 25_000), 6), (1, None, 7)]
    filled = TS.fill_span(spark.createDataFrame(rows, "build_id long, bucket timestamp_ntz, n long"), ["build_id"], 600)
    assert filled.select(F.count("*"), F.count_distinct("bucket"), F.sum("n")).first() == (25_001, 25_001, 11)


def test_correlation_needs_two_sides_that_vary(spark):
    rows = [("up", k, 1e9 + k / 1000, 100.0 + k) for k in range(9)] + [("down", k, 9.0 - k, 1.0 + k) for k in range(9)]
    rows += [("flat", k, 3.0 + k * 1e-11, 1.0 * k) for k in range(9)] + [("once", 0, 5.0, 1.0)]
    series = spark.createDataFrame([(1, *r) for r in rows], "build_id long, server_name string, bucket long, cpu double, mean_ms double")
    found = {r["server_name"]: (r["buckets"], r["latency_corr"]) for r in H.bottlenecks(series).collect()}
    assert found == {"up": (9, 1.0), "down": (9, -1.0), "flat": (9, None), "once": (1, None)}


def test_jobs_in_folders_stay_apart(spark):
    paths = ["jobs/team/jobs/app/builds/1/x", "/ci/jobs/team/jobs/web/builds/2/x", "jobs/a b/builds/3/x", "builds/4/x"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert [r[0] for r in df.select(job_name_from_path("path")).collect()] == ["team/app", "team/web", "a b", None]
