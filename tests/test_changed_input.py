"""Reruns after builds have gone, first builds, odd raw rows and comparison settings."""

import os
import zipfile

from pyspark.sql import functions as F

from loadlens import config, jobs
from loadlens.functions.scalar import distinct_names
from loadlens.operators import breakdowns
from loadlens.plans import  refresh
from loadlens.sources import files as FS
from tests import builders as B


def _builds(df):
    return sorted(r[0] for r in df.select("build_id").distinct().collect())


def _only_build_10(spark, folder):
    """The hand-worked job after build 9 has been removed from the server."""
    samples = B.samples_df(spark, {10: B.BUILD_10})
    listed = B.files_df(spark, [f for f in B.FIXTURE_FILES if f[1] == 10])
    return B.write_tables(spark, folder, samples, listed, B.lines_df(spark, 10, B.MONITORING_10))


def test_refresh_drops_builds_without_rows(spark, scratch):
    tables, store = B.fixture_tables(spark, scratch + "/t"), scratch + "/store"
    refresh.build_refresh(spark, tables, store, run_id="a")
    assert _builds(refresh.current_results(spark, store, "label_summary")) == [9, 10]
    # Build 9 changes and has no valid row left; build 10 stays as it is.
    listed = [(p, b, s + 1 if b == 9 else s) for p, b, s in B.FIXTURE_FILES]
    B.write_tables(spark, tables, B.samples_df(spark, {10: B.BUILD_10}), B.files_df(spark, listed))
    reasons = {r["build_id"]: r["reason"] for r in refresh.build_refresh(spark, tables, store, run_id="b").collect()}
    assert reasons == {9: "changed", 10: "unchanged"}
    assert _builds(refresh.current_results(spark, store, "label_summary")) == [10]


# Made-up results with a cell that is no number, missing and extra cells, a stray
# quote, a quoted line break and an empty line.
ODD_RESULTS = """timeStamp,elapsed,label,responseCode,success,threadName,failureMessage,grpThreads,allThreads
1704153600000,12,/a,200,true,vu 1,,1,1
1704153600001,fast,/b,200,true,vu 1,,1,1
1704153600002,13,/c,200

1704153600003,14,/d,200,true,vu 1,,1,1,7,8
1704153600004,15,/e "x,200,false,vu 1,plain,1,1
1704153600005,16,"/f ""y"", z",500,false,vu 1,"first
second, ""third"" line",1,1
1704153600006,17,/g,200,true,vu 1,"",1,1
"""


def test_zipped_results_follow_the_rules_of_plain_ones(spark, scratch):
    folder = f"{scratch}/jobs/My Job/builds/1/performance-reports/JMeterCSV"
    os.makedirs(folder)
    with open(folder + "/jmeter.jtl", "w") as out:
        out.write(ODD_RESULTS)
    with zipfile.ZipFile(folder + "/jmeter.jtl.zip", "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("jmeter.jtl", ODD_RESULTS)
    listed = FS.list_files(spark, scratch)
    plain, zipped = (sorted(map(repr, read(spark, listed).drop("source_file").collect()))
                     for read in (FS.read_plain_results, FS.read_zipped_results))
    assert len(plain) == 7 and zipped == plain


def test_a_job_folder_is_a_root_too(spark, scratch):
    folder = f"{scratch}/jobs/app/builds/7"
    os.makedirs(folder)
    with open(folder + "/monitoring.data", "w") as out:
        out.write("web;1770000000\n")
    roots = [scratch, scratch + "/jobs/app", scratch + "/jobs/app/builds/"]
    found = [[tuple(r) for r in FS.list_files(spark, root).select("build_id", "path").collect()] for root in roots]
    assert found[0] and found[0] == found[1] == found[2]


def test_columns_differ_in_more_than_case(spark):
    assert distinct_names(["a", "A", "a~2", "b"]) == ["a", "A~3", "a~2", "b"]
    counts = spark.createDataFrame([(1, "Timeout", 2), (1, "timeout", 3)], "build_id long, response_code string, n long")
    wide = breakdowns.response_code_counts_wide(counts)
    assert wide.select(*[F.col(f"`{c}`") for c in wide.columns]).first()[1:] == (2, 3)


def test_comparison_settings(spark, scratch):
    tables = B.fixture_tables(spark, scratch + "/t")
    assert _builds(jobs.regression_verdicts(spark, tables)) == [9]
    assert _builds(jobs.regression_verdicts(spark, tables, current=9)) == [10]
    strict = {r["label"]: r["mean_verdict"] for r in jobs.regression_verdicts(spark, tables).collect()}
    loose = {r["label"]: r["mean_verdict"] for r in jobs.regression_verdicts(spark, tables, floor_ms=10_000).collect()}
    assert strict["/home"] == "regressed" and loose["/home"] == "neutral"
    flags = jobs.high_error_labels(spark, tables, threshold=100).where("high_error").count()
    assert flags == 0 and config.HIGH_ERROR_THRESHOLD < 100
