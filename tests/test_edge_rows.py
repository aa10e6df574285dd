"""Rows and paths at the edges: white space in labels, impossible times, folders with spaces."""

import os

from pyspark.sql import functions as F

from loadlens import config
from loadlens.operators import hosts, sorting
from loadlens.sources import files


def test_impossible_reading_time_is_set_aside(spark):
    rest = ";1" * 12
    lines = spark.createDataFrame([(1, 1, "web;1770000000" + rest), (1, 2, "web;1770000000000000" + rest)], "build_id long, line_no long, line string")
    assert [r["line_no"] for r in hosts.host_readings(lines).collect()] == [1]
    assert [r["reason"] for r in hosts.line_rejects(lines).collect()] == ["malformed"]


def test_sorting_ignores_all_white_space_around_text(spark):
    df = spark.createDataFrame([("\tb",), ("a",), (" c",)], "label string")
    rows = sorting.sort_table(df, [("label", True)]).orderBy("position").collect()
    assert [r["label"] for r in rows] == ["a", "\tb", " c"]


def test_job_folder_with_a_space_keeps_its_samples(spark, scratch):
    for job in ("My Job", "Other+Job"):
        folder = f"{scratch}/jobs/{job}/builds/1"
        os.makedirs(f"{folder}/performance-reports/JMeterCSV")
        header = ",".join(f.name for f in files.RESULTS_CSV)
        with open(f"{folder}/{config.PLAIN_RESULTS}", "w") as out:
            out.write(f"{header}\n1770000000000,12,/a,200,true,vu 1,,1,1\n")
        with open(f"{folder}/monitoring.data", "w") as out:
            out.write("web;1770000000\n")
    listed = files.list_files(spark, scratch)
    assert files.read_results(spark, listed).count() == 2
    assert files.read_monitor_lines(spark, listed).select(F.countDistinct("build_id")).first()[0] == 2


def test_store_of_a_remote_folder_ignores_the_working_folder(spark, monkeypatch):
    here = config.store_root(spark, "hdfs://host/data")
    monkeypatch.chdir("/")
    assert config.store_root(spark, "hdfs://host/data") == here
