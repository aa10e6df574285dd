"""Live summaries: any split and order of the input, stops and resumes."""

import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from loadlens import jobs
from loadlens.operators import hosts as H
from loadlens.operators import samples as S
from loadlens.operators import breakdowns as BD
from loadlens.operators import summary as M
from loadlens.operators import series as TS
from loadlens.sources.tables import read_table
from loadlens.streaming import live
from tests import builders as B


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    shuffled = df.withColumn("_r", F.rand(seed)).withColumn("_p", (F.col("_r") * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_r", "_p").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{p}")


def _stage(src, dst, order, start=0):
    """Copy the part files into one flat folder, as new files arriving."""
    import glob
    import os
    import shutil
    os.makedirs(dst, exist_ok=True)
    for i, p in enumerate(order, start=start):
        for j, f in enumerate(sorted(glob.glob(f"{src}/part{p}/*.parquet"))):
            shutil.copy(f, f"{dst}/batch{i:03d}-{j}.parquet")


def _same(a, b):
    def key(r):
        return repr(tuple(r))

    return sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_label_summary_survives_stop_and_resume(spark, data_root, scratch):
    samples = read_table(spark, f"{data_root}/odd", "request_samples")
    _split(samples, scratch + "/parts", 6, seed=3)
    order = list(range(6))
    random.Random(5).shuffle(order)
    src, sink, ckpt = scratch + "/in", scratch + "/state", scratch + "/ckpt"
    _stage(scratch + "/parts", src, order[:3])
    live.live_label_summary_from(spark, src, sink, ckpt, max_files=1).count()
    # Later files arrive after a stop; the run resumes from its checkpoint.
    _stage(scratch + "/parts", src, order[3:], start=3)
    got = live.live_label_summary_from(spark, src, sink, ckpt, max_files=2)
    # A rerun with nothing new changes nothing.
    again = live.live_label_summary_from(spark, src, sink, ckpt, max_files=2)
    want = M.label_summary(S.valid_samples(samples))
    assert _same(got, want)
    assert _same(again, want)


def test_label_counts_are_shuffled_once_for_the_summary(spark, scratch, monkeypatch):
    # Few rows a task stand for many counts.
    monkeypatch.setattr("loadlens.operators.joins.ROWS_PER_TASK", 20)
    # The same latencies come in every file, with and without label, latency and outcome.
    rows = [(at, elapsed, label, "200", ok, "vu 1", None, 1, 1)
            for at in (1, 2) for elapsed in (None, 0, 5, 7) for label in (None, "", "/a", "exclude_a") for ok in (None, True, False)]
    samples = B.samples_df(spark, {1: rows, 2: rows[:9]}).unionAll(B.samples_df(spark, {2: rows, 3: rows}, B.ZIP)).cache()
    for _ in range(3):
        samples.coalesce(1).write.mode("append").parquet(scratch + "/in")
    found = live.live_label_summary_from(spark, scratch + "/in", scratch + "/state", scratch + "/ckpt", max_files=1)
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert len([keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan) if "label" in keys]) == 1
    assert _same(found, M.label_summary(S.valid_samples(spark.read.parquet(scratch + "/in"))))


def test_error_series_and_codes_count_late_rows(spark, data_root, scratch):
    samples = read_table(spark, f"{data_root}/sf0.001", "request_samples")
    _split(samples, scratch + "/parts", 4, seed=11)
    _stage(scratch + "/parts", scratch + "/in", [3, 1, 0, 2])
    errs = live.live_error_series_from(spark, scratch + "/in", scratch + "/e", scratch + "/ec", max_files=1)
    want = TS.failure_counts(S.valid_samples(samples), ["build_id"])
    assert _same(errs, want)
    codes = live.live_response_codes_from(spark, scratch + "/in", scratch + "/c", scratch + "/cc", max_files=1)
    assert _same(codes, BD.response_code_counts(S.valid_samples(samples)))


def test_host_cpu_matches_batch(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/odd", "monitor_lines")
    _split(lines, scratch + "/parts", 3, seed=7)
    _stage(scratch + "/parts", scratch + "/in", [2, 0, 1])
    got = live.live_host_cpu_from(spark, scratch + "/in", scratch + "/s", scratch + "/k", max_files=1)
    want = H.server_cpu_summary(H.host_readings(lines))
    g = {(r[0], r[1]): r[2:] for r in got.collect()}
    w = {(r[0], r[1]): r[2:] for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        for a, b in zip(g[k], w[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_a_table_written_again_counts_once(spark, scratch):
    tables, store = B.fixture_tables(spark, scratch + "/t"), scratch + "/store"

    def counted():
        live_rows, batch_rows = (sorted(map(repr, df.collect())) for df in (live.live_label_summary(spark, tables, store), jobs.label_summary(spark, tables)))
        return live_rows == batch_rows

    assert counted() and counted()
    B.fixture_tables(spark, tables)
    assert counted()
    # More files in the same table are added to the counts.
    B.samples_df(spark, {10: B.BUILD_10}).write.mode("append").parquet(tables + "/request_samples.parquet")
    assert counted()
    assert {p.name for p in Path(store, "live", "label_summary").iterdir()} == {"0", "1", "inputs"}
