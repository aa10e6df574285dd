"""Incremental refresh: only changed builds are recomputed, reruns resume."""

import datetime as dt

from pyspark.sql import functions as F

from loadlens.plans import refresh
from tests import builders as B


def _reasons(df):
    return {r["build_id"]: r["reason"] for r in df.collect()}


def test_first_run_then_unchanged(spark, scratch):
    tables = B.fixture_tables(spark, scratch + "/tables")
    store = scratch + "/store"
    first = _reasons(refresh.build_refresh(spark, tables, store))
    assert first == {9: "new", 10: "new"}
    stored = spark.read.parquet(store + "/results/label_summary")
    assert sorted(r[0] for r in stored.select("build_id").distinct().collect()) == [9, 10]
    second = _reasons(refresh.build_refresh(spark, tables, store))
    assert second == {9: "unchanged", 10: "unchanged"}


def test_changed_build_only_is_rewritten(spark, scratch):
    tables = B.fixture_tables(spark, scratch + "/tables")
    store = scratch + "/store"
    refresh.build_refresh(spark, tables, store)
    # The results file of build 9 grows: its listing entry changes.
    files = spark.read.parquet(tables + "/build_files.parquet")
    grown = files.withColumn("size_bytes", F.when(F.col("build_id") == 9, F.col("size_bytes") + 10)
                             .otherwise(F.col("size_bytes")))
    grown.write.mode("overwrite").parquet(scratch + "/files2")
    spark.read.parquet(scratch + "/files2").write.mode("overwrite").parquet(tables + "/build_files.parquet")
    before = {p.name: p.stat().st_mtime for p in
              __import__("pathlib").Path(store, "results", "label_summary").iterdir() if p.is_dir()}
    reasons = _reasons(refresh.build_refresh(spark, tables, store))
    assert reasons == {9: "changed", 10: "unchanged"}
    after = {p.name: p.stat().st_mtime for p in
             __import__("pathlib").Path(store, "results", "label_summary").iterdir() if p.is_dir()}
    assert after["build_id=10"] == before["build_id=10"]


def test_stop_before_manifest_redoes_builds(spark, scratch):
    tables = B.fixture_tables(spark, scratch + "/tables")
    store = scratch + "/store"
    manifest = B.manifest_df(spark, [
        (10, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), 1, 1, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)),
    ])
    manifest.write.mode("overwrite").parquet(tables + "/refresh_manifest.parquet")
    # A run that stopped after writing results but before the manifest left no fingerprints.
    assert _reasons(refresh.build_refresh(spark, tables, store, run_id="a")) == {9: "new", 10: "changed"}
    import shutil
    shutil.rmtree(store + "/refresh_manifest")  # the stop: no fingerprints were recorded
    assert _reasons(refresh.build_refresh(spark, tables, store, run_id="b")) == {9: "new", 10: "changed"}
    assert _reasons(refresh.build_refresh(spark, tables, store, run_id="c")) == {9: "unchanged", 10: "unchanged"}


def test_incremental_equals_full(spark, scratch):
    from loadlens import jobs
    tables = B.fixture_tables(spark, scratch + "/tables")
    store = scratch + "/store"
    refresh.build_refresh(spark, tables, store)
    stored = spark.read.parquet(store + "/results/label_summary")
    full = jobs.label_summary(spark, tables)
    cols = full.columns
    def key(r):
        return repr(tuple(r))

    assert sorted(stored.select(*cols).collect(), key=key) == sorted(full.collect(), key=key)
