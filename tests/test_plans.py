"""Physical plans: filters and columns reach the scan, no Python in hot paths."""

import re

import pytest

from loadlens import jobs
from loadlens.operators.samples import duplicate_sample_report
from tests import builders as B


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _no_python(plan):
    return "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_label_summary_plan_is_jvm_only_and_pruned(spark, data_root):
    plan = _plan(jobs.label_summary(spark, f"{data_root}/sf0.001"))
    assert _no_python(plan)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("thread_name" not in s and "failure_message" not in s for s in scans)
    assert "IsNotNull(label)" in plan
    # The samples are never shuffled whole: the per-build choice is broadcast.
    assert "BroadcastHashJoin LeftSemi" in plan


def test_host_parsing_is_jvm_only(spark, data_root):
    assert _no_python(_plan(jobs.server_cpu_summary(spark, f"{data_root}/sf0.001")))


def test_series_plan_has_no_python(spark, data_root):
    assert _no_python(_plan(jobs.latency_overview(spark, f"{data_root}/sf0.001")))


def test_hot_labels_spread_on_the_histogram_shuffle(spark, data_root):
    import re
    plan = _plan(jobs.label_summary(spark, f"{data_root}/sf0.001"))
    keys = [m.group(1) for m in re.finditer(r"hashpartitioning\(([^)]*)\)", plan)]
    # The big shuffle is keyed by latency too, so one label's samples go to many tasks;
    # only the per-latency counts are then gathered per label.
    assert any("elapsed_ms" in k and "label" in k for k in keys)
    assert not any(k.startswith("build_id") and "label" in k and "elapsed_ms" not in k and "success" in k
                   for k in keys)


def test_series_scan_the_samples_once(spark, data_root):
    for df in (jobs.latency_overview(spark, f"{data_root}/sf0.001"),
               jobs.label_error_series(spark, f"{data_root}/sf0.001")):
        plan = _plan(df)
        assert len([line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]) == 1


@pytest.mark.parametrize("report", [jobs.outage_report, jobs.requests_in_flight, jobs.label_median_series, jobs.label_mean_series])
def test_tasks_grow_in_number_with_the_samples(spark, data_root, monkeypatch, report):
    # Few rows a task stand for many samples.
    monkeypatch.setattr("loadlens.operators.joins.ROWS_PER_TASK", 500, raising=False)
    dealt = re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", _plan(report(spark, f"{data_root}/sf0.001")))
    assert dealt and all(int(n) > 8 for n in dealt)


def test_repeated_rows_are_counted_without_moving_their_texts(spark):
    plan = _plan(duplicate_sample_report(B.samples_df(spark, {10: B.BUILD_10})))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("failure_message" in k for k in keys)


def test_nulls_in_different_columns_are_no_repeats(spark):
    one, other = (1, 5, "/a", "x", True, None, "t", 1, 1), (1, 5, "/a", "x", True, "t", None, 1, 1)
    found = duplicate_sample_report(B.samples_df(spark, {10: [one, other, one]})).first()
    assert found["repeated_rows"] == 1
