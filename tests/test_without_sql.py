"""Queries without reference SQL, checked by brute force or round trips."""

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from loadlens import jobs
from loadlens.operators import samples as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _by_key(rows, n):
    return {tuple(r[:n]): tuple(r[n:]) for r in rows}


def test_approx_p95_series_rows_and_rank_bounds(spark, folder):
    approx = jobs.approx_latency_p95_series(spark, folder)
    exact_rows = jobs.mean_series(spark, folder).select("build_id", "bucket")
    assert sorted(approx.select("build_id", "bucket").collect()) == sorted(exact_rows.collect())
    valid = S.valid_samples(spark.read.parquet(f"{folder}/request_samples.parquet"))
    from loadlens.operators.series import bucket_column
    values = {(r["build_id"], r["bucket"]): r["v"] for r in valid.where("elapsed_ms IS NOT NULL").groupBy(
        "build_id", bucket_column().alias("bucket")).agg(F.sort_array(F.collect_list("elapsed_ms")).alias("v"))
        .collect()}
    for r in approx.collect():
        vals = values.get((r["build_id"], r["bucket"]))
        if vals is None:
            assert r["p95_ms"] is None
            continue
        k = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["p95_ms"]]
        assert any(abs(rank - 0.95 * k) <= max(1, 0.01 * k) for rank in ranks)


def test_wide_counts_round_trip_to_long(spark, folder):
    long = _by_key(jobs.response_code_counts(spark, folder).collect(), 2)
    wide = jobs.response_code_counts_wide(spark, folder)
    back = {}
    for r in wide.collect():
        for c in wide.columns[1:]:
            if r[c] is not None:
                back[(r["build_id"], c[len("code_"):])] = (r[c],)
    assert back == long
    outcomes = _by_key(jobs.outcome_counts(spark, folder).collect(), 2)
    for r in jobs.outcome_counts_wide(spark, folder).collect():
        assert r["n_true"] == outcomes.get((r["build_id"], True), (None,))[0]
        assert r["n_false"] == outcomes.get((r["build_id"], False), (None,))[0]


def test_cpu_matrix_and_overview_round_trip(spark, folder):
    cpu = {(r["build_id"], r["server_name"]): r["cpu_total"] for r in jobs.server_cpu_summary(spark, folder).collect()}
    wide = jobs.cpu_matrix(spark, folder)
    back = {(r["build_id"], c[len("cpu_"):]): r[c] for r in wide.collect() for c in wide.columns[1:]
            if r[c] is not None}
    assert back == {k: v for k, v in cpu.items() if v is not None}
    trend = {(r["build_id"], r["series"]): r["value"] for r in jobs.split_trend_series(spark, folder).collect()}
    ov = jobs.release_overview(spark, folder)
    for r in ov.collect():
        assert r["mean_of_means"] == trend[(r["build_id"], "mean_of_means")]
        for c in ov.columns[6:]:
            if r[c] is not None:
                assert r[c] == trend[(r["build_id"], c[len("cpu_"):])]


def test_label_matrix_round_trips(spark, folder):
    long = {(r["build_id"], r["bucket"], r["label"]): r["errors"]
            for r in jobs.label_error_series(spark, folder).collect()}
    labels = sorted({k[2] for k in long})
    from loadlens.operators.series import unique_aliases
    alias = dict(zip(unique_aliases(labels, "_err"), labels))
    wide = jobs.label_error_matrix(spark, folder)
    back = {(r["build_id"], r["bucket"], alias[c]): r[c] for r in wide.collect() for c in wide.columns[2:]
            if r[c] is not None}
    assert back == long


def _parse(xml):
    """Straightforward reading of a descriptor, for comparison."""
    if xml is None:
        return "unknown", None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "unknown", None
    name = root.find("displayName")
    params = None
    actions = root.find("actions")
    if actions is not None:
        p = actions.find(".//parameters")
        if p is not None:
            params = [(c.findtext("name"), c.findtext("value") or None) for c in p]
    return ("unknown" if name is None else (name.text or "")), params


def test_descriptors_against_direct_parse(spark, folder):
    builds = spark.read.parquet(f"{folder}/ci_builds.parquet").collect()
    want_names = {b["build_id"]: _parse(b["build_xml"])[0] for b in builds}
    assert {r["build_id"]: r["display_name"] for r in jobs.build_names(spark, folder).collect()} == want_names
    want_params = {}
    for b in builds:
        for pos, (n, v) in enumerate(_parse(b["build_xml"])[1] or []):
            want_params[(b["build_id"], pos)] = (n, v)
    got = {(r["build_id"], r["pos"]): (r["name"], r["value"]) for r in jobs.build_parameters(spark, folder).collect()}
    assert got == want_params
