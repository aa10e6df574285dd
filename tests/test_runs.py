"""Outages, latency steps and requests in flight against plain counting, and changes since the build before."""

import math
import random
import re
import statistics

from loadlens import jobs
from loadlens.operators import history as HI
from loadlens.operators import hosts as H
from loadlens.operators import runs as R
from tests import builders as B

START = 1_704_153_600_000
# Times on both sides of several block limits, with ties, and one far off.
TIMES = [START + 600_000 * k + d for k in range(5) for d in (-1, 0, 1, 300_000)] + [START + 10**12]


def _sample(at=START, elapsed=1, label="/a", ok=True, users=1):
    return (at, elapsed, label, "200", ok, "vu 1", None, 1, users)


def _random_builds(seed, rows):
    draw = random.Random(seed)
    return {n: [_sample(draw.choice(TIMES), draw.choice([None, 0, 1, 2, 5, 700_000]), draw.choice(["/a", "/b"]), draw.random() < 0.3, draw.choice([None, 1, 9]))
                for _ in range(rows)] for n in range(1, 13)}


def _groups(builds):
    for n, samples in builds.items():
        for label in ("/a", "/b"):
            yield n, label, [s for s in samples if s[2] == label]


def test_outages_equal_a_walk_through_the_moments(spark):
    builds, want = _random_builds(1, 40), set()
    for n, label, samples in _groups(builds):
        run = []
        for at in [*sorted({s[0] for s in samples}), None]:
            here = [s for s in samples if s[0] == at]
            if at is not None and not any(s[4] for s in here):
                run.append((at, len(here)))
                continue
            if len(run) > 1:
                want.add((n, label, run[0][0], run[-1][0], at, sum(k for _, k in run)))
            run = []
    found = [tuple(r) for r in R.outages(B.samples_df(spark, builds)).collect()]
    assert set(found) == want and len(found) == len(want) > 12


def test_steps_equal_a_comparison_of_all_pairs(spark):
    builds, want = _random_builds(2, 30), {}
    for n, label, samples in _groups(builds):
        values = [(s[0], s[1]) for s in samples if s[1] is not None]

        def weight(t):
            return sum((b > a) - (b < a) for at, a in values if at < t for then, b in values if then >= t)

        best = min((t for t, _ in values), key=lambda t: (-abs(weight(t)), t))
        d, k = weight(best), len(values)
        if d:
            before, after = [v for t, v in values if t < best], [v for t, v in values if t >= best]
            want[n, label] = (best, len(before), len(after), statistics.median(before), statistics.median(after),
                              round(d / len(before) / len(after), 9), round(min(1, 2 * math.exp(-6 * d * d / (k**3 + k**2))), 9))
    found = {(r[0], r[1]): (*r[2:7], round(r[7], 9), round(r[8], 9)) for r in R.latency_steps(B.samples_df(spark, builds)).collect()}
    assert found == want and len(want) > 12


def test_requests_in_flight_equal_a_count_at_every_start(spark):
    builds, want = _random_builds(3, 40), {}
    for n, samples in builds.items():
        timed = [s for s in samples if s[1]]
        for bucket in {s[0] // 600_000 for s in timed}:
            here = [s for s in timed if s[0] // 600_000 == bucket]
            peak, at = min((-sum(s[0] <= t < s[0] + s[1] for s in timed), t) for t in {s[0] for s in here})
            want[n, bucket] = (len(here), -peak, at, max((s[8] for s in here if s[8] is not None), default=None))
    odd = [_sample(2**63 - 1, 5), _sample(START, 2**63 - 1)]
    found = R.requests_in_flight(B.samples_df(spark, builds | {99: odd}))
    rows = {(r["build_id"], r["peak_at_ms"] // 600_000): (r["started"], r["peak_in_flight"], r["peak_at_ms"], r["peak_users"]) for r in found.collect()}
    assert rows.pop((99, START // 600_000)) == (1, 1, START, 1) and rows == want
    assert found.where("unix_millis(bucket) <> peak_at_ms div 600000 * 600000").count() == 0


def test_requests_in_flight_are_sorted_once_and_never_hashed(spark, monkeypatch):
    # Few rows a task stand for many samples; many requests start and end at the same moments.
    monkeypatch.setattr("loadlens.operators.joins.ROWS_PER_TASK", 500)
    samples = [_sample(START + 250 * (k % 400), 250 * (k % 3)) for k in range(1_200)]
    found = R.requests_in_flight(B.samples_df(spark, {1: samples * 2}))
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    # The steps between the shuffle of the samples and the totals of each minute, which hold a task's samples.
    heavy = plan[plan.rindex("Window [sum(change"):plan.rindex("REPARTITION_BY_NUM")]
    assert "HashAggregate" not in heavy and heavy.count("Sort [") == 1
    rows = [(r["started"], r["peak_in_flight"], r["peak_at_ms"] - START) for r in found.collect()]
    timed = [(s[0], s[0] + s[1]) for s in samples * 2 if s[1]]
    peak, at = min((-sum(a <= t < b for a, b in timed), t) for t in {a for a, _ in timed})
    assert rows == [(len(timed), -peak, at - START)]


def _tables(spark, folder, samples, **more):
    files = B.files_df(spark, [(f"jobs/app/builds/{n}/{B.PLAIN}", n, 9) for n in samples])
    return B.write_tables(spark, folder, B.samples_df(spark, samples), files, **more)


def test_parts_add_up_to_the_change_of_the_mean(spark, scratch):
    values = {1: [("/a", 10), ("/a", 20), ("/b", 400)], 2: [("/a", 30), ("/b", 500), ("/b", 300), ("/c", 7)], 3: [("/a", None)], 4: [("/a", 1)]}
    tables = _tables(spark, scratch, {n: [_sample(elapsed=v, label=label) for label, v in own] for n, own in values.items()})
    found = {r["label"]: r for r in jobs.latency_change_breakdown(spark, tables).collect()}
    assert {k: (r["build_id"], r["n"], r["previous_n"]) for k, r in found.items()} == {"/a": (2, 1, 2), "/b": (2, 2, 1), "/c": (2, 1, 0)}
    change = statistics.mean(v for _, v in values[2]) - statistics.mean(v for _, v in values[1])
    assert math.isclose(sum(r["slower_ms"] + r["mix_ms"] for r in found.values()), change)
    assert found["/b"]["slower_ms"] == 0 and found["/c"]["slower_ms"] == 0


def test_respelled_labels_are_paired(spark, scratch):
    old = ["/Cafe\u0301", "/pay now", "/gone", "/same", "/same"]
    new = ["/caf\u00e9", "/PAY\u00a0NOW", "/Pay\u2003Now", "/same", "/new"]
    tables = _tables(spark, scratch, {1: [_sample(label=v) for v in old], 2: [_sample(label=v) for v in new]})
    found = {r["label"]: (r["change"], r["requests"], r["other_spelling"]) for r in jobs.label_change_report(spark, tables).collect()}
    assert found == {
        old[0]: ("removed", 1, new[0]), old[1]: ("removed", 1, new[1]), "/gone": ("removed", 1, None),
        new[0]: ("added", 1, old[0]), new[1]: ("added", 1, old[1]), new[2]: ("added", 1, old[1]), "/new": ("added", 1, None)}


def _descriptor(*settings):
    given = "".join(f"<p><name>{name}</name><value>{value}</value></p>" for name, value in settings)
    return f"<build><actions><parameters>{given}<p><value>unnamed</value></p></parameters></actions></build>"


def test_settings_are_compared_with_the_last_readable_build(spark, scratch):
    xml = {1: _descriptor(("users", 5), ("host", "a"), ("tag", "x"), ("tag", "")), 2: "<build>", 3: None,
           4: _descriptor(("users", 5), ("host", "A"), ("tag", ""), ("tag", "x"), ("new", "")), 5: "<build/>"}
    builds = B.builds_df(spark, [(n, "app", n, f"jobs/app/builds/{n}", text) for n, text in xml.items()])
    found = [tuple(r) for r in jobs.settings_change_report(spark, _tables(spark, scratch, {n: [_sample()] for n in xml}, builds=builds)).collect()]
    assert sorted(found) == [
        (4, 1, "host", "changed", ["a"], ["A"]), (4, 1, "new", "added", None, [None]), (4, 1, "tag", "changed", ["x", None], [None, "x"]),
        (5, 4, "host", "removed", ["A"], None), (5, 4, "new", "removed", [None], None), (5, 4, "tag", "removed", [None, "x"], None),
        (5, 4, "users", "removed", ["5"], None)]


def test_growth_is_the_slope_over_time(spark):
    def line(n, server, second, used, load="1"):
        return (1, n, f"{server};{1_704_153_600 + second};{used};1;1;1;1;1;1;1;{load};1;1;1")

    lines = [line(1, "a", 0, 1e12), line(2, "a", 1800, 1e12 + 10), line(3, "a", 3600, 1e12 + 20), line(4, "a", 7200, "NaN", "Infinity"), line(5, "b", 0, 3), line(6, "b", 0, 5)]
    readings = H.host_readings(spark.createDataFrame(lines, "build_id long, line_no long, line string"))
    found = {(r["server_name"], r["resource"]): r for r in H.resource_usage(readings).collect()}
    used = found["a", "mem_used"]
    assert used["readings"] == 3 and used["peak_value"] == 1e12 + 20 and math.isclose(used["growth_per_hour"], 20)
    assert found["a", "load_1m"]["readings"] == 3 and found["a", "mem_free"]["growth_per_hour"] == 0
    assert (found["b", "mem_used"]["mean_value"], found["b", "mem_used"]["growth_per_hour"]) == (4, None) and len(found) == 18


def test_latency_steps_count_samples_by_number_of_label(spark):
    """Labels are long, so only their numbers are shuffled with the samples."""
    builds = {1: [(k * 1000, 100 if k < 20 else 900, "/a", "200", True, "t", None, 1, 1) for k in range(40)]}
    plan = R.latency_steps(B.samples_df(spark, builds))._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line and "elapsed_ms" in line]
    assert groups and all(re.search(r"label#\d+L", line) for line in groups)
