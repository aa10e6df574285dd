"""Stored samples follow their input: what is parsed, what is kept, what is left after a stop."""

import os

import pytest

from loadlens import jobs
from loadlens.operators.joins import rows_of_builds
from loadlens.plans import sample_store as ST
from tests import builders as B

FILES = [(f"{B.ROOT}/{n}/{B.PLAIN}", n, 100) for n in (9, 10)]


class Reader:
    """Hands out samples and remembers which builds were parsed."""

    def __init__(self, samples):
        self.samples, self.parsed = samples, []

    def __call__(self, changed):
        self.parsed.append(sorted(r[0] for r in changed.collect()))
        return rows_of_builds(self.samples, changed)


def _counts(builds):
    return {r["build_id"]: r["n_samples"] for r in builds.collect()}


def test_only_changed_builds_are_parsed(spark, scratch):
    read = Reader(B.samples_df(spark, {9: B.BUILD_9, 10: B.BUILD_10}))
    first = ST.update_samples(spark, B.files_df(spark, FILES), read, scratch)
    assert _counts(first) == {9: 4, 10: 6} and read.parsed == [[9, 10]]
    again = ST.update_samples(spark, B.files_df(spark, FILES), read, scratch)
    assert sorted(again.collect()) == sorted(first.collect()) and read.parsed == [[9, 10]]

    # Build 9 has grown; its earlier rows stay readable for whoever holds them.
    earlier = ST.stored_samples(spark, scratch)
    read.samples = B.samples_df(spark, {9: B.BUILD_9[:1] * 3, 10: B.BUILD_10[:1]})
    grown = ST.update_samples(spark, B.files_df(spark, [(*FILES[0][:2], 101), FILES[1]]), read, scratch)
    assert _counts(grown) == {9: 3, 10: 6} and read.parsed == [[9, 10], [9]]
    assert earlier.count() == 10 and ST.stored_samples(spark, scratch).count() == 9
    assert [r["path"].rsplit("/", 1)[1] for r in ST.unused_folders(spark, scratch).collect()] == ["build_id=9"]


def test_builds_without_files_or_rows_keep_none(spark, scratch):
    read = Reader(B.samples_df(spark, {9: B.BUILD_9, 10: B.BUILD_10}))
    ST.update_samples(spark, B.files_df(spark, FILES), read, scratch)
    assert _counts(ST.update_samples(spark, B.files_df(spark, FILES[:1]), read, scratch)) == {9: 4}
    assert {r[0] for r in ST.stored_samples(spark, scratch).select("build_id").collect()} == {9} and len(read.parsed) == 1
    read.samples = read.samples.limit(0)
    assert _counts(ST.update_samples(spark, B.files_df(spark, [(*FILES[0][:2], 1)]), read, scratch)) == {9: 0}
    assert ST.stored_samples(spark, scratch).count() == 0
    assert _counts(ST.update_samples(spark, B.files_df(spark, []), read, scratch)) == {}


def test_a_stopped_run_is_done_again(spark, scratch, monkeypatch):
    read = Reader(B.samples_df(spark, {9: B.BUILD_9, 10: B.BUILD_10}))
    write = ST.write_store

    def stop_before_the_last_step(df, path, **options):
        if path.endswith("/runs"):
            raise KeyboardInterrupt
        write(df, path, **options)

    monkeypatch.setattr(ST, "write_store", stop_before_the_last_step)
    with pytest.raises(KeyboardInterrupt):
        ST.update_samples(spark, B.files_df(spark, FILES), read, scratch)
    monkeypatch.undo()
    assert ST.stored_samples(spark, scratch).count() == 0
    assert _counts(ST.update_samples(spark, B.files_df(spark, FILES), read, scratch)) == {9: 4, 10: 6}
    assert read.parsed == [[9, 10]] * 2 and ST.stored_samples(spark, scratch).count() == 10


@pytest.mark.parametrize("root", ["", "/jobs/app/builds"])
def test_results_files_of_unchanged_builds_are_not_opened(spark, scratch, root, monkeypatch):
    for number in (1, 2):
        folder = f"{scratch}/ci/jobs/app/builds/{number}/performance-reports/JMeterCSV"
        os.makedirs(folder)
        with open(folder + "/jmeter.jtl", "w") as out:
            out.write("timeStamp,elapsed,label,responseCode,success,threadName,failureMessage,grpThreads,allThreads\n" + "1704153600000,12,/a,200,true,vu 1,,1,1\n" * number)
    opened, read = [], ST.read_results
    monkeypatch.setattr(ST, "read_results", lambda s, files: opened.append(sorted(r[0] for r in files.select("path").collect())) or read(s, files))
    first = ST.update_from_tree(spark, f"{scratch}/ci{root}", f"{scratch}/store")
    assert sorted(r["n_samples"] for r in first.collect()) == [1, 2]
    with open(folder + "/jmeter.jtl", "a") as out:
        out.write("1704153600000,13,/a,200,true,vu 1,,1,1\n")
    second = ST.update_from_tree(spark, f"{scratch}/ci{root}", f"{scratch}/store")
    assert sorted(r["n_samples"] for r in second.collect()) == [1, 3]
    assert [len(files) for files in opened] == [2, 1] and "builds/2/" in opened[1][0]


def test_stored_samples_equal_a_full_ingest(spark, scratch):
    tables = B.fixture_tables(spark, scratch + "/t")
    ST.incremental_sample_ingest(spark, tables, scratch + "/store")
    stored, full = (sorted(map(repr, df.collect())) for df in (ST.stored_samples(spark, scratch + "/store"), jobs.valid_samples(spark, tables)))
    assert stored == full
