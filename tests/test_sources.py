"""Raw build folders: listing, plain and zipped results, descriptors, monitoring."""

import os
import zipfile

from loadlens import jobs
from loadlens.sources import files as FS
from tests import builders as B

HEADER = "timeStamp,elapsed,label,responseCode,success,threadName,failureMessage,grpThreads,allThreads"


def _csv(rows):
    out = [HEADER]
    for r in rows:
        vals = []
        for v in r:
            if v is None:
                vals.append("")
            elif isinstance(v, bool):
                vals.append("true" if v else "false")
            else:
                s = str(v)
                vals.append('"' + s.replace('"', '""') + '"' if any(c in s for c in ',"\n') else s)
        out.append(",".join(vals))
    return "\n".join(out) + "\n"


def _tree(root):
    """The hand-worked job as real folders: plain results, a zip, copies, sidecars."""
    def put(rel, text=None, data=None):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data if data is not None else text.encode("utf-8"))

    b10 = "jobs/app2/builds/10"
    # Made-up failure text with a quoted comma and a line break.
    rows10 = list(B.BUILD_10) + [(1704155461000, 5, "/multi", "500", False, "tg 1-3", 'line one,\n"two"', 1, 1)]
    put(f"{b10}/performance-reports/JMeterCSV/jmeter.jtl", _csv(rows10))
    put(f"{b10}/Performance_HTML_Report/jmeter.jtl", _csv(B.BUILD_10[:2]))
    put(f"{b10}/build.xml", B.DESCRIPTOR_10)
    put(f"{b10}/monitoring.data", "\n".join(B.MONITORING_10) + "\n")
    import io
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("jmeter.jtl", _csv(B.BUILD_9))
    put("jobs/app2/builds/9/performance-reports/JMeterCSV/jmeter.jtl.zip", data=buf.getvalue())
    put("jobs/app2/builds/8/performance-reports/JMeterCSV/jmeter.jtl", "")
    return rows10


def test_tree_round_trip(spark, scratch):
    root = scratch + "/builds"
    rows10 = _tree(root)
    before = {p: os.path.getmtime(os.path.join(dp, p)) for dp, _, fs in os.walk(root) for p in fs}
    tables = scratch + "/tables"
    FS.load_build_tree(spark, root, tables)
    after = {p: os.path.getmtime(os.path.join(dp, p)) for dp, _, fs in os.walk(root) for p in fs}
    assert before == after  # inputs are left unchanged

    cat = {r["build_number"]: r for r in jobs.build_catalog(spark, tables).collect()}
    assert sorted(cat) == [9, 10]
    assert cat[10]["display_name"] == "release-2" and cat[9]["display_name"] == "unknown"
    assert cat[10]["build_rank"] == 0 and cat[9]["build_rank"] == 1

    s = {(r["build_id"], r["label"]): r for r in jobs.label_summary(spark, tables).collect()}
    by_label = {(cat[10]["build_id"] if b == cat[10]["build_id"] else 9, l): v for (b, l), v in s.items()}
    home10 = by_label[(cat[10]["build_id"], "/home")]
    assert (home10["mean_ms"], home10["p99_ms"], home10["n"], home10["error_pct"]) == (250.0, 397.0, 4, 25.0)
    zipped = [v for (b, l), v in s.items() if b == cat[9]["build_id"]]
    assert sorted(v["label"] for v in zipped) == ["/cart", "/home", "/pay?x=1", "/search"]

    failed = jobs.failed_samples(spark, tables).where("label = '/multi'").collect()
    assert [r["failure_message"] for r in failed] == ['line one,\n"two"']
    cpu = {r["server_name"]: r["cpu_total"] for r in jobs.server_cpu_summary(spark, tables).collect()}
    assert cpu == {"app1": 24.0, "db1": 65.0}
    assert len(rows10) == 8


def test_zipped_equals_plain(spark, scratch):
    root = scratch + "/builds"
    b = "jobs/j/builds/1/performance-reports/JMeterCSV"
    os.makedirs(os.path.join(root, b))
    text = _csv(B.BUILD_10)
    with open(os.path.join(root, b, "jmeter.jtl"), "w") as f:
        f.write(text)
    with zipfile.ZipFile(os.path.join(root, b, "jmeter.jtl.zip"), "w") as z:
        z.writestr("jmeter.jtl", text)
    files = FS.list_files(spark, root)
    plain = FS.read_plain_results(spark, files).drop("source_file")
    zipped = FS.read_zipped_results(spark, files).drop("source_file")
    def key(r):
        return repr(tuple(r))

    assert sorted(plain.collect(), key=key) == sorted(zipped.collect(), key=key)
    assert plain.count() == len(B.BUILD_10)


def test_files_split_unless_fields_span_lines(spark, scratch):
    root = scratch + "/builds"
    rows10 = _tree(root)
    clean = "jobs/app2/builds/11/performance-reports/JMeterCSV/jmeter.jtl"
    os.makedirs(os.path.dirname(os.path.join(root, clean)))
    with open(os.path.join(root, clean), "w") as f:
        f.write(_csv(B.BUILD_9))
    files = FS.list_files(spark, root)
    uris = [r.uri for r in files.where(files.path.endswith("jmeter.jtl")).collect()]
    # Only the file holding a quoted line break is flagged.
    flagged = FS.files_with_line_breaks(spark, uris)
    assert len(flagged) == 1 and "/app2/builds/10/" in next(iter(flagged))
    whole = FS.read_plain_results(spark, files, multiline=True)
    auto = FS.read_plain_results(spark, files)

    def key(r):
        return repr(tuple(r))

    assert sorted(auto.collect(), key=key) == sorted(whole.collect(), key=key)
    assert auto.count() == len(rows10) + len(B.BUILD_9)


def test_large_archives_are_read_in_pieces(spark, scratch):
    root = scratch + "/ci builds"
    _tree(root)
    # Small pieces of one archive: its samples, hard to compress, many times over.
    folder = root + "/jobs/app2/builds/7/performance-reports/JMeterCSV"
    os.makedirs(folder)
    rows = [(1_704_153_600_000 + n, n * 7919 % 10_007, f"/p/{n * 104_729 % 1_000_003}", "200", True, "vu", None, 1, 1) for n in range(30_000)]
    with zipfile.ZipFile(folder + "/jmeter.jtl.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("jmeter.jtl", _csv(rows))
    files = FS.list_files(spark, root)
    whole = FS.read_zipped_results(spark, files)
    assert whole.count() == 30_000 + len(B.BUILD_9)
    for limit in (0, 10_000):
        pieces = FS.read_zipped_results(spark, files, whole_bytes=limit)
        assert pieces.exceptAll(whole).isEmpty() and pieces.count() == whole.count()


def test_opened_archives_do_not_load_the_whole_file(scratch):
    path = scratch + "/a b.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("x", b"0" * 5_000_000)
    import pyarrow as pa

    before = pa.total_allocated_bytes()
    with FS._open_file("file:" + path) as file, zipfile.ZipFile(file) as archive, archive.open("x") as member:
        assert member.read(10) == b"0" * 10 and pa.total_allocated_bytes() - before < 1_000_000
