"""Readers for raw CI build folders.

A builds root holds ``jobs/<job>/builds/<n>/`` folders with the results file
``performance-reports/JMeterCSV/jmeter.jtl`` (or its ``.zip``), an optional
``monitoring.data`` and an optional ``build.xml``.  These readers turn such a
tree into the tables the jobs read (``build_files``, ``request_samples``,
``monitor_lines`` and ``ci_builds``); :func:`load_build_tree` writes all four
as Parquet.  Inputs are only read.

* The listing uses the ``binaryFile`` source with content pruned, so only
  paths, sizes and times are read.
* Plain results are read by Spark's CSV reader with a fixed schema applied by
  position (the header line is skipped, never used for names or types);
  files without quoted line breaks are read in splits.
* Zipped results are opened on the executors by ``mapInArrow``, which
  streams the records of each archive member to the same CSV rules.
* Descriptors and monitoring files are small and read whole per file.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
import zipfile
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens import config
from loadlens.functions.scalar import build_number_from_path, contains_text, job_name_from_path
from loadlens.sources.tables import REFRESH_MANIFEST, REQUEST_SAMPLES

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest zipped results file that one task holds in memory.
WHOLE_ARCHIVE_BYTES = 256_000_000

# Columns of a results file, by position.
RESULTS_CSV = T.StructType([f for f in REQUEST_SAMPLES.fields if f.name not in ("build_id", "source_file")])


def _relative(path_col, root: str):
    """Path below ``root``, whatever URI scheme prefix the listing adds.

    A root that is one job's folder, or its ``builds`` folder, keeps the job in
    the path, so a build has the same id from either root.
    """
    root = root.rstrip("/")
    root = re.sub(r"(?:/jobs/[^/]+)+(?:/builds)?$", "", root)
    tail = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    # ``hdfs:///data`` names the default host, which the listing spells out.
    tail = tail[2:] if tail.startswith("///") else tail
    return F.regexp_replace(path_col, "^.*?" + _regex_escape(tail) + "/", "")


def _file_uri():
    """Path of the file that a row was read from, spelled as in the listing.

    The reader encodes spaces and other characters of a path; the listing does not.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def build_dir(path_col) -> F.Column:
    """``jobs/<job>/builds/<n>`` part of a relative path (empty when absent)."""
    return F.regexp_extract(path_col, r"^(.*?(?:^|/)builds/[0-9]+)(?:/|$)", 1)


def build_key(dir_col) -> F.Column:
    """Stable build id of a build folder."""
    return F.abs(F.xxhash64(dir_col))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` with size and time; paths relative to ``root``.

    Only file metadata is read: the content column is pruned.
    """
    raw = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    rel = _relative(F.col("path"), root)
    bdir = build_dir(rel)
    return raw.select(
        rel.alias("path"),
        F.when(bdir != "", build_key(bdir)).alias("build_id"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("path").alias("uri"),
    ).where(F.col("build_id").isNotNull())


def _csv_reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.schema(RESULTS_CSV)
        .option("header", "true").option("escape", '"').option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
    )


def files_with_line_breaks(spark: SparkSession, uris: list[str]) -> set[str]:
    """Files holding a quoted field that spans lines.

    With quotes doubled inside fields, every line of a record has an even
    number of quote characters unless a quoted field crosses a line break, so
    an odd count marks such a file.  The check reads the files as text, in
    splits, across the cluster.
    """
    if not uris:
        return set()
    text = spark.read.text(uris)
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    # Most lines hold no quote, which is told much faster than their number.
    odd = text.where(F.contains("value", F.lit('"')) & (F.pmod(quotes, F.lit(2)) == 1)).select(_file_uri().alias("uri")).distinct()
    return {r.uri for r in odd.collect()}


def read_plain_results(spark: SparkSession, files: DataFrame, multiline: bool | None = None) -> DataFrame:
    """Rows of every non-empty plain results file in ``files`` (a listing).

    ``multiline`` True reads each file whole, so quoted line breaks stay
    inside their field (one task per file); False lets Spark split files.
    The default decides per file by its content: only files in which
    :func:`files_with_line_breaks` finds a quoted line break are read whole.
    """
    plain = files.where(F.col("path").endswith("/" + config.PLAIN_RESULTS) & (F.col("size_bytes") > 0))
    listed = [r.uri for r in plain.select("uri").collect()]
    if not listed:
        return spark.createDataFrame([], REQUEST_SAMPLES)
    if multiline is None:
        spanning = files_with_line_breaks(spark, listed)
        whole, split = [u for u in listed if u in spanning], [u for u in listed if u not in spanning]
    else:
        whole, split = (listed, []) if multiline else ([], listed)
    parts = [_csv_reader(spark, True).csv(whole)] if whole else []
    parts += [_csv_reader(spark, False).csv(split)] if split else []
    parts = [p.withColumn("uri", _file_uri()) for p in parts]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _attach(rows, plain)


def _attach(rows: DataFrame, files: DataFrame) -> DataFrame:
    meta = files.select(
        "uri", "build_id",
        F.regexp_replace("path", r"^.*?(?:^|/)builds/[0-9]+/", "").alias("source_file"))
    return rows.join(meta, "uri").select(*[f.name for f in REQUEST_SAMPLES.fields])


# A line that ends inside a quoted field: whole fields first, then an open quote.
_OPEN_FIELD = re.compile(r'(?:(?:"[^"]*(?:""[^"]*)*"(?!")[^,]*|[^",][^,]*|),)*"[^"]*(?:""[^"]*)*\Z')


def _records(lines):
    """Records of a CSV text: its lines, joined where a quoted field spans several."""
    open_lines = []
    for line in lines:
        open_lines.append(line)
        if len(open_lines) > 1 and '"' not in line:
            continue
        record = "".join(open_lines)
        if '"' in line and _OPEN_FIELD.match(record.rstrip("\r\n")):
            continue
        open_lines = []
        if record.strip():
            yield record.rstrip("\r\n")
    if open_lines:
        yield "".join(open_lines).rstrip("\r\n")


def _open_file(uri: str):
    """A file of the listing, opened for reading piece by piece."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + uri[len("file:"):].lstrip("/"))
    # Hadoop's connector for S3 has a scheme name of its own.
    system, path = fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
    return system.open_input_file(path)


def _zip_batches(batches):
    """Arrow batches of the records of each zipped results file, header lines left out.

    Archive members are streamed line by line, so memory beyond the archive
    itself stays bounded.  Archives that come without their content are read
    piece by piece from their file.
    """
    import pyarrow as pa

    def batch_of(uri, records):
        return pa.RecordBatch.from_pydict({"uri": pa.array([uri] * len(records), pa.string()),
                                           "record": pa.array(records, pa.string())})

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content") if "content" in batch.schema.names else None
        for i, uri in enumerate(paths):
            with _open_file(uri) if contents is None else pa.BufferReader(contents[i].as_buffer()) as file, zipfile.ZipFile(file) as archive:
                for member in archive.infolist():
                    if member.is_dir():
                        continue
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
                        records = itertools.islice(_records(text), 1, None)
                        while part := list(itertools.islice(records, 20_000)):
                            yield batch_of(uri, part)


def read_zipped_results(spark: SparkSession, files: DataFrame, whole_bytes: int = WHOLE_ARCHIVE_BYTES) -> DataFrame:
    """Rows of every non-empty zipped results file, unzipped on the executors.

    Archives of at most ``whole_bytes`` are read whole by Spark, from any file
    system that it knows.  Larger ones, of any size, are read piece by piece
    through Arrow, which knows local files, HDFS, S3 and Google Cloud Storage.

    Records are parsed by the same rules as plain files: a cell that does not
    fit its column is null, missing cells are null and extra ones are ignored.
    """
    zipped = files.where(F.col("path").endswith("/" + config.ZIPPED_RESULTS) & (F.col("size_bytes") > 0))
    sizes = {r.uri: r.size_bytes for r in zipped.select("uri", "size_bytes").collect()}
    if not sizes:
        return spark.createDataFrame([], REQUEST_SAMPLES)
    small, large = [u for u, size in sizes.items() if size <= whole_bytes], [u for u, size in sizes.items() if size > whole_bytes]
    parts = [spark.read.format("binaryFile").load(small).select("path", "content")] if small else []
    # One task for each large archive.
    parts += [spark.createDataFrame([(u,) for u in large], "path string").repartition(len(large))] if large else []
    parts = [part.mapInArrow(_zip_batches, "uri string, record string") for part in parts]
    records = parts[0].union(parts[1]) if len(parts) > 1 else parts[0]
    parsed = F.from_csv("record", RESULTS_CSV.simpleString()[len("struct<"):-1].replace(":", " "),
                        {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"})
    return _attach(records.select("uri", parsed.alias("row")).select("uri", "row.*"), zipped)


def read_results(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Rows of all plain and zipped results files, tagged with build and file.

    Both files of a build are read; the plain-or-zip choice is made later by
    :func:`loadlens.operators.samples.valid_samples`, as for the tables.
    """
    files = files.where(~contains_text("path", config.REPORT_COPY_MARKER)).cache()
    return read_plain_results(spark, files).unionByName(read_zipped_results(spark, files))


def read_monitor_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Lines of every non-empty ``monitoring.data``, numbered from 1 per file."""
    mon = files.where(F.col("path").endswith("/monitoring.data") & (F.col("size_bytes") > 0))
    uris = [r.uri for r in mon.select("uri").collect()]
    if not uris:
        return spark.createDataFrame([], "build_id bigint, line_no bigint, line string")
    text = spark.read.text(uris, wholetext=True).withColumn("uri", _file_uri())
    body = F.regexp_replace("value", r"\r?\n$", "")
    lines = text.select("uri", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return lines.join(mon.select("uri", "build_id"), "uri").select(
        "build_id", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_builds(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One ``ci_builds`` row per build folder, with its raw descriptor text."""
    rel_dirs = files.select("build_id", build_dir(F.col("path")).alias("build_dir")).distinct()
    xml = files.where(F.col("path").endswith("/build.xml") & (F.col("path") == F.concat(
        build_dir(F.col("path")), F.lit("/build.xml"))))
    uris = [r.uri for r in xml.select("uri").collect()]
    if uris:
        text = spark.read.text(uris, wholetext=True).select(
            _file_uri().alias("uri"), F.col("value").alias("build_xml"))
        xml = xml.join(text, "uri").select("build_id", "build_xml")
    else:
        xml = spark.createDataFrame([], "build_id bigint, build_xml string")
    return rel_dirs.join(xml, "build_id", "left").select(
        "build_id", job_name_from_path(F.concat("build_dir", F.lit("/"))).alias("job_name"),
        build_number_from_path("build_dir").alias("build_number"), "build_dir", "build_xml")


def load_build_tree(spark: SparkSession, root: str, tables_dir: str) -> None:
    """Read a builds root and write its tables as Parquet under ``tables_dir``."""
    files = list_files(spark, root).cache()
    out = tables_dir.rstrip("/")
    files.drop("uri").write.mode("overwrite").parquet(out + "/build_files.parquet")
    read_builds(spark, files).write.mode("overwrite").parquet(out + "/ci_builds.parquet")
    read_results(spark, files).write.mode("overwrite").parquet(out + "/request_samples.parquet")
    read_monitor_lines(spark, files).write.mode("overwrite").parquet(out + "/monitor_lines.parquet")
    spark.createDataFrame([], REFRESH_MANIFEST).write.mode("ignore").parquet(out + "/refresh_manifest.parquet")
    files.unpersist()
