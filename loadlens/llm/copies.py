"""Exact copies of texts, found by merging sorted runs of digests in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table, stored

# Runs that the digests are first dealt into, and how many runs meet in one merge.
RUNS = 64
FAN_IN = 8

# What identifies a text: its digest, and two independent marks that tell apart
# texts whose digests collide.
IDENTITY = ["digest", "mark", "body_chars"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One slim row per document: the identity of its text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")
    return docs.select(
        F.col(id_col).alias("id"),
        F.length(text).alias("n_chars"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
        F.xxhash64(body).alias("mark"),
        F.length(body).alias("body_chars"),
    )


def merge_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Each distinct text with the document that stays and the number of copies.

    The rows are dealt into ``runs`` runs.  In every round ``fan_in``
    neighbouring runs exchange their digests and are merged, until one run is
    left; a text then has one row.  Each merge is a sort-based aggregate over
    (text, run), so a run is spread over all tasks by digest and no task ever
    holds a whole one.  A text with very many copies sends one row per task to
    the first round and at most ``fan_in`` rows to each later one.  The
    document kept so far (most characters, then smallest id) is carried and
    compared again in every merge.
    """
    if runs < 1 or fan_in < 2:
        raise ValueError("merging needs at least one run and a fan-in of two")
    merged = digests.select(
        *IDENTITY,
        F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"),
        F.struct((-F.col("n_chars")).alias("fewer"), F.col("id")).alias("best"),
        F.lit(1).cast("long").alias("copies"),
    )
    while True:
        merged = merged.groupBy(*IDENTITY, "run").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        if runs == 1:
            break
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in))
        runs = -(-runs // fan_in)
    return merged.select(*IDENTITY, F.col("best.id").alias("keep_id"), "copies")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the document that stays for its text.

    Texts are equal when they match after all ASCII white space is deleted;
    null counts as empty, and all empty texts are copies of each other.  The
    longest original text stays, then the smallest id.  Rows that repeat an id
    with the same text are all kept or all dropped, and count one by one in
    ``group_size``.  Other input columns are ignored; an empty table gives an
    empty result.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).
    """
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    # Only texts that occur more than once are joined back; stored, so that the
    # join can split a text with very many copies.
    shared = stored(merge_runs(digests).where("copies > 1"), "shared-texts")
    joined = digests.join(shared, IDENTITY, "left")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies among all documents of an input folder."""
    return find_copies(read_table(spark, folder, "documents"))


# The same result stated in SQL over the table ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), groups AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM bodies
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM groups
"""
