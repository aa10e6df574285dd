"""A Merkle tree over a dataset, kept as logs in postorder, from which any row can be proven."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.common import join_same, read_table, stored

# Children of a node, and levels that one builder completes: its log covers ARITY ** LEVELS nodes.
ARITY = 8
LEVELS = 4
BLOCK = ARITY**LEVELS
# Length of a digest as text.
WIDTH = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, place long, leaves long, digest string, id long, received string"
LOGS = "tree string, block long, leaves long, height int, log string, ids array<long>, received array<string>"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field_text(value: Column) -> Column:
    """A field as it enters a leaf: its length in bytes, a colon and the value, or ``-`` for null."""
    value = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of all fields of a row, in lowercase hexadecimal digits."""
    return F.sha2(F.concat(*[field_text(value) for value in fields]), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with each one's place in its ``tree``, from 0, and the number of ``leaves`` there.

    Rows are sorted over all tasks at once, so a tree that holds most of the
    table is spread like any other.  What is added up by tree afterwards is one
    row for each task.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Numbers ascend within a task; the task's own number stands above bit 33.
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves").withColumn("task", F.shiftright("at", 33))
    runs = dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("leaves")
    )
    return join_same(dealt, runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift"))


def completed(leaves: Sequence[str], height: int) -> str:
    """All digests of a tree in the order in which its nodes are completed, joined to one text."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def append(level: int, digest: str) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if level < height and len(open_runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        append(level + 1, digest_of("".join(run)))

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return "".join(log)


def position(level: int, node: int, leaves: int, height: int) -> int:
    """Place in the log of a node, given by its level and its number there.

    Before a node come its own subtree, all nodes to the left of it on its
    level and below, and those above that end to the left of it.
    """
    below = sum(min((node + 1) * ARITY ** (level - k), -(-leaves // ARITY**k)) for k in range(level + 1))
    return below + sum(node // ARITY ** (k - level) for k in range(level + 1, height + 1)) - 1


def siblings(log: str, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For every node below the top, level by level, the digests to its left and right in its run."""
    levels = []
    for level in range(height):
        size, sides = -(-leaves // ARITY**level), []
        for first in range(0, size, ARITY):
            places = [position(level, node, leaves, height) * WIDTH for node in range(first, min(first + ARITY, size))]
            run = [log[at : at + WIDTH] for at in places]
            sides += [("".join(run[:k]), "".join(run[k + 1 :])) for k in range(len(run))]
        levels.append(sides)
    return levels


def folded(digest: str, path: Sequence[str]) -> str:
    """The root that follows from a node and what stands left and right of it on each level."""
    for left, right in zip(path[::2], path[1::2]):
        digest = digest_of(left + digest + right)
    return digest


def append_logs(nodes: DataFrame) -> DataFrame:
    """One log for each aligned block of nodes of a tree, written by a builder of its own."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first, leaves = block["place"][0].as_py(), block["leaves"][0].as_py()
        # A tree that fits into one block ends where a single node is left.
        height = LEVELS if leaves > BLOCK else next(h for h in range(LEVELS + 1) if ARITY**h >= leaves)
        return pa.table({
            "tree": [block["tree"][0].as_py()], "block": [first // BLOCK], "leaves": [leaves], "height": pa.array([height], pa.int32()),
            "log": [completed(block["digest"].to_pylist(), height)], "ids": [block["id"].to_pylist()], "received": [block["received"].to_pylist()],
        }, schema=pa.schema([
            ("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("height", pa.int32()), ("log", pa.string()),
            ("ids", pa.list_(pa.int64())), ("received", pa.list_(pa.string())),
        ]))

    block = F.floor(F.col("place") / BLOCK).alias("block")
    return nodes.select("tree", "place", "leaves", "digest", "id", "received").groupBy("tree", block).applyInArrow(build, LOGS)


def build_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all trees, from the leaves up, and each tree's top (``tree``, ``digest``).

    Every round turns blocks of ``BLOCK`` nodes into one node each, until no tree
    has more than one, so the number of rounds hardly grows with the table.
    """
    logs, tops = [], None
    while True:
        logs.append(stored(append_logs(nodes), "manifest-logs"))
        last = logs[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"), F.right("log", F.lit(WIDTH)).alias("digest"))
        done = last.where("leaves = 1").select("tree", "digest")
        tops = done if tops is None else tops.union(done)
        nodes = last.where("leaves > 1").select("*", F.col("place").alias("id"), F.lit(None).cast("string").alias("received"))
        if nodes.isEmpty():
            return logs, tops


def each_node(logs: DataFrame, above: DataFrame, schema: str, row: Callable[[str, list[str], dict], dict]) -> DataFrame:
    """A row for each node at the bottom of the logs, made from its digest and its path to the root.

    ``above`` has the ``path`` from each log's top on, as texts left and right.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                log, height, count = block["log"], block["height"], len(block["ids"])
                sides = siblings(log, count, height)
                rows = []
                for node in range(count):
                    path = [text for level in range(height) for text in sides[level][node // ARITY**level]] + block["path"]
                    at = position(0, node, count, height) * WIDTH
                    rows.append(row(log[at : at + WIDTH], path, block | {"id": block["ids"][node], "received": block["received"][node]}))
                yield pa.RecordBatch.from_pydict({name: pa.array([r[name] for r in rows], kinds[name]) for name in names})

    arrow = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string()), "boolean": pa.bool_()}
    kinds = {part.split()[0]: arrow[part.split()[1]] for part in schema.split(", ")}
    return join_same(logs, above, ["tree", "block"]).mapInArrow(run, schema)


def paths(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """For each log of the leaves the path from its top to the root, and the tops it leads through.

    ``above`` has the path that follows each tree's top, with ``subroot`` and ``root``.
    """
    schema = "tree string, block long, path array<string>, subroot string, root string"

    def passed(digest: str, path: list[str], block: dict) -> dict:
        return {"tree": block["tree"], "block": block["id"], "path": path, "subroot": block["subroot"], "root": block["root"]}

    found = None
    for own in reversed(logs):
        # Trees that end in this round go on with what lies above them.
        ends = own.where(F.col("leaves") <= BLOCK).select("tree", "block")
        starts = join_same(ends, above, ["tree"]).select("tree", "block", "path", "subroot", "root")
        found = starts if found is None else starts.union(found)
        if own is not logs[0]:
            found = stored(each_node(own, found, schema, passed), "manifest-paths")
    return found


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Build the tree over all ``leaves`` and check every one of them against its root.

    ``leaves`` has ``tree``, ``id``, ``digest`` and ``received``, the digest of the row as
    it was found later (null: the same).  Each tree's leaves ascend by id, null
    first, rows that repeat an id by digest.  The tops of all trees, in order of
    their names, are the leaves of the last tree.

    Returns ``id``, ``leaf``, ``subroot`` (its tree's top), ``root``, ``proof_sha256`` (the digest
    of all siblings from the leaf to the root), ``folded_root`` (from the row as
    received, with those siblings) and ``verified``.
    """
    logs, tops = build_trees(numbered(leaves, ["id", "digest"]))
    named = tops.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "digest", F.lit(None).cast("string").alias("received"))
    named = stored(numbered(named, ["name"]).withColumn("id", F.col("place")), "manifest-trees")
    upper_logs, root = build_trees(named)
    start = root.select("tree", F.array().cast("array<string>").alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    schema = "place long, subroot string, path array<string>, root string"

    def passed(digest: str, path: list[str], block: dict) -> dict:
        return {"place": block["id"], "subroot": digest, "path": path, "root": block["root"]}

    above = each_node(upper_logs[0], paths(upper_logs, start), schema, passed)
    above = stored(named.select(F.col("name").alias("tree"), "place").join(above, "place").drop("place"), "manifest-paths")

    def proven(digest: str, path: list[str], block: dict) -> dict:
        end = folded(block["received"] or digest, path)
        return {
            "id": block["id"], "leaf": digest, "subroot": block["subroot"], "root": block["root"],
            "proof_sha256": digest_of("".join(path)), "folded_root": end, "verified": end == block["root"],
        }

    result = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return each_node(logs[0], paths(logs, above), result, proven)


def dataset_manifest(
    docs: DataFrame, received: Mapping[str, Column] | None = None, fields: Sequence[str] = FIELDS, tree_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """Prove every row of ``docs`` against the root of a Merkle tree over all of them.

    A leaf is the digest of the ``fields``; each value of ``tree_col``, null
    included, has a tree of its own.  ``received`` gives columns as they arrived
    elsewhere: rows changed by them are not verified.  Null and empty fields
    differ, repeated rows are leaves of their own, an empty table has no root
    and no rows, and columns beyond ``fields`` do not matter.

    Returns the columns of :func:`prove_rows`, with the id as ``id_col``.
    """
    original = {name: F.col(name) for name in fields}
    other = leaf_digest((original | dict(received or {})).values())
    leaves = docs.select(
        F.col(tree_col).cast("string").alias("tree"), F.col(id_col).cast("long").alias("id"), leaf_digest(original.values()).alias("digest"),
        (other if received else F.lit(None).cast("string")).alias("received"),
    )
    return prove_rows(stored(leaves, "leaves")).withColumnRenamed("id", id_col)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of an input folder proven against one root, after a third of the texts lost their capitals.

    The change stands for damage in transit.  It strikes where 3 divides the CRC-32 of the id.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    struck = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return dataset_manifest(read_table(spark, folder, "documents"), {"text": F.when(struck, lower).otherwise(F.col("text"))})
