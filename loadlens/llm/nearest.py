"""Nearest vectors by cosine: a neighbour graph built by NN-descent, searched greedily."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import first_rows, read_table, stored

# Neighbours kept per node, and how many each node may gain from one comparison.
DEGREE = 24
GAIN = 6
# Rounds of random blocks that start the graph, and their size.
START_ROUNDS = 12
BLOCK_NODES = 1_500
# The graph is settled once a round of descent replaces no more than this share of its edges.
SETTLED_SHARE = 0.01
# Candidates a query keeps while it walks the graph.
BEAM = 256
# Nodes from which every query starts beside its own place in the graph.
ENTRY_NODES = 64


@dataclass
class Index:
    """``nodes``: distinct vectors with their smallest ids; ``edges``: near nodes of each."""

    nodes: DataFrame
    edges: DataFrame


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that a cosine is defined for: no null, infinite or missing part, not all zero.

    Vectors whose length differs from the most frequent one are left out, too.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.coalesce(finite & nonzero, F.lit(False)))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of equal length as one matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(kind)
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def distinct_nodes(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """One node per distinct vector: smallest id, smallest ``k + 1`` ids, a code of one byte per part, block keys.

    Equal vectors are equally near to everything, so the smallest ids of a node
    are all that a ranking of ``k`` can need, however many copies there are.
    """
    few = first_rows(rows, ["vector"], [F.col("id")], k + 1)
    nodes = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("members")).select("members", "vector")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column(1), np.float64)
            matrix /= np.abs(matrix).max(1, keepdims=True)
            planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], 16 * START_ROUNDS))
            sides = (matrix @ planes > 0).reshape(len(matrix), START_ROUNDS, 16)
            keys = sides @ (1 << np.arange(16))
            codes = np.rint(matrix * 127).astype(np.int8)
            yield pa.RecordBatch.from_pydict({
                "members": batch.column(0), "vector": batch.column(1),
                "code": pa.array([c.tobytes() for c in codes], pa.binary()), "keys": pa.array(keys.tolist(), pa.list_(pa.int32())),
            })

    kinds = dict(nodes.dtypes)
    coded = nodes.mapInArrow(run, f"members {kinds['members']}, vector {kinds['vector']}, code binary, keys array<int>")
    return coded.select(F.col("members")[0].alias("node"), "*")


def compare_groups(groups: DataFrame, gain: int) -> DataFrame:
    """For each member of each group, the ``gain`` nearest others that beat its worst neighbour so far.

    ``groups`` has ``members``: an array of (node, worst, code, known) of bounded
    length.  Neighbours that a member already knows are not named again, else
    they would take the places of new ones.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            if not len(members):
                continue
            sizes = np.array([len(m) for m in lists])
            ends = np.cumsum(sizes)
            node, worst = (members.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            codes = _unit(_matrix(members.field(2), np.float32))
            known = members.field(3)
            knows = np.repeat(np.arange(len(node)), known.value_lengths().to_numpy(zero_copy_only=False))
            known = known.flatten().to_numpy(zero_copy_only=False)
            bounds = np.searchsorted(knows, np.append(ends - sizes, len(node)))
            found = []
            for start, end, low, high in zip(ends - sizes, ends, bounds, bounds[1:]):
                near = codes[start:end] @ codes[start:end].T
                np.fill_diagonal(near, -2)
                near[near <= worst[start:end, None]] = -2
                order = np.argsort(node[start:end])
                place = order[np.minimum(np.searchsorted(node[start:end], known[low:high], sorter=order), end - start - 1)]
                here = node[start + place] == known[low:high]
                near[knows[low:high][here] - start, place[here]] = -2
                best = np.argpartition(-near, min(gain, end - start) - 1, axis=1)[:, :gain]
                a = np.repeat(np.arange(end - start), best.shape[1])
                b = best.ravel()
                real = near[a, b] > -2
                found.append((node[start + a[real]], node[start + b[real]], near[a[real], b[real]]))
            a, b, score = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict({"node": pa.array(a, pa.int64()), "near": pa.array(b, pa.int64()), "score": pa.array(score, pa.float32())})

    return groups.select("members").mapInArrow(run, "node long, near long, score float")


def nearest_edges(edges: DataFrame) -> DataFrame:
    """The best ``DEGREE`` distinct edges of each node, with the round that found each first."""
    distinct = edges.groupBy("node", "near").agg(F.max("score").alias("score"), F.min("found_in").alias("found_in"))
    return first_rows(distinct, ["node"], [F.desc("score"), F.col("near")], DEGREE)


def starting_edges(nodes: DataFrame) -> DataFrame:
    """First neighbours of each node, from blocks of nodes on the same side of random planes.

    There are as many planes as leave about ``BLOCK_NODES`` nodes to a block;
    blocks that are larger all the same are split at random.
    """
    bits = min(16, max(0, int(np.log2(max(1, nodes.count()) / BLOCK_NODES))))
    keyed = nodes.select("node", "code", F.posexplode("keys").alias("round", "key"))
    keyed = keyed.withColumn("key", F.col("key").bitwiseAND((1 << bits) - 1))
    sizes = keyed.groupBy("round", "key").agg(F.ceil(F.count("*") / (2 * BLOCK_NODES)).alias("splits"))
    placed = keyed.join(F.broadcast(sizes), ["round", "key"])  # at most START_ROUNDS * 2^16 rows
    part = F.pmod(F.xxhash64("node", "round"), F.col("splits"))
    member = F.struct("node", F.lit(-1.5).cast("float").alias("worst"), "code", F.array().cast("array<long>").alias("known"))
    groups = placed.groupBy("round", "key", part.alias("part")).agg(F.collect_list(member).alias("members"))
    return nearest_edges(compare_groups(groups, DEGREE).withColumn("found_in", F.lit(0)))


def descend(nodes: DataFrame, edges: DataFrame, number: int) -> DataFrame:
    """Round ``number`` of NN-descent: the neighbours of each node are compared with each other.

    Around every node meet the nodes that it names and the best of those that
    name it, so neighbours of neighbours are found in both directions.
    """
    own = edges.groupBy("node").agg(F.min("score").alias("worst"), F.collect_list("near").alias("known"))
    known = nodes.select("node", "code").join(own, "node", "left").select(
        "node", F.coalesce("worst", F.lit(-1.5).cast("float")).alias("worst"), "code", F.coalesce("known", F.array().cast("array<long>")).alias("known")
    )
    named = edges.select(F.col("node").alias("center"), F.col("near").alias("node"))
    naming = edges.select(F.col("near").alias("node"), F.col("node").alias("near"), "score")
    naming = first_rows(naming, ["node"], [F.desc("score"), F.col("near")], DEGREE)
    around = named.union(naming.select("node", "near")).distinct().join(known, "node")
    groups = around.groupBy("center").agg(F.collect_list(F.struct("node", "worst", "code", "known")).alias("members"))
    return nearest_edges(edges.union(compare_groups(groups, GAIN).withColumn("found_in", F.lit(number))))


def build_index(rows: DataFrame, k: int, seed: int = 5) -> Index:
    """Neighbour graph over all usable vectors (``id``, ``vector``).

    The descent goes on until the graph is settled, as larger tables need more
    rounds.  Edges are only ever replaced by better ones, so it comes to an end.
    """
    nodes = stored(distinct_nodes(rows, k, seed), "vector-nodes")
    edges = stored(starting_edges(nodes), "vector-edges")
    for number in itertools.count(1):
        edges = stored(descend(nodes, edges, number), "vector-edges")
        if edges.where(F.col("found_in") == number).count() <= SETTLED_SHARE * edges.count():
            return Index(nodes, edges)


def _scored(pairs: DataFrame, kind: type) -> DataFrame:
    """``pairs`` of (query, node, a, b) with the cosine of ``a`` and ``b`` in their place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _matrix(batch.column(2), kind), _matrix(batch.column(3), kind)
                norms = np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
                score = pa.array(((a * b).sum(1) / norms).astype(np.float64))
                yield pa.RecordBatch.from_pydict({"query": batch.column(0), "node": batch.column(1), "score": score})

    return pairs.select("query", "node", "a", "b").mapInArrow(run, "query long, node long, score double")


def walk(index: Index, queries: DataFrame) -> DataFrame:
    """The ``BEAM`` nodes nearest to each query (``query``, ``code``) that a greedy walk finds.

    A query that is itself a node starts there, and every query also starts at
    a few nodes spread over the graph.  In each step the neighbours of its best
    nodes that it has not left yet become candidates.  The walk ends when no
    query has found a better node to leave from.
    """
    entries = index.nodes.select("node").orderBy(F.xxhash64("node")).limit(ENTRY_NODES)
    starts = queries.select("query").crossJoin(F.broadcast(entries)).union(queries.select("query", F.col("query").alias("node"))).distinct()
    codes = index.nodes.select("node", F.col("code").alias("b"))
    own = queries.select("query", F.col("code").alias("a"))

    def best(found: DataFrame) -> DataFrame:
        return first_rows(found, ["query"], [F.desc("score"), F.col("node")], BEAM)

    def scored(pairs: DataFrame) -> DataFrame:
        return _scored(pairs.join(codes, "node").join(own, "query"), np.float32).withColumn("left", F.lit(False))

    beam = stored(best(scored(starts)), "walk")
    while not beam.where("NOT left").isEmpty():
        ahead = beam.where("NOT left").join(index.edges.select("node", "near"), "node").select("query", F.col("near").alias("node")).distinct()
        fresh = ahead.join(beam.select("query", "node"), ["query", "node"], "left_anti")
        beam = stored(best(beam.withColumn("left", F.lit(True)).union(scored(fresh))), "walk")
    return beam.select("query", "node")


def search(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` (a condition on ``id``) selects.

    Nearness is the cosine of the original vectors in double precision; ties go
    to the smaller id.  Vectors that are null, zero, not finite or of an unusual
    length take no part, neither as query nor as neighbour.  All rows are
    indexed; equal vectors share a node, so any number of copies is found
    completely.  Ids are expected to be unique.  With fewer than ``k`` other
    vectors all are returned; an empty table gives no rows.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``.
    """
    rows = usable(vectors, id_col, vector_col)
    index = build_index(rows, k)
    asked = rows.where(is_query).join(index.nodes.select("vector", "node", "code"), "vector").select("id", "node", "code")
    asked = stored(asked, "vector-queries")
    places = asked.select(F.col("node").alias("query"), "code").dropDuplicates(["query"])
    near = walk(index, places)
    original = index.nodes.select("node", F.col("vector").alias("b"))
    pairs = near.join(original, "node").join(index.nodes.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
    exact = _scored(pairs, np.float64).join(index.nodes.select("node", F.explode("members").alias("member")), "node")
    # One more than asked for, as the query itself may be among them.
    few = first_rows(exact, ["query"], [F.desc("score"), F.col("member")], k + 1)
    lists = few.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "member"))).alias("found"))
    others = asked.join(lists, asked["node"] == lists["query"]).select(
        "id", F.slice(F.filter("found", lambda x: x["member"] != F.col("id")), 1, k).alias("found")
    )
    ranked = others.select(F.col("id").alias("query_id"), F.posexplode("found").alias("rank", "x"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.member").alias(id_col), (-F.col("x.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one in an input folder."""
    return search(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "id % 50 = 0")
