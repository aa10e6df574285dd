"""Documents that share most of their word sequences, linked through a matrix of tokens and groups."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import in_parts, read_table, sliced, stored, texts_of
from loadlens.llm.components import components

# Words in a shingle; texts with fewer words are one shingle.
SHINGLE_WORDS = 5
# Documents link when the shared part of their shingles is at least SHARED / OF of all.
SHARED, OF = 3, 4
# Cells in which shingles are counted to tell frequent ones from rare ones.
CELL_BITS = 18
# Sets of hashes whose smallest members propose a group.
GROUP_KEYS = 4
# Bits of the filters that are sent to all tasks (8 MB each, whatever the input).
FILTER_BITS = 26
# Groups are compared in blocks of about so many sets and shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 256, 8_192
# Bytes hashed at once, and the base of the hash.
BLOCK = 1 << 18
BASE = 0x5851F42D4C957F2D
SPACE = re.compile(rb"[ \t\n\v\f\r]")

PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Shingles:
    """Hashes of the word sequences of texts."""

    def __init__(self) -> None:
        self.is_space = np.zeros(256, bool)
        self.is_space[list(b" \t\n\v\f\r")] = True
        self.byte_values = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
        self.grow(BLOCK)

    def grow(self, size: int) -> None:
        """Powers of an odd base and of its inverse, which place a byte within its word."""
        self.powers = np.cumprod(np.full(size, BASE, np.uint64))
        self.inverse = np.cumprod(np.full(size, pow(BASE, -1, 2**64), np.uint64))

    def words(self, data: bytes) -> np.ndarray:
        """64-bit hash of every word, from sums over all bytes at once."""
        values = np.frombuffer(data, np.uint8)
        if len(values) > len(self.powers):
            self.grow(2 * len(values))
        gap = np.ones(len(values) + 2, bool)
        gap[1:-1] = self.is_space[values]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self.byte_values[values] * self.powers[: len(values)], out=sums[1:])
        start, end = edges[::2], edges[1::2]
        return _mix((sums[end] - sums[start]) * self.inverse[start]) if len(start) else np.zeros(0, np.uint64)

    def of(self, text: str) -> np.ndarray:
        """Sorted hashes of a text's distinct shingles, as signed 64-bit numbers.

        Only A to Z are lower-cased, and only ASCII white space separates words.
        """
        data, parts, start = text.encode().lower(), [], 0
        while start < len(data):
            # Long texts are read in blocks that end between words.
            gap = SPACE.search(data, start + BLOCK)
            end = gap.start() if gap else len(data)
            parts.append(self.words(data[start:end]))
            start = end
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        if not len(hashes):
            return np.zeros(0, np.int64)
        width = min(SHINGLE_WORDS, len(hashes))
        n = len(hashes) - width + 1
        mixed = np.full(n, width, np.uint64)
        for k in range(width):
            mixed += hashes[k : k + n] * PLACES[k]
        found = np.sort(_mix(mixed).view(np.int64))
        return found[np.append(True, found[1:] != found[:-1])]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens.view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """One row per document (``id``, ``text``) that describes its set, and the shingle counts of each task.

    Document rows have ``n`` (distinct shingles), ``digest`` of the set and
    ``keys``: the smallest shingle under each of several hashes.  Count rows
    have ``cell`` and ``seen``.
    """
    schema = "id long, n long, digest binary, keys array<long>, cell int, seen long"
    kinds = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64())), ("cell", pa.int32()), ("seen", pa.int64())])

    def batch_of(**columns: list | np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in kinds], schema=kinds)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingles(), np.zeros(1 << CELL_BITS, np.int64)
        for batch in in_parts(batches):
            sizes, digests, keys = [], [], []
            for text in texts_of(batch.column(1)):
                tokens = shingles.of(text)
                np.add.at(seen, _cells(tokens), 1)
                sizes.append(len(tokens))
                digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                keys.append([int(tokens[_mix(tokens.view(np.uint64) * PLACES[k]).argmin()]) for k in range(GROUP_KEYS)] if len(tokens) else [])
            yield batch_of(id=batch.column(0), n=sizes, digest=digests, keys=keys)
        used = np.flatnonzero(seen)
        yield batch_of(cell=used, seen=seen[used])

    return docs.select("id", "text").mapInArrow(run, schema)


def filter_of(values: DataFrame) -> np.ndarray:
    """A filter of fixed size that every value of the one column passes; others pass rarely.

    The low bits of a value are its place.  Shingles are hashes, and ids are
    mostly handed out in order, so both spread evenly.
    """
    place = F.col(values.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    width = 4096
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row["part"] - 1) * width : row["part"] * width] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bits


def passes(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which values may be in a filter."""
    place = values & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def chosen_sets(docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """Shingle sets (``tokens``, packed) of the documents that may be in the filter ``ids``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in in_parts(batches):
            batch = batch.filter(pa.array(passes(batch.column(0).to_numpy(), ids)))
            yield from sliced({"id": batch.column(0), "tokens": pa.array([shingles.of(t).tobytes() for t in texts_of(batch.column(1))], pa.binary())})

    return docs.select("id", "text").mapInArrow(run, "id long, tokens binary")


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the proposed pairs (``a``, ``b``) whose whole sets share enough."""
    pairs = stored(pairs.distinct(), "pairs")
    sets = stored(chosen_sets(docs, filter_of(pairs.select("a").union(pairs.select("b")))), "shingle-sets")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                links.append(OF * both >= SHARED * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
    with_both = with_a.join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
    return with_both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def prefixes(docs: DataFrame, seen: np.ndarray, ids: np.ndarray, tokens: np.ndarray | None = None) -> DataFrame:
    """The rarest shingles of each document: so many that linked documents share at least one.

    Rare comes first by the counts in ``seen``, ties by hash, the same order in
    every document.  Only documents that may be in the filter ``ids`` and, if
    given, shingles that may be in the filter ``tokens`` are returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in in_parts(batches):
            batch = batch.filter(pa.array(passes(batch.column(0).to_numpy(), ids)))
            parts = []
            for number, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                own = shingles.of(text)
                n = len(own)
                if not n:
                    continue
                picked = own[np.lexsort((own, seen[_cells(own)]))[: n - -(-SHARED * n // OF) + 1]]
                if tokens is not None:
                    picked = picked[passes(picked, tokens)]
                parts.append((picked, np.full(len(picked), number), np.full(len(picked), n)))
            if parts:
                yield from sliced(dict(zip(("token", "id", "n"), (pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)))))

    return docs.select("id", "text").mapInArrow(run, "token long, id long, n long")


def may_link(common: str, largest: str, sizes: str) -> str:
    """Condition that two sets with so many common rare shingles can share enough.

    Linked sets share at least SHARED / (SHARED + OF) of the sum of their
    ``sizes``.  Beyond the rare shingles they can share no more than the larger
    set has left.
    """
    left = f"ceil({SHARED} * {largest} / {OF}) - 1"
    return f"{SHARED + OF} * ({common} + {left}) >= {SHARED} * ({sizes})"


def proposed_by_keys(sets: DataFrame) -> DataFrame:
    """Each set with the smallest id among those that have the same smallest shingle under a hash."""
    keyed = sets.select("id", "n", F.posexplode("keys").alias("slot", "key"))
    leaders = keyed.groupBy("slot", "key").agg(F.min(F.struct("id", "n")).alias("first"), F.count("*").alias("members"))
    leaders = stored(leaders.where("members > 1").select("slot", "key", F.col("first.id").alias("b"), F.col("first.n").alias("m")), "leaders")
    near_size = f"id != b AND {OF} * least(n, m) >= {SHARED} * greatest(n, m)"
    return keyed.join(leaders, ["slot", "key"]).where(near_size).select(F.col("id").alias("a"), "b")


def opened_groups(docs: DataFrame, groups: DataFrame, seen: np.ndarray) -> DataFrame:
    """Pairs of groups whose members may link, given each set's size and group (``id``, ``n``, ``group``).

    The matrix holds, for every rare shingle that several sets have, the groups
    whose union contains it.  The shingles that two unions have in common bound
    what any two members share.
    """
    ids = filter_of(groups.select("id"))
    shared = prefixes(docs, seen, ids).groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    rows = prefixes(docs, seen, ids, filter_of(shared.select("token"))).join(groups.select("id", "group"), "id")
    matrix = stored(rows.groupBy("token", "group").agg(F.min("n").alias("least"), F.max("n").alias("most")), "group-tokens")

    a, b = (matrix.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "least", "most")]) for side in "ab")
    near_size = f"{OF} * most_a >= {SHARED} * least_b AND {OF} * most_b >= {SHARED} * least_a"
    unions = a.join(b, "token").where("group_a < group_b").where(near_size).groupBy("group_a", "group_b")
    unions = unions.agg(F.count("*").alias("common"), F.max(F.greatest("most_a", "most_b")).alias("most"), F.min(F.expr("least_a + least_b")).alias("sizes"))
    return unions.where(may_link("common", "most", "sizes")).select("group_a", "group_b")


def first_link(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[int, int] | None:
    """Positions of the first two sets, one of each list, that share enough."""
    sizes = np.array([len(y) for y in right])
    tokens, starts = np.concatenate(right), np.cumsum(sizes) - sizes
    for k, x in enumerate(left):
        found = x[np.minimum(np.searchsorted(x, tokens), len(x) - 1)] == tokens
        both = np.add.reduceat(found.astype(np.int64), starts)
        links = np.flatnonzero(OF * both >= SHARED * (len(x) + sizes - both))
        if len(links):
            return k, int(links[0])
    return None


def links_between(docs: DataFrame, groups: DataFrame, opened: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the opened pairs of groups, decided on whole sets.

    Groups are cut into blocks of limited size, and each pair of blocks is
    compared in one go.  As the members of a group are linked already, one link
    for each pair of blocks is enough, so no pairs of members are listed.
    """
    opened = stored(opened, "opened-groups")
    used = opened.select(F.col("group_a").alias("group")).union(opened.select("group_b")).distinct()
    members = stored(groups.join(used, "group"), "opened-members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.least(F.count("*"), F.sum("n") / BLOCK_SHINGLES)))
    sizes = stored(members.groupBy("group").agg(F.struct(blocks.alias("blocks"), F.col("group")).alias("size")), "group-sizes")

    sets = chosen_sets(docs, filter_of(members.select("id"))).join(members.join(sizes, "group"), "id")
    block = F.pmod(F.xxhash64("id"), "size.blocks").alias("block")
    filled = stored(sets.groupBy("group", block).agg(F.collect_list(F.struct("id", "tokens")).alias("sets")), "group-blocks")

    # The group with fewer blocks travels to the blocks of the other.
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = opened
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("group").alias(f"group_{side}"), F.col("size").alias(f"size_{side}")), f"group_{side}")
    pairs = pairs.select(small.alias("a"), large.alias("b"))
    for side in "ab":
        pairs = pairs.withColumn(f"block_{side}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}.blocks") - 1)))
    pairs = pairs.select(F.col("a.group").alias("group_a"), "block_a", F.col("b.group").alias("group_b"), "block_b")
    for side in "ab":
        own = filled.select(*[F.col(c).alias(f"{c}_{side}") for c in filled.columns])
        pairs = pairs.join(own, [f"group_{side}", f"block_{side}"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for pair in zip(batch.column(0), batch.column(1)):
                ids, sets = zip(*((v.values.field("id"), [np.frombuffer(t.as_buffer(), np.int64) for t in v.values.field("tokens")]) for v in pair))
                link = first_link(*sets)
                if link:
                    links.append([own[k].as_py() for own, k in zip(ids, link)])
            yield pa.RecordBatch.from_pydict({side: pa.array([link[k] for link in links], pa.int64()) for k, side in enumerate("ab")})

    return pairs.select("sets_a", "sets_b").mapInArrow(run, "a long, b long")


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the smallest id that it reaches over links of similar texts.

    A document's set is that of its distinct five-word shingles, ASCII letters
    in lower case; a shorter text is one shingle, and a text without words has
    an empty set and no links.  Two documents link when their sets share at
    least three quarters of their union.  All links count, with no limit on
    partners; texts are read whole.

    Equal sets are handled as one.  Sets with a common smallest shingle are
    compared with the smallest id among them, which forms the groups; the
    matrix then finds every pair of groups that could hold another link.
    Every link is decided on whole sets.  Ids are expected to be unique whole
    numbers; rows that repeat an id with the same text stay repeated.

    Returns ``id_col``, ``n_shingles`` and ``component_id``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(texts), "shingle-sketches")
    described = sketches.where("n IS NOT NULL")
    cells = sketches.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("seen").alias("seen")).toPandas()
    seen = np.zeros(1 << CELL_BITS, np.int64)
    seen[cells["cell"].to_numpy(np.int64)] = cells["seen"].to_numpy(np.int64)

    # One document stands for all that have the same set.
    one = described.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    one = stored(one, "shingle-classes")
    sets = described.join(one.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select("id", "n", "keys")

    found = stored(linked(texts, proposed_by_keys(sets)), "similar-pairs")
    groups = sets.select("id", "n").join(components(found), "id", "left").select("id", "n", F.coalesce("root", "id").alias("group"))
    groups = stored(groups, "document-groups")
    rest = stored(links_between(texts, groups, opened_groups(texts, groups, seen)), "similar-pairs")
    roots = components(found.union(rest)).withColumnRenamed("id", "first")

    reached = one.join(roots, "first", "left").where("copies > 1 OR root IS NOT NULL")
    reached = stored(reached.select("digest", "n", F.coalesce("root", "first").alias("component")), "similar-classes")
    return described.join(reached, ["digest", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts among all documents of an input folder."""
    return find_similar(read_table(spark, folder, "documents"))
