"""Which tokens of two vocabularies stand for the same stretches of text."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.byte_pairs import WORDS, byte_letters, read_definition
from loadlens.llm.common import read_table, stored, texts_of

# Characters of text that are aligned at once.
CHUNK_CHARS = 2_000_000
# A pair of ids in one number: the first vocabulary's above these bits.
ID_BITS = 32
# Neither vocabulary has a token with a space after another character, so a text
# falls into words, each with the spaces before it.  Only plain characters count
# as the end of a word; odd places are those at which a space alone does not tell.
WORD_STARTS = re.compile(r"(?<=[\w!-~])(?= +[^ ])")
ODD_PLACES = re.compile(r"[^\w!-~] | \Z")

CHUNKS = (
    "chunk long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>,"
    "words binary, n_words array<int>, links binary, times binary, n_word_links binary,"
    "same array<struct<a: long, documents: long>>, pairs array<struct<pair: long, documents: long>>"
)
RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Vocabularies:
    """Byte-level vocabulary A, piece vocabulary B and, for each id of A, the id of B with the same bytes."""

    def __init__(self, definition: str, pieces: bytes):
        spec = json.loads(definition)
        letters, special = byte_letters(), {token["content"] for token in spec["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the pieces must not reach across words")
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.size = max(ids.values()) + 1
        self.length_a = np.zeros(self.size, np.int64)
        self.same = np.full(self.size, -1)
        # Of several ids with the same bytes the smallest that is no single byte's stands for them.
        id_b = {data: i for i, data in reversed(list(enumerate(self.bytes_b))) if self.b.is_byte(i)}
        id_b |= {data: i for i, data in reversed(list(enumerate(self.bytes_b))) if not self.b.is_byte(i)}
        for data, i in ids.items():
            self.length_a[i], self.same[i] = len(data), id_b.get(data, -1)
        self.length_b = np.array([len(data) for data in self.bytes_b])

    def encode(self, words: Sequence[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Tokens of each word (a space and more) in both vocabularies, and which words both can spell."""
        a = [self.a.encode_ordinary(word) for word in words]
        b = self.b.encode([word[1:] for word in words], num_threads=1)
        spelt = np.ones(len(words), bool)
        if b"".join([self.bytes_b[i] for ids in b for i in ids]) != "".join(words).encode():
            for k, word in enumerate(words):
                if b"".join([self.bytes_b[i] for i in b[k]]) != word.encode():
                    a[k], b[k], spelt[k] = [], [], False
        return a, b, spelt


def words_of(text: str) -> list[str]:
    """A text that starts with a space, cut into words that both vocabularies encode one by one."""
    if ODD_PLACES.search(text):
        return WORD_STARTS.split(text)
    return [" " + word for word in text[1:].split(" ")]


def _flat(lists: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter((len(x) for x in lists), np.int64)
    return np.fromiter((i for x in lists for i in x), np.int64, sizes.sum()), sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each of several stretches of the given sizes."""
    upto = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int32).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


class Words(NamedTuple):
    """Aligned words: counts and groups of each, and its distinct links with how often they occur."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    times: np.ndarray
    distinct: np.ndarray


def align(a: list[list[int]], b: list[list[int]], vocabularies: Vocabularies) -> Words:
    """Cut the tokens of all words into groups where tokens of both kinds end, and link them within groups."""
    (ids_a, n_a), (ids_b, n_b) = _flat(a), _flat(b)
    ends_a, ends_b = np.cumsum(vocabularies.length_a[ids_a]), np.cumsum(vocabularies.length_b[ids_b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    last = np.append(0, np.searchsorted(cuts, np.append(0, ends_a)[np.cumsum(n_a)], side="right"))
    n_groups = np.diff(last)

    names_a, names_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
    groups, i, k = [], 0, 0
    for size_a, size_b in zip(in_a.tolist(), in_b.tolist()):
        groups.append(f"{','.join(names_a[i : i + size_a])}|{','.join(names_b[k : k + size_b])}")
        i, k = i + size_a, k + size_b
    bounds = last.tolist()

    # Equal ids of a group count as one with its number of occurrences.
    one_a, times_a = np.unique(group_a << ID_BITS | ids_a, return_counts=True)
    one_b, times_b = np.unique(group_b << ID_BITS | ids_b, return_counts=True)
    distinct_b = np.bincount(one_b >> ID_BITS, minlength=len(cuts))
    first_b = np.cumsum(distinct_b) - distinct_b
    group = one_a >> ID_BITS
    right = _ranges(first_b[group], distinct_b[group])
    left = np.repeat(np.arange(len(one_a)), distinct_b[group])
    low = (1 << ID_BITS) - 1
    per_group = np.bincount(group[left], minlength=len(cuts))
    return Words(
        n_a, n_b, n_groups, _sums(in_a * in_b, n_groups), [";".join(groups[s:e]) for s, e in zip(bounds, bounds[1:])],
        (one_a[left] & low) << ID_BITS | one_b[right] & low, times_a[left] * times_b[right], _sums(per_group, n_groups),
    )


def aligned_chunk(ids: list, texts: Sequence[str], vocabularies: Vocabularies) -> dict:
    """One row for several documents: their counts, and how many of them hold each pair of ids linked.

    A link is a number: the id of A where B's token is the one with the same
    bytes, else the size of A plus the place in ``pairs``.
    """
    number: dict[str, int] = {}
    found = [[number.setdefault(word, len(number)) for word in words_of(" " + text)] if text else [] for text in texts]
    a, b, spelt = vocabularies.encode(list(number))
    found = [words if spelt[words].all() else [] for words in found]
    words = align(a, b, vocabularies)
    flat, sizes = _flat(found)

    first, second = words.pairs >> ID_BITS, words.pairs & (1 << ID_BITS) - 1
    exact = vocabularies.same[first] == second
    pairs, place = np.unique(words.pairs[~exact], return_inverse=True)
    links = first.copy()
    links[~exact] = vocabularies.size + place
    # Documents that hold each link, once however often it occurs in them.
    holders = np.zeros(vocabularies.size + len(pairs), np.int64)
    starts = np.cumsum(words.distinct) - words.distinct
    for own in found:
        used = np.unique(own).astype(np.int64)
        holders[np.unique(links[_ranges(starts[used], words.distinct[used])])] += 1
    same = np.flatnonzero(holders[: vocabularies.size])

    def digest(own: list[int]) -> str:
        return hashlib.sha256(";".join([words.groups[w] for w in own]).encode()).hexdigest() if own else ""

    def counted(name: str, keys: np.ndarray, documents: np.ndarray) -> list[dict]:
        return [{name: key, "documents": n} for key, n in zip(keys.tolist(), documents.tolist())]

    sums = {name: _sums(getattr(words, name)[flat], sizes).tolist() for name in ("n_a", "n_b", "n_groups", "n_links")}
    return sums | {
        "ids": ids, "digests": [digest(own) for own in found], "words": _packed(flat), "n_words": sizes.tolist(),
        "links": _packed(links), "times": _packed(words.times), "n_word_links": _packed(words.distinct),
        "same": counted("a", same, holders[same]), "pairs": counted("pair", pairs, holders[vocabularies.size :]),
    }


def aligned_chunks(docs: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """Documents (``id``, ``text``) aligned in chunks of limited size, one row for each chunk."""
    kinds = pa.schema([
        ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), *[(n, pa.list_(pa.int64())) for n in ("n_a", "n_b", "n_groups", "n_links")],
        ("digests", pa.list_(pa.string())), ("words", pa.binary()), ("n_words", pa.list_(pa.int32())), ("links", pa.binary()),
        ("times", pa.binary()), ("n_word_links", pa.binary()), *[
            (n, pa.list_(pa.struct([(key, pa.int64()), ("documents", pa.int64())]))) for n, key in (("same", "a"), ("pairs", "pair"))
        ],
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, chunk = Vocabularies(definition, pieces), TaskContext.get().partitionId() << ID_BITS
        for batch in batches:
            ids, texts, chars = [], [], 0
            for place, text in enumerate(texts_of(batch.column(1)), 1):
                ids.append(batch.column(0)[place - 1].as_py())
                texts.append(text)
                chars += len(text)
                if chars >= CHUNK_CHARS or place == batch.num_rows:
                    yield pa.RecordBatch.from_pylist([{"chunk": chunk} | aligned_chunk(ids, texts, vocabularies)], schema=kinds)
                    ids, texts, chars, chunk = [], [], 0, chunk + 1

    return docs.select("id", "text").mapInArrow(run, CHUNKS)


def scored(chunks: DataFrame, totals: DataFrame, same: np.ndarray, best: np.ndarray) -> DataFrame:
    """Documents of each chunk with the counts of their links over the whole table.

    ``totals`` has the count of each chunk's pairs; ``same`` and ``best`` hold,
    for each id of A, the count of its pair of equal bytes and its highest one.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for row in range(left.num_rows):
            chunk = {name: left[name][row] for name in left.column_names}
            own = np.array([pair["pair"] for pair in chunk["pairs"].as_py()], np.int64)
            count = np.zeros(len(own), np.int64)
            count[np.searchsorted(own, right["pair"].to_numpy())] = right["total"].to_numpy()
            total, highest = np.append(same, count), np.append(best, best[own >> ID_BITS])
            links, times, distinct, words = (_unpacked(chunk[n].as_py()) for n in ("links", "times", "n_word_links", "words"))
            sizes = np.array(chunk["n_words"].as_py(), np.int64)
            sums = {
                "n_best": _sums(_sums(times * (total[links] == highest[links]), distinct)[words], sizes),
                "count_sum": _sums(_sums(times * total[links], distinct)[words], sizes),
            }
            counts = {n: chunk[n].values for n in ("n_a", "n_b", "n_groups", "n_links")}
            parts.append(pa.table({"id": chunk["ids"].values} | counts | sums | {"groups_sha256": chunk["digests"].values}))
        return pa.concat_tables(parts)

    return chunks.groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInArrow(run, RESULT)


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align the tokens that two vocabularies give each text.

    ``definition`` is the text of a byte-level tokenizer file (A), ``pieces`` a
    piece model (B) that sets a space before each text; A encodes the text with
    that space.  The places where tokens of both end cut a text into groups.
    Tokens of A and B in one group are linked, and the count of a pair of ids is
    the number of documents that hold it linked.

    Pairs of equal bytes are counted in vectors as long as the vocabulary; only
    other pairs are shuffled, once for each chunk of documents.

    Returns two tables.  The first has, for each row of ``docs``, its id, tokens
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose count
    is the highest of their A id), ``count_sum`` (over links) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2``.  The second has the
    ``documents`` of each pair ``a``, ``b`` of different bytes or ids.  Texts that are
    null or empty, or that one vocabulary cannot spell, have no tokens: zeros
    and an empty digest.  Rows that repeat an id count as documents of their own.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chunks = stored(aligned_chunks(slim, definition, pieces), "aligned-chunks")
    pairs = chunks.select("chunk", F.explode("pairs").alias("p")).select("chunk", "p.*")
    counts = stored(pairs.groupBy("pair").agg(F.sum("documents").alias("total")), "token-pairs")
    same = chunks.select(F.explode("same").alias("s")).groupBy(F.col("s.a").alias("a")).agg(F.sum("s.documents").alias("total"))
    # No more rows than the vocabulary has ids.
    same = stored(same, "equal-tokens")
    best = same.union(counts.select(F.shiftright("pair", ID_BITS), "total")).groupBy("a").agg(F.max("total").alias("total"))

    def vector(table: DataFrame) -> np.ndarray:
        rows = table.toPandas()
        filled = np.zeros(size, np.int64)
        filled[rows["a"].to_numpy(np.int64)] = rows["total"].to_numpy(np.int64)
        return filled

    size = Vocabularies(definition, pieces).size
    found = scored(chunks, pairs.join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "pair", "total"), vector(same), vector(best))
    linked = counts.select(F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), F.col("total").alias("documents"))
    return found.withColumnRenamed("id", id_col), linked


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document of an input folder with its tokens in two vocabularies aligned.

    ``tokenizers`` is the folder of the vocabulary files, by default that of
    the environment variable ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokens(read_table(spark, folder, "documents"), read_definition(tokenizers), pieces)[0]
