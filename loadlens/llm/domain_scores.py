"""How much closer each text is to a target domain than to the corpus as a whole."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table, stored, texts_of
from loadlens.operators.joins import bounded_broadcast

TOKENS = re.compile(r"\w+|[^\w\s]")
# Tokens after which a chunk of texts is closed; a longer text is a chunk of its own.
CHUNK_TOKENS = 500_000
# Weight of the prediction from single tokens against that from pairs, in tokens seen.
BACK_OFF = 4.0
# Added to the count of every token of the vocabulary.
ADDED = 0.1
# Pieces for each shuffle partition that the keys are dealt into.
PIECES = 4
# Tokens and pairs are told apart by hashes of so many bits.
KEY_BITS = 56
KEY_MASK = np.uint64((1 << KEY_BITS) - 1)


class Sizes(NamedTuple):
    """Tokens in the target, tokens in the corpus, and different tokens in both."""

    target: int
    corpus: int
    vocabulary: int


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with the bytes of equal weight side by side, as the high ones are mostly 0."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of token pairs from the keys of their tokens; pairs have odd keys, tokens even ones."""
    keys = first * np.uint64(0x9E3779B97F4A7C15) + second
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ keys >> np.uint64(32)) & KEY_MASK | np.uint64(1)


class Chunk:
    """Tokens of several texts as numbers, each text behind a start mark of number 0."""

    def __init__(self, tokens: np.ndarray, in_target: np.ndarray, keys: np.ndarray) -> None:
        starts = tokens == 0
        text = np.cumsum(starts) - 1
        real = ~starts[1:]
        self.text, self.before, self.token = text[1:][real], tokens[:-1][real], tokens[1:][real].astype(np.int64)
        self.in_target = in_target
        pairs, self.pair = np.unique(self.before.astype(np.int64) * len(keys) + self.token, return_inverse=True)
        self.n_tokens = len(keys)
        self.keys = np.concatenate([keys, pair_keys(keys[pairs // len(keys)], keys[pairs % len(keys)])])
        marked = in_target[text]
        # Counts in the target and in the corpus: first of all tokens, then of all pairs.
        self.counts = np.stack([
            np.concatenate([np.bincount(tokens[rows], minlength=len(keys)), np.bincount(self.pair[own], minlength=len(pairs))])
            for rows, own in ((marked, in_target[self.text]), (slice(None), slice(None)))
        ])

    def order(self) -> np.ndarray:
        """Places of the keys in ascending order."""
        return np.argsort(self.keys, kind="stable")

    def losses(self, sizes: Sizes) -> np.ndarray:
        """Mean nats a token of every text costs under the target and the corpus model, its own tokens not counted."""
        length = np.bincount(self.text, minlength=len(self.in_target))

        def own(what: np.ndarray, kinds: int) -> np.ndarray:
            _, place, times = np.unique(self.text * kinds + what, return_inverse=True, return_counts=True)
            return times[place]

        own_token, own_pair = own(self.token, self.n_tokens), own(self.pair, len(self.keys))
        own_before = np.where(self.before == 0, 1, np.append(1, own_token[:-1]))
        found = []
        for counts, size, mine in ((self.counts[0], sizes.target, self.in_target), (self.counts[1], sizes.corpus, np.ones(len(length), bool))):
            # Both models are scaled to the size of the smaller one, so that smoothing weighs alike.
            scale = min(sizes.target, sizes.corpus) / max(size, 1)
            used = mine[self.text]
            single = scale * (counts[self.token] - used * own_token) + ADDED
            single /= scale * (size - (used * length[self.text])) + ADDED * sizes.vocabulary
            pair = scale * (counts[self.n_tokens + self.pair] - used * own_pair) + BACK_OFF * single
            chance = pair / (scale * (counts[self.before] - used * own_before) + BACK_OFF)
            found.append(np.bincount(self.text, -np.log(chance), len(length)) / np.maximum(length, 1))
        return np.stack(found)


def numbered_chunks(texts: DataFrame, chunk_tokens: int) -> DataFrame:
    """Texts in chunks, their tokens as numbers, with the key of each number."""
    id_type = texts.dtypes[0][1]

    def row_of(chunk: int, ids: list[pa.Array], in_target: list[bool], tokens: list[np.ndarray], words: dict[str, int]) -> pa.RecordBatch:
        keys = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in words), np.uint64, len(words)) & KEY_MASK & ~np.uint64(1)
        own, sizes = pa.concat_arrays(ids), np.array([len(text) - 1 for text in tokens])
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([chunk]), "ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
            "in_target": pa.array([_pack(np.array(in_target))]), "tokens": pa.array([_pack(np.concatenate(tokens))]), "keys": pa.array([_pack(keys)]),
            "target": pa.array([int(sizes[np.array(in_target)].sum())]), "corpus": pa.array([int(sizes.sum())]),
        })

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, in_target, tokens, words, size = [], [], [], {"": 0}, 0
        for batch in batches:
            marks = batch.column(2).to_pylist()
            for k, text in enumerate(texts_of(batch.column(1))):
                own = [0, *(words.setdefault(word, len(words)) for word in TOKENS.findall(text.lower()))]
                ids.append(pa.array([batch.column(0)[k].as_py()], batch.column(0).type))
                in_target.append(bool(marks[k]))
                tokens.append(np.array(own, np.int32))
                size += len(own)
                if size >= chunk_tokens:
                    yield row_of(chunk, ids, in_target, tokens, words)
                    chunk, ids, in_target, tokens, words, size = chunk + 1, [], [], [], {"": 0}, 0
        if ids:
            yield row_of(chunk, ids, in_target, tokens, words)

    return texts.mapInArrow(run, f"chunk long, ids array<{id_type}>, in_target binary, tokens binary, keys binary, target long, corpus long")


def _chunk_of(row: dict) -> Chunk:
    return Chunk(_unpack(row["tokens"], np.int32), _unpack(row["in_target"], np.bool_), _unpack(row["keys"], np.uint64))


def counted_pieces(chunks: DataFrame, piece_bits: int) -> DataFrame:
    """Sorted keys of all tokens and pairs of each chunk with their counts, one row for each piece of the range of keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                chunk = _chunk_of(row)
                order = chunk.order()
                keys, counts = chunk.keys[order], chunk.counts[:, order]
                pieces, starts = np.unique(keys >> np.uint64(KEY_BITS - piece_bits), return_index=True)
                parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(keys)])]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array(np.full(len(parts), row["chunk"])), "piece": pa.array(pieces.astype(np.int64)),
                    # Steps between sorted keys are smaller than the keys.
                    "keys": pa.array([_pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts]),
                    "counts": pa.array([_pack(counts[:, part]) for part in parts]),
                })

    return chunks.select("chunk", "in_target", "tokens", "keys").mapInArrow(run, "chunk long, piece long, keys binary, counts binary")


def total_counts(pieces: DataFrame) -> DataFrame:
    """Counts over all chunks for the keys of each chunk, piece by piece, and how many different tokens a piece has."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(packed.as_py(), np.uint64), dtype=np.uint64) for packed in table["keys"]]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(packed.as_py(), np.int64).reshape(2, -1) for packed in table["counts"]], axis=1)
        # Whole numbers stay exact in double precision up to 2^53.
        totals = np.stack([np.bincount(place, kind, len(found)) for kind in counts]).astype(np.int64)
        ends = np.cumsum([len(own) for own in keys])
        n_tokens = np.zeros(len(keys), np.int64)
        n_tokens[0] = np.sum(found & np.uint64(1) == 0)
        return pa.table({
            "of_chunk": table["chunk"], "piece": table["piece"], "n_tokens": pa.array(n_tokens),
            "totals": pa.array([_pack(totals[:, place[end - len(own) : end]]) for own, end in zip(keys, ends)], pa.binary()),
        })

    return pieces.groupBy("piece").applyInArrow(run, "of_chunk long, piece long, n_tokens long, totals binary")


def score_domain(
    docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Cross-entropy of each whole text under a target and a background model.

    Both models predict a token (a word in lower case, or a mark) from the one
    before it.  They share one vocabulary, all tokens of ``docs``, and have the same
    smoothing; the target model is counted over the texts listed in ``target_ids``, the
    background model over all texts.  A text's own tokens are left out of the
    counts that judge it.  ``score`` is the background loss less the target loss per
    token: the higher, the closer a text is to the target.

    Texts are counted in chunks of about ``chunk_tokens``.  The keys of tokens and
    pairs are dealt into pieces, more with more shuffle partitions; each piece adds up the
    counts of all chunks and gives them back to each.  However frequent a word is, it
    has one count for each chunk.  Tokens are told apart by 56-bit hashes.

    Empty and null texts have no tokens and score 0 with null losses; without
    any target text all scores are 0.  Repeated rows are scored each and count
    each; ids listed more than once count once.

    Returns ``id_col``, ``n_tokens``, ``target_loss``, ``corpus_loss`` and ``score``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = target_ids.select(F.col(id_col).alias("target_id")).distinct().withColumn("in_target", F.lit(True))
    # A counted list of ids goes to the texts; only a longer one is worth moving them.
    marked = texts.join(bounded_broadcast(marks), F.col("id") == F.col("target_id"), "left").select("id", "text", "in_target")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(numbered_chunks(marked, chunk_tokens), "numbered-texts")
    totals = stored(total_counts(counted_pieces(chunks, (PIECES * partitions).bit_length())), "token-totals")

    def total(table: DataFrame, column: str) -> int:
        return table.agg(F.sum(column)).first()[0] or 0

    sizes = Sizes(total(chunks, "target"), total(chunks, "corpus"), total(totals, "n_tokens"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _chunk_of({name: left[name][0].as_py() for name in ("tokens", "in_target", "keys")})
        parts = [_unpack(part.as_py(), np.int64).reshape(2, -1) for part in right.sort_by("piece")["totals"]]
        chunk.counts[:, chunk.order()] = np.concatenate(parts, axis=1)
        length = np.bincount(chunk.text, minlength=len(chunk.in_target))
        target_loss, corpus_loss = chunk.losses(sizes)
        return pa.table({
            "id": left["ids"].combine_chunks().flatten(), "n_tokens": pa.array(length), "target_loss": pa.array(target_loss, mask=length == 0),
            "corpus_loss": pa.array(corpus_loss, mask=length == 0), "score": pa.array(corpus_loss - target_loss),
        })

    found = chunks.select("chunk", "ids", "tokens", "in_target", "keys").groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInArrow(
        run, f"id {texts.dtypes[0][1]}, n_tokens long, target_loss double, corpus_loss double, score double"
    )
    return found.withColumnRenamed("id", id_col)


def document_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of an input folder scored by their closeness to those labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return score_domain(read_table(spark, folder, "documents"), good)
