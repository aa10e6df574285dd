"""Byte-pair encoding as a stream: tokens leave as soon as later text cannot change them."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import in_parts, read_table, sliced, texts_of

# The split pattern of byte-level BPE vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# More than any token id, and more than any merge of a list that long.
ID_SPACE = 2**24
NO_MERGE = ID_SPACE**2
WORD = itemgetter(0)
# Encoded words that a task remembers, and the longest word worth remembering.
CACHE_WORDS = 400_000
CACHE_CHARS = 64
# Tokens decoded at once.
DECODE_TOKENS = 65_536


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class BytePairs:
    """A vocabulary and its merge list, read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t.get(k) for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")) or spec.get("normalizer"):
            raise ValueError("only byte-level vocabularies with plain added tokens can be read")
        ids = spec["model"]["vocab"]
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        # Each merge as one number: its place in the list, then the id that it makes.
        self.order: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.order.setdefault((ids[left], ids[right]), rank * ID_SPACE + ids[left + right])
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Bytes after a token that can still change it.

        Later text changes a token only if its last piece is taken by a merge
        with what follows.  That merge must come earlier in the list than the
        one that built the token, and its own right part can in turn only be
        disturbed by a still earlier merge.  The longest such chain, in bytes,
        follows from one pass over the list: ``reach[t]`` is the furthest that
        any merge seen so far with left part ``t`` depends on.
        """
        last_part: dict[int, int] = {}
        reach: dict[int, int] = {}

        def furthest(token: int | None) -> int:
            far = 0
            while token is not None:
                far = max(far, reach.get(token, 0))
                token = last_part.get(token)
            return far

        for (left, right), merge in self.order.items():
            merged = merge % ID_SPACE
            far = len(self.bytes_of[right]) + furthest(right)
            reach[left] = max(reach.get(left, 0), far)
            last_part.setdefault(merged, right)
        return max([len(t) for t in self.bytes_of] + [furthest(t) for t in range(len(self.bytes_of))])

    def _merged(self, data: bytes) -> list[int]:
        """Tokens of a short stretch: the earliest merge in the list first, from the left."""
        tokens = [self.of_byte[b] for b in data]
        order = self.order
        ranks = [order.get(pair, NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            k = ranks.index(best)
            tokens[k : k + 2] = [best % ID_SPACE]
            del ranks[k]
            if k:
                ranks[k - 1] = order.get((tokens[k - 1], tokens[k]), NO_MERGE)
            if k < len(ranks):
                ranks[k] = order.get((tokens[k], tokens[k + 1]), NO_MERGE)
        return tokens

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a word of any length, from a window of fixed size.

        Tokens that end at least ``lookahead`` bytes before the end of the
        window are final and leave; the window then starts after them.
        """
        start, window = 0, 3 * self.lookahead
        while len(data) - start > window:
            final = start + window - self.lookahead
            for token in self._merged(data[start : start + window]):
                if start + len(self.bytes_of[token]) > final:
                    break
                start += len(self.bytes_of[token])
                yield token
        yield from self._merged(data[start:])


class Encoder(dict):
    """Texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs
        self.words = regex.compile(WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(pairs.special, key=len, reverse=True))) + ")") if pairs.special else None

    def __missing__(self, word: str) -> bytes:
        packed = array("I", self.pairs.stream(word.encode())).tobytes()
        if len(word) <= CACHE_CHARS:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        return b"".join(
            self.pairs.special[part].to_bytes(4, "little") if k % 2 else b"".join(map(self.__getitem__, map(WORD, self.words.finditer(part))))
            for k, part in enumerate(parts)
        )


def decode(pairs: BytePairs, packed: bytes) -> str:
    """Text of packed ids; a state machine carries characters cut between blocks of tokens."""
    machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
    for start in range(0, len(packed), 4 * DECODE_TOKENS):
        ids = array("I", packed[start : start + 4 * DECODE_TOKENS])
        out.append(machine.decode(b"".join(map(pairs.bytes_of.__getitem__, ids))))
    return "".join(out) + machine.decode(b"", final=True)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    ``definition`` is the text of a byte-level BPE file in the format of the
    tokenizers library.  Added tokens that occur in a text become their own
    ids.  Null and empty texts have no tokens.  Rows are independent: repeated
    rows are encoded each, other columns are ignored.

    Returns ``id_col`` and ``token_ids``: binary, each id as a little-endian
    unsigned 32-bit integer, the layout of training shards.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(BytePairs(definition))
        for batch in in_parts(batches):
            packed = pa.array([encoder.encode(text) for text in texts_of(batch.column(1))], pa.binary())
            yield from sliced({id_col: batch.column(0), "token_ids": packed})

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, token_ids binary")


def decode_tokens(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (ids and ``token_ids``) with the decoded ``text``; null decodes to an empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for batch in in_parts(batches):
            texts = pa.array([decode(pairs, ids.as_py() or b"") for ids in batch.column(1)], pa.string())
            yield from sliced({id_col: batch.column(0), "token_ids": batch.column(1), "text": texts})

    rows = encoded.select(id_col, "token_ids")
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, token_ids binary, text string")


def encode_and_check(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids as of :func:`encode_texts`, with the SHA-256 of the text that they decode to (``text_sha256``).

    Both directions run in one Python process for each task and share its
    vocabulary; decoded texts do not travel back to Spark.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(BytePairs(definition))
        for batch in in_parts(batches):
            packed = [encoder.encode(text) for text in texts_of(batch.column(1))]
            digests = [hashlib.sha256(decode(encoder.pairs, ids).encode()).hexdigest() for ids in packed]
            yield from sliced({id_col: batch.column(0), "token_ids": pa.array(packed, pa.binary()), "text_sha256": pa.array(digests, pa.string())})

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, token_ids binary, text_sha256 string")


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encode_and_check(docs, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.col("text_sha256").alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The encoding round trip of all documents of an input folder."""
    return round_trip(read_table(spark, folder, "documents"), read_definition())
