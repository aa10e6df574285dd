"""Aligned tokens of two vocabularies against a plain walk over their bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loadlens.llm import token_alignment
from loadlens.llm.byte_pairs import byte_letters, read_definition

DOCS = "doc_id long, text string, n_a string, pair string"


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def groups_of(text, a, b):
    """Groups of ids between places where tokens of both vocabularies end; none where the bytes differ."""
    letters = byte_letters()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, own, at_a, at_b = [], ([], []), 0, 0
    left, right = list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b))
    while left or right:
        if left and at_a <= at_b:
            i, data = left.pop(0)
            own[0].append(i)
            at_a += len(data)
        else:
            i, data = right.pop(0)
            own[1].append(i)
            at_b += len(data)
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("chars", [300, 2_000_000])
def test_alignment_matches_a_walk_over_bytes(spark, pieces, monkeypatch, chars):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", chars)
    definition = read_definition()
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    random.seed(8)
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b ", "don't  stop\n now", "x▁y", "x  y", "<|endoftext|> <s></s> <unk>", "tie tie", "tie tie"]
    for letters in ("abc de", "thein a ", " \n\t.", "éß漢🙂a1 ", "0123 ,", "-= _", "\x1c\x85　 a"):
        texts += ["".join(random.choice(letters) for _ in range(n)) for n in (3, 40, 400)]
    texts.append("abab" * 20_000)
    table = spark.createDataFrame([(k // 2 * 2, text, "x", "y") for k, text in enumerate(texts)], DOCS)
    found, pairs = token_alignment.align_tokens(table, definition, pieces)

    aligned = [groups_of(text or "", a, b) for text in texts]
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in aligned]
    count = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = []
    for k, (groups, own) in enumerate(zip(aligned, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected.append((
            k // 2 * 2, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(own), sum(count[p] == best[p[0]] for p in own),
            sum(count[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {(r["a"], r["b"]): r["documents"] for r in pairs.collect()}.items() <= count.items()


def test_an_empty_table_has_no_tokens(spark, pieces):
    found, pairs = token_alignment.align_tokens(spark.createDataFrame([], DOCS), read_definition(), pieces)
    assert found.count() == pairs.count() == 0
