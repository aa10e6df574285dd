"""Proofs of dataset rows against a tree that is built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loadlens.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(digests):
    """Top of a tree and, for every leaf, the digests left and right of it on each level."""
    paths, own, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, k in zip(paths, own):
            first = k // 8 * 8
            path.append(("".join(level[first:k]), "".join(level[k + 1 : first + 8])))
        own = [k // 8 for k in own]
        level = [sha("".join(level[k : k + 8])) for k in range(0, len(level), 8)]
    return level[0], paths


def expected(rows, changed):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    tops = []
    for name in names:
        own = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        tops.append((own, *climb([leaf(r, r[4]) for r in own])))
    root, upper = climb([top for _, top, _ in tops])
    found = []
    for (own, top, paths), above in zip(tops, upper):
        for row, path in zip(own, paths):
            end = leaf(row, changed(row[4]))
            for left, right in path + above:
                end = sha(left + end + right)
            proof = sha("".join(left + right for left, right in path + above))
            found.append((row[0], leaf(row, row[4]), top, root, proof, end, end == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    rows = [(i, "web", "en" if i % 5 else f"l{i % 3}", i % 7, f"Text {i}" if i % 2 else f"text {i}") for i in range(150)]
    # Odd rows: nulls in every column, an empty and a long text, a repeated row, a language of its own.
    rows += [(None, None, None, None, None), (200, "web", None, 0, ""), (201, "é", "zz", 3, "Ü b" * 30_000), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS)
    found = manifest.dataset_manifest(table, {"text": F.lower("text")}).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, lambda text: text and text.lower())
    assert {r["verified"] for r in found} == {True, False}


def test_a_log_is_read_by_position():
    for leaves, height in ((1, 0), (1, 2), (8, 1), (9, 2), (70, 3)):
        log = manifest.completed([sha(str(k)) for k in range(leaves)], height)
        nodes = [(level, k) for level in range(height + 1) for k in range(-(-leaves // 8**level))]
        places = [manifest.position(level, k, leaves, height) for level, k in nodes]
        assert sorted(places) == list(range(len(log) // 64))
        assert [log[p * 64 : p * 64 + 64] for p in places[:leaves]] == [sha(str(k)) for k in range(leaves)]


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], DOCS)).count() == 0
