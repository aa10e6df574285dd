"""Domain scores against a brute-force model of the same made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadlens.llm.domain_scores import ADDED, BACK_OFF, TOKENS, score_domain


def counts_of(texts):
    single, pairs = Counter(), Counter()
    for tokens in texts:
        single.update(tokens)
        pairs.update(zip(tokens, tokens[1:]))
    return single, pairs


def brute_force(rows, target):
    texts = {k: ["", *TOKENS.findall((text or "").lower())] for k, (_, text) in enumerate(rows)}
    vocabulary = len({token for tokens in texts.values() for token in tokens})
    models = [[k for k in texts if rows[k][0] in target], list(texts)]
    sizes = [sum(len(texts[k]) - 1 for k in members) for members in models]
    found = []
    for k, tokens in texts.items():
        losses = []
        for members, size in zip(models, sizes):
            single, pairs = counts_of(texts[m] for m in members if m != k)
            left, scale = sum(len(texts[m]) - 1 for m in members if m != k), min(sizes) / max(size, 1)
            loss = 0.0
            for before, token in zip(tokens, tokens[1:]):
                chance = (scale * single[token] + ADDED) / (scale * left + ADDED * vocabulary)
                loss -= math.log((scale * pairs[before, token] + BACK_OFF * chance) / (scale * single[before] + BACK_OFF))
            losses.append(loss / max(1, len(tokens) - 1))
        found.append((rows[k][0], len(tokens) - 1, *losses))
    return found


@pytest.mark.parametrize("chunk_tokens", [30, 500_000])
def test_losses_match_brute_force(spark, chunk_tokens):
    random.seed(2)
    rows = [(k, " ".join(random.choices("Sea sun, moon star. hill É 7".split(), k=k % 9))) for k in range(40)]
    rows += [(40, None), (41, ""), (42, " \n"), (3, rows[3][1]), (43, "sea " * 400), (None, "sun star")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("x"), "chunk": F.lit("y"), "in_target": F.lit(1)})
    target = {k for k in range(0, 40, 3)} | {43}
    ids = spark.createDataFrame([(k,) for k in [*target, 3, 3]], "doc_id long")
    found = sorted(score_domain(table.repartition(3), ids, chunk_tokens=chunk_tokens).collect(), key=lambda r: (r[0] is None, r[0]))
    expected = sorted(brute_force(rows, target), key=lambda r: (r[0] is None, r[0]))
    assert len(found) == len(expected)
    for row, (key, n, target_loss, corpus_loss) in zip(found, expected):
        assert (row["doc_id"], row["n_tokens"]) == (key, n)
        assert row["score"] == pytest.approx(corpus_loss - target_loss, abs=1e-9)
        assert row["target_loss"] == (pytest.approx(target_loss) if n else None)


def test_no_target_and_no_texts(spark):
    table = spark.createDataFrame([(1, "sea sun"), (2, "sun")], "doc_id long, text string")
    assert [r["score"] for r in score_domain(table, table.limit(0)).collect()] == [0, 0]
    assert score_domain(table.limit(0), table).count() == 0
