"""Text quality learned from trusted examples and unlabelled web text."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table, stored, texts_of

# Most rows of each kind that a model is fitted on; larger tables are sampled by a hash of the id.
TRAINING_ROWS = 20_000
HIDDEN_UNITS = 16
EPOCHS = 60
KEEP_SCORE = 0.7
# Kinds of bytes whose shares describe a text.
BYTE_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\f\v",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
MEASURES = [*BYTE_KINDS, "other", "length", "word_length", "upper_words", "repeated_words", "distinct_phrases", "packed", "longest_word", "lone_marks"]
LONE_MARKS = frozenset("!#$%&*+,-./:;<=>?@[\\]^_`{|}~\"'()")
PACKED_CHARS = 65_536


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(BYTE_KINDS), np.uint8)
    for k, members in enumerate(BYTE_KINDS.values()):
        kinds[list(members)] = k
    return kinds


def packed_share(data: bytes) -> float:
    """Compressed size against size: low for text that repeats itself."""
    size = sum(len(zlib.compress(data[k : k + PACKED_CHARS], 1)) for k in range(0, len(data), PACKED_CHARS))
    return size / max(1, len(data))


def measure(text: str, kinds: np.ndarray) -> list[float]:
    """The measures of one whole text; all are defined for an empty one."""
    data = text.encode()
    shares = np.bincount(kinds[np.frombuffer(data, np.uint8)], minlength=len(BYTE_KINDS) + 1) / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    return [
        *shares.tolist(),
        float(np.log1p(len(data))),
        len(text) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / n,
        packed_share(data),
        float(np.log1p(max(map(len, words), default=0))),
        sum(map(LONE_MARKS.__contains__, words)) / n,
    ]


@dataclass
class Network:
    """A network with one hidden layer whose output is the probability of good text."""

    center: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.center) / self.scale, -8, 8) @ self.w1 + self.b1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.w2 + self.b2, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int = 7) -> Network:
    """Fit by stochastic gradient steps, each on a share of both sets.

    With a ``prior`` the non-negative unbiased risk is minimised: the risk of
    calling trusted text bad is weighted by the prior, and the risk on negatives
    is what unlabelled text shows less what its hidden positives explain.
    Where that difference falls below zero, the step goes back up, which keeps
    the network from fitting single examples.  Without a prior the network
    merely tells trusted from unlabelled text.
    """
    random = np.random.default_rng(seed)
    both = np.vstack([positive, unlabelled])
    width = both.shape[1]
    net = Network(
        both.mean(0), both.std(0) + 1e-6, random.normal(0, width**-0.5, (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS),
        random.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS), np.zeros(1),
    )
    names = ["w1", "b1", "w2", "b2"]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    steps = max(8, min(len(positive), len(unlabelled)) // 256)
    t = 0
    for epoch in range(EPOCHS):
        p_parts = np.array_split(random.permutation(len(positive)), steps)
        u_parts = np.array_split(random.permutation(len(unlabelled)), steps)
        for p_rows, u_rows in zip(p_parts, u_parts):
            if not len(p_rows) or not len(u_rows):
                continue
            x = np.vstack([positive[p_rows], unlabelled[u_rows]])
            is_p = np.arange(len(x)) < len(p_rows)
            z = net.scores(x)
            # Slopes of the logistic loss: z - 1 for the label "good", z for "bad".
            per_p, per_u = is_p / len(p_rows), ~is_p / len(u_rows)
            if prior is None:
                slope = (z - 1) * per_p + z * per_u
            else:
                as_bad = -np.log(np.clip(1 - z, 1e-12, 1))
                negative_risk = (as_bad * per_u).sum() - prior * (as_bad * per_p).sum()
                negative_slope = z * per_u - prior * z * per_p
                slope = prior * (z - 1) * per_p + negative_slope if negative_risk >= 0 else -negative_slope
            h = net.hidden(x)
            back = np.outer(slope, net.w2) * (1 - h**2)
            inputs = np.clip((x - net.center) / net.scale, -8, 8)
            slopes = {"w1": inputs.T @ back + 1e-4 * net.w1, "b1": back.sum(0), "w2": h.T @ slope + 1e-4 * net.w2, "b2": slope.sum(keepdims=True)}
            t += 1
            rate = 0.01 * (1 - epoch / EPOCHS) * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
            for n in names:
                mean[n] = 0.9 * mean[n] + 0.1 * slopes[n]
                square[n] = 0.999 * square[n] + 0.001 * slopes[n] ** 2
                setattr(net, n, getattr(net, n) - rate * mean[n] / (square[n] ** 0.5 + 1e-8))
    return net


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among unlabelled text, from scores of held-back rows of both.

    Above any score, unlabelled text has at least the prior times the share of
    trusted text there.  The smallest such ratio, with a margin for small
    counts, is the estimate.
    """
    p, u = np.sort(positive), np.sort(unlabelled)
    cuts = np.unique(np.quantile(p, np.linspace(0, 0.9, 91)))
    over_p = 1 - np.searchsorted(p, cuts) / len(p)
    over_u = 1 - np.searchsorted(u, cuts) / len(u)
    margin = (np.log(40) / 2) ** 0.5 * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((over_u + margin) / over_p)
    return float(np.clip(over_u[best] / over_p[best], 0.02, 0.98))


def learn(trusted: np.ndarray, unlabelled: np.ndarray) -> Network | None:
    """A quality model, or none where there are too few examples."""
    if len(trusted) < 4 or len(unlabelled) < 4:
        return None
    # The prior comes from rows that the first network has not seen.
    first = fit(trusted[::2], unlabelled[::2], None)
    prior = estimate_prior(first.scores(trusted[1::2]), first.scores(unlabelled[1::2]))
    return fit(trusted, unlabelled, prior)


def learn_quality(
    docs: DataFrame, trusted_ids: DataFrame, may_train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> Network | None:
    """A quality model learned from trusted texts and all other text.

    ``trusted_ids`` lists documents known to be good (column ``id_col``; ids
    that are repeated or unknown are harmless).  ``may_train``, a condition on
    ``id_col``, limits what may be learned from.  About ``training_rows``
    trusted and as many unlabelled rows are used, drawn by a hash of their ids;
    the model sees only measures of their texts.  There is no model where
    either kind has fewer than four rows.
    """
    ids = docs.select(id_col).where(F.lit(True) if may_train is None else may_train)
    trusted = stored(ids.join(trusted_ids.select(id_col).distinct(), id_col, "left_semi"), "trusted-ids")

    def sample(rows: DataFrame, salt: int) -> np.ndarray:
        share = min(1.0, training_rows / max(1, rows.count()))
        drawn = rows.where(F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(2**53)) < int(share * 2**53)).distinct()
        # About ``training_rows`` ids, so every task can hold them.
        texts = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = _kind_of_byte()
            for batch in batches:
                values = [measure(text, kinds) for text in texts_of(batch.column(1))]
                yield pa.RecordBatch.from_pydict({"id": batch.column(0), "measures": pa.array(values, pa.list_(pa.float64()))})

        measured = texts.mapInArrow(run, f"id {texts.dtypes[0][1]}, measures array<double>")
        values = measured.orderBy("id").select("measures").toPandas()["measures"]
        return np.array(values.tolist(), float).reshape(-1, len(MEASURES))

    return learn(sample(trusted, 1), sample(ids, 2))


def quality_score(net: Network | None, text: Column) -> Column:
    """Probability that a whole text is good, from 0 to 1; null counts as empty, without a model 0.5."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if net is None or texts.empty:
            return pd.Series(0.5, index=texts.index, dtype=float)
        kinds = _kind_of_byte()
        return pd.Series(net.scores(np.array([measure(text or "", kinds) for text in texts])), index=texts.index)

    return score(text)


def fold(id_col: str, parts: int) -> Column:
    """Part of a document in a split by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of an input folder; a quarter of them is held out from learning."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    net = learn_quality(docs, read_table(spark, folder, "labels").where("quality = 1"), ~held_out)
    scored = docs.select("doc_id", quality_score(net, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
