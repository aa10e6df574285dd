"""Toxicity of texts whose insults may be disguised: restore the words, then score them."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table, sliced, stored, texts_of
from loadlens.llm.quality import fold

# Most labelled rows that the word list and the weights are learned from.
TRAINING_ROWS = 20_000
# The least toxic texts that a term of the word list must occur in.
LEAST_TEXTS = 5
# Lengths of the word beginnings that count as terms beside whole words.
STEMS = range(4, 9)
SHORTEST = STEMS[0]
TOXIC_SCORE = 0.5
PENALTY = 1e-4

# Letters that digits and signs are written for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "<": "c", "¡": "i",
}
ANY_LETTER = "abcdefghijklmnopqrstuvwxyz"
# Costs, in nats, of what a writer may have done to a word.
REPLACED, MASKED, INSERTED_SIGN, INSERTED_DIGIT, DOUBLED, SPLIT = 0.5, 3.0, 3.0, 9.0, 1.0, 2.0

# Letter codes of the language model: 0 for a word's edge, then a to z, then any other letter.
LETTERS = 28
SPACED = re.compile(r"(?<!\S)(?:[^\s][ ._*\-]{1,2}){2,}[^\s](?!\S)")
REPEATED = re.compile(r"(.)\1")
RUN = re.compile(r"(.)\1*", re.S)
EMPHASIS = re.compile(r"([^\w\s])\1+$")
LETTERS_ONLY = re.compile(r"[^\W\d_]{2,}")
# Written words that are remembered with what they stand for, and the longest of them.
CACHE_WORDS, CACHE_LENGTH = 400_000, 40
# Runs of equal characters that are remembered with their readings.
CACHE_RUNS = 10_000

# Costs by the codes of two letters and the next; lists are read faster than arrays, one number at a time.
Costs = list[list[list[float]]]


def letter_code(character: str) -> int:
    """Code of a character by its base letter (``é`` counts as ``e``)."""
    base = unicodedata.normalize("NFKD", character)[:1].lower()
    return ord(base) - 96 if "a" <= base <= "z" else (LETTERS - 1) * character.isalpha()


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letters follow each other in all whole texts.

    Every task sends at most one row per triple.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.array([letter_code(chr(c)) for c in range(256)], np.int64)
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                c = codes[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"triple": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    sums = docs.select(text_col).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**3)
    counts[sums["triple"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    return counts


def letter_costs(counts: np.ndarray, words: Iterable[tuple[str, float]] = ()) -> np.ndarray:
    """Cost in nats of a letter after the two before it, smoothed by shorter contexts.

    ``words`` adds weight for words worth recognising.
    """
    counts = counts.reshape(LETTERS, LETTERS, LETTERS).copy()
    for word, weight in words:
        codes = [0, *map(letter_code, word), 0]
        for a, b, c in zip([0, *codes], codes, codes[1:]):
            counts[a, b, c] += weight
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + LETTERS)
    double = (counts.sum(0) + 5 * single) / (counts.sum((0, 2)) + 5)[:, None]
    return -np.log((counts + 5 * double[None]) / (counts.sum(2) + 5)[:, :, None])


class Readings(dict):
    """What a run of equal characters may stand for: the letters, their codes and the cost."""

    def __missing__(self, run: str) -> list[tuple[str, list[int], float]]:
        c, n = run[0], len(run)
        if c.isalpha():
            options = [(c, DOUBLED if n > 1 else 0.0)] + [(c * 2, DOUBLED if n > 2 else 0.0)] * (n > 1)
        elif c == " ":
            options = [("", 0.0), (" ", SPLIT)]
        else:
            options = [(letter, REPLACED) for letter in DISGUISES.get(c, "")] + [("", INSERTED_DIGIT if c.isdigit() else INSERTED_SIGN)]
            if c in "*#_?%" and n < 4:
                options += [(letter, MASKED * n) for letter in ANY_LETTER]
        if len(self) >= CACHE_RUNS:
            self.clear()
        self[run] = found = [(output, [letter_code(x) for x in output], price) for output, price in options]
        return found


READINGS = Readings()


def lattice(word: str) -> list[list[tuple[str, list[int], float]]]:
    """For each run of equal characters, what it may stand for and at what cost."""
    # Runs of more than four are read like those of four.
    return [READINGS[match[0][:4]] for match in RUN.finditer(word)]


def restore(word: str, costs: Costs) -> str:
    """The likeliest plain spelling of a disguised word: the cheapest way through its lattice."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in lattice(word):
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, path) in best.items():
            for output, codes, price in options:
                x, y, total = a, b, cost + price
                for code in codes:
                    total += costs[x][y][code]
                    x, y = y, code
                known = after.get(ending := (x, y))
                if known is None or total < known[0]:
                    after[ending] = (total, (path, output) if output else path)
        best = after
    _, path = min((cost + costs[a][b][0], path) for (a, b), (cost, path) in best.items())
    parts: list[str] = []
    while path:
        path, output = path
        parts.append(output)
    return "".join(reversed(parts))


def plain_words(word: str, costs: Costs) -> list[str]:
    """The plain, lower-case words behind one written word; usually the word itself."""
    core = word.lower().strip(".,;:?\"'()[]{}-…»«“”")
    if core.isalpha() and not REPEATED.search(core):
        return [core]
    if not any(map(str.isalnum, core)):
        return []
    # Signs repeated at the end of a word are emphasis, not letters.
    found = restore(EMPHASIS.sub("", core), costs).split()
    return found + LETTERS_ONLY.findall(core) if found != [core] else found


def terms_of(words: Iterable[str]) -> set[str]:
    """Terms that a word list is made of: whole words and their beginnings (``insult*``)."""
    terms = set(words)
    return terms | {word[:n] + "*" for word in terms for n in STEMS if len(word) > n}


class Terms(dict):
    """Positions in the word list of what each written word stands for."""

    def __init__(self, costs: np.ndarray, position: dict[str, int]):
        super().__init__()
        self.costs, self.position = costs.tolist(), position
        self.starts = {term.rstrip("*")[:SHORTEST] for term in position}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found: tuple[int, ...] = ()
        words = plain_words(word, self.costs)
        # Few words begin like a listed term, so the others need no further look.
        if any(w[:SHORTEST] in self.starts for w in words):
            found = tuple(sorted(self.position[t] for t in self.position.keys() & terms_of(words)))
        if len(word) <= CACHE_LENGTH:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = found
        return found

    def count(self, text: str) -> Counter:
        """How often each listed term occurs in a whole text; spelled-out words count joined."""
        found = Counter(k for terms in filter(None, map(self.__getitem__, text.split())) for k in terms)
        for match in SPACED.finditer(text):
            found.update(self[match[0]])
        return found


@dataclass
class Scorer:
    """Word list and weights; the score is a logistic function of logged counts."""

    costs: np.ndarray
    terms: list[str]
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str], float]:
        words = Terms(self.costs, {t: k for k, t in enumerate(self.terms)})

        def score(text: str) -> float:
            total = self.bias + sum(self.weights[k] * np.log1p(n) for k, n in words.count(text).items())
            return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))

        return score


def choose_terms(labelled: DataFrame, costs: np.ndarray) -> list[str]:
    """The terms that tell toxic texts (``toxic`` = 1) from others, best first by the likelihood ratio of their texts.

    There can be no more than the labelled texts hold, whose number is bounded.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        restored: dict[str, set[str]] = {}
        table = costs.tolist()
        for batch in batches:
            for text, toxic in zip(texts_of(batch.column(0)), batch.column(1).to_pylist()):
                terms: set[str] = set()
                for word in {*text.split(), *(m[0] for m in SPACED.finditer(text))}:
                    if word not in restored:
                        restored[word] = terms_of(plain_words(word, table))
                    terms |= restored[word]
                counts[toxic == 1].update(terms)
        keys = list(counts[0].keys() | counts[1].keys())
        columns = {"term": pa.array(keys, pa.string())} | {n: pa.array([c[k] for k in keys], pa.int64()) for n, c in zip(("clean", "toxic"), counts)}
        yield from sliced(columns)

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy(F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic")).count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return []
    sums = labelled.select("text", "toxic").mapInArrow(run, "term string, clean long, toxic long").groupBy("term")
    sums = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS)
    share, base = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    gain = share * F.log(share / base) - (share - base)
    return [r["term"] for r in sums.where(share > 2 * base).orderBy(gain.desc(), "term").collect()]


def fit_weights(counts: list[dict[int, int]], toxic: np.ndarray, n_terms: int) -> tuple[np.ndarray, float]:
    """Logistic regression on logged counts, by gradient steps over all rows with a penalty on weights."""
    row = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    term = np.array([k for c in counts for k in c], np.int64)
    value = np.log1p(np.array([n for c in counts for n in c.values()], float))
    weights, bias = np.zeros(n_terms), float(np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6)))
    mean, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for t in range(1, 401):
        z = np.bincount(row, weights[term] * value, len(counts)) + bias
        slope = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - toxic) / len(counts)
        step = np.append(np.bincount(term, slope[row] * value, n_terms) + PENALTY * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        move = 0.05 * (mean / (1 - 0.9**t)) / ((square / (1 - 0.999**t)) ** 0.5 + 1e-9)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return weights, bias


def learn(labelled: DataFrame, counts: np.ndarray) -> Scorer:
    """Word list and weights from labelled texts (``text``, ``toxic``)."""
    terms = choose_terms(labelled, letter_costs(counts))
    # Whole listed words become likelier, so that their disguises resolve to them.
    weight = counts.sum() / 2e4
    costs = letter_costs(counts, [(t, weight) for t in terms[:200] if not t.endswith("*")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Terms(costs, {t: k for k, t in enumerate(terms)})
        for batch in batches:
            found = [words.count(text) for text in texts_of(batch.column(0))]
            yield pa.RecordBatch.from_pydict({
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int64())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int64())),
                "toxic": batch.column(1),
            })

    schema = f"terms array<long>, counts array<long>, toxic {dict(labelled.dtypes)['toxic']}"
    rows = labelled.select("text", "toxic").mapInArrow(run, schema).toPandas()
    toxic = (rows["toxic"] == 1).to_numpy(float)
    if not terms or not 0 < toxic.sum() < len(toxic):
        return Scorer(costs, [], np.zeros(0), float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))))
    weights, bias = fit_weights([dict(zip(t, c)) for t, c in zip(rows["terms"], rows["counts"])], toxic, len(terms))
    return Scorer(costs, terms, weights, bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, may_train: Column, id_col: str = "doc_id", text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Probability that each whole text is toxic.

    Words written with digits, signs, spaces or repeated letters are first
    restored: a lattice holds what each character may stand for, and a letter
    model of all texts picks the likeliest way through it.  The restored words
    are then scored by a word list learned from ``labels`` (``id_col`` and
    ``toxic``, 1 or 0; rows with null are not learned from).  ``may_train``,
    computed from ``id_col``, says which rows may be learned from; about
    ``training_rows`` of them are used, drawn by a hash of their ids.  Every
    row is scored, and empty or null texts get the score of a text without any
    listed word.  Without both kinds of labels all scores are the share of
    toxic labels.

    Returns ``id_col`` and ``score``, one row per input row.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    known = labels.where("toxic IS NOT NULL").where(may_train).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(3), id_col), F.lit(2**53)) < int(share * 2**53))
    # At most about ``training_rows`` rows, so every task can hold them.
    # Copies count once, else their rare words would pass for toxic ones.
    labelled = texts.join(F.broadcast(drawn), id_col).groupBy("text").agg(F.max("toxic").alias("toxic"))
    labelled = stored(labelled, "labelled-texts")
    model = learn(labelled, letter_counts(texts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(text) for text in texts_of(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0), "score": scores})

    return texts.mapInArrow(run, f"`{id_col}` {texts.dtypes[0][1]}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of an input folder; a fifth of them is held out from learning."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    scored = score_toxicity(read_table(spark, folder, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
