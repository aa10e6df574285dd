"""Verdicts on page addresses: rules for hosts and paths, else a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table

# Verdicts by host and start of the path; the longest rule that fits an address decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Terms of which a single one marks an address as pornography, gambling or pill trade.
STRICT_TERMS = (
    "camgirl", "camgirls", "casino", "casinos", "escorts", "hentai", "milf", "porn", "porno", "pornstar",
    "sexcam", "sexcams", "viagra", "cialis", "xxx",
)
# Terms that clean addresses use, too; only several different ones count.
SOFT_TERMS = (
    "adult", "bet", "bets", "betting", "bonus", "cheap", "erotic", "free", "gambling", "girls", "hot", "jackpot",
    "live", "loan", "loans", "naked", "nude", "pills", "poker", "roulette", "sex", "sexy", "slots", "teen", "webcam", "win",
)
# Soft terms that weigh as much as a strict one.
SOFT_HITS = 2

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
VERDICT = "host string, path string, rule string, verdict string"


class Vocabulary:
    """Finds whole terms of two weights in an address."""

    def __init__(self, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int):
        self.limit = soft_hits
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_hits, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rejects(self, address: str) -> bool:
        """Whether one strict or several different soft terms stand between characters that are no letters."""
        text = unquote(address).lower()
        weights = {}
        for end, (term, weight) in self.terms.iter(text) if len(self.terms) else ():
            start = end + 1 - len(term)
            if not text[start - 1 : start].isalpha() and not text[end + 1 : end + 2].isalpha():
                weights[term] = weight
                if sum(weights.values()) >= self.limit:
                    return True
        return False


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path of an address; both empty where it has no ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


def fitting_rule(host: str, path: str, rules: Mapping[str, list[tuple[str, str]]]) -> str | None:
    """The longest rule for the host or a domain above it whose path begins the path; the longer host wins a tie."""
    best = None
    while host:
        for start, rule in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(rule) > len(best)):
                best = rule
        host = host.partition(".")[2]
    return best


def url_verdict(
    rules: Mapping[str, str] = RULES, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS
) -> Callable[[Column], Column]:
    """A function that turns a column of addresses into ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps a host with the start of a path, such as ``example.com/en/``,
    to ``allow`` or ``block``.  A rule holds for its host and all subdomains.
    Where none fits, ``rule`` is null and the vocabulary decides: an address is
    blocked for one strict term or ``soft_hits`` different soft ones.  Terms
    count only as whole words, in any case and also percent-encoded, anywhere
    behind the ``://``.  Null and empty addresses are allowed.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host.lower(), []).append((slash + path, rule))

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(tuple(strict), tuple(soft), soft_hits)
        for urls in batches:
            rows = []
            for url in urls:
                host, path = split_address(url)
                rule = fitting_rule(host, path, by_host)
                if rule is not None:
                    verdict = rules[rule]
                else:
                    verdict = "block" if url and vocabulary.rejects(url.split("://", 1)[-1]) else "allow"
                rows.append((host, path, rule, verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return judge


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col`` with host, path, rule and verdict of each row's address.

    Every row is judged by itself, so repeated rows stay repeated, other columns
    do not matter and an empty table gives no rows.
    """
    judged = pages.select(F.col(id_col), url_verdict()(F.col(url_col)).alias("judged"))
    return judged.select(id_col, "judged.*")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page of an input folder."""
    return judge_urls(read_table(spark, folder, "pages"))
