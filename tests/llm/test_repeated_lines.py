"""Repeated passages against a plain walk over all windows, odd rows included."""

import random
import re

import regex

from loadlens.llm import repeated_lines as R

DOCS = "doc_id long, text string, lines string, places string"
WORDS = "river stone windows garden, paper silver morning letters bridge. winter market candle forest harbour music engine".split()


def prose(seed, n):
    random.seed(seed)
    return " ".join(random.choice(WORDS) + random.choice(WORDS) for _ in range(n))


def brute_force(rows):
    """Each text without later stretches, by looking every window up in a list of all before."""
    lines = {i: regex.split(R.LINE_STARTS, text) if text else [] for i, text in rows}
    seen, kept = set(), {}
    for i in sorted(lines):
        own, gone = lines[i], set()
        for k in range(len(own) - 2):
            window = tuple(line.strip(R.SPACE) for line in own[k : k + 3])
            if window in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(window)
        stretch, left = [], []
        for k in range(len(own) + 1):
            if k in gone:
                stretch.append(k)
                continue
            text = "".join(own[j] for j in stretch)
            whole = text.count("\n") + (k == len(own) and not text.endswith("\n")) if stretch else 0
            if whole < 3 and len(text.split()) < 25:
                left.append(text)
            left += own[k : k + 1]
            stretch = []
        kept[i] = "".join(left)
    return kept


def test_matches_a_walk_over_all_windows(spark):
    passages = [prose(k, 55) for k in range(8)] + ["Dear all\nsee below\nthank you\n", "one two\n\nthree four\nfive six\nseven\n"]
    rows = []
    for i in range(60):
        random.seed(1000 + i)
        parts = [random.choice(passages) if random.random() < 0.5 else prose(2000 + 9 * i + k, random.randrange(30)) for k in range(5)]
        rows.append((i, random.choice(["\n", " "]).join(parts)))
    rows += [(60, ""), (61, " \n \n"), (62, "a\n" * 2000), (63, rows[3][1])]
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in [*rows, (64, None)]], DOCS)
    found = {r["doc_id"]: r["text"] for r in R.remove_repeated_lines(table).collect()}
    assert found.pop(64) is None and found == brute_force(rows)
    assert found[63] == ""


def test_repeated_whole_lines_vanish_completely(spark):
    lines = "".join(prose(k, 20) + "\n" for k in range(3))
    rows = [(1, "begin\n" + lines + "end"), (2, "other start\n" + lines + "other end"), (2, "a row that repeats an id")]
    found = R.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_removed_lines"]) for r in found) == [
        (1, rows[0][1], 5, 0), (2, rows[2][1], 1, 0), (2, "other start\nother end", 5, 3)]


def test_short_common_phrases_stay(spark):
    rows = [(i, f"{prose(i, 30)} in terms of numbers, letters, and so on. {prose(90 + i, 30)}") for i in range(5)]
    found = R.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["text"]) for r in found.collect()) == rows
    assert R.remove_repeated_lines(found.limit(0)).count() == 0


def test_windows_are_shuffled_once(spark):
    rows = [(i, f"{prose(i, 30)}\n{prose(99, 60)}") for i in range(5)]
    found = R.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Join as over large tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    run = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"\+- Exchange hashpartitioning\(hash", run)) == 1
