"""Passages that repeat across documents, found by windows of three lines and removed where they come again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import read_table, stored

WINDOW_LINES = 3
# Repeated lines are removed if they are so many words, or as many whole lines as a window has.
LEAST_WORDS = 25
# A line ends at a line break.  Paragraphs are cut further behind punctuation and
# words that end in r or s, unless the word before does so, too.  These places depend
# on the text around them only, so an equal passage falls into equal lines wherever
# it begins.
LINE_STARTS = r"(?<=[ \n。，！？；])(?:(?<=[rsRS.,;:!?] )(?<![rsRS.,;:!?] \S{1,40} )(?=\S)|(?<=[。，！？；])(?=\S)|(?<=\n)(?=[ \t]*+\S))"
SPACE = " \t\n\x0b\f\r"


def text_lines(text: Column) -> Column:
    """The lines of a text with the white space behind them; joined they give the text."""
    return F.split(text, LINE_STARTS)


def windows_of(source: DataFrame) -> DataFrame:
    """``id``, ``place`` (number of the first line, from 1) and ``hash`` of all windows of each text."""
    hashes = F.transform(text_lines(F.col("body")), lambda line: F.xxhash64(F.btrim(line, F.lit(SPACE))))
    starts = F.slice("lines", 1, F.greatest(F.size("lines") - (WINDOW_LINES - 1), F.lit(0)))
    window = F.transform(starts, lambda line, i: F.xxhash64(line, *[F.get("lines", i + k) for k in range(1, WINDOW_LINES)]))
    # A condition before the windows are listed would make Spark cut every text once more for it.
    windows = source.select("id", hashes.alias("lines")).select("id", F.posexplode_outer(window).alias("place", "hash"))
    return windows.where("place IS NOT NULL").withColumn("place", F.col("place") + 1)


def repeated_stretches(windows: DataFrame) -> DataFrame:
    """For each id the stretches of lines (``first``, ``last``) that windows with an earlier equal cover."""
    # Dealt by hash once, for both the count and the join with it.
    windows = windows.repartition("hash")
    earliest = windows.groupBy("hash").agg(F.min(F.struct("id", "place")).alias("earliest"), F.count("*").alias("times"))
    later = windows.join(earliest.where("times > 1").select("hash", "earliest"), "hash").where(~F.struct("id", "place").eqNullSafe(F.col("earliest")))
    # Windows of one text that touch are one stretch.
    places = later.groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    edge = F.transform("places", lambda at, k: F.struct(
        at.alias("at"), ((k == 0) | (at - F.get("places", F.greatest(k - 1, F.lit(0))) > WINDOW_LINES)).alias("opens"),
        F.coalesce(F.get("places", k + 1) - at > WINDOW_LINES, F.lit(True)).alias("closes"),
    ))
    edges = places.select("id", edge.alias("edges"))
    firsts, lasts = (F.transform(F.filter("edges", lambda e: e[side]), lambda e: e["at"]) for side in ("opens", "closes"))
    return edges.select(F.col("id").alias("cut_id"), F.zip_with(firsts, lasts, lambda first, last: F.struct(
        first.alias("first"), (last + (WINDOW_LINES - 1)).alias("last"))).alias("stretches"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that an earlier document, or an earlier place in it, already has.

    Any three consecutive lines are a window.  Of all equal windows in the table
    the first, by id and position, stays.  The lines that later ones cover are
    merged into stretches, and a stretch is removed if it holds three whole
    lines or 25 words.  Long paragraphs are cut into lines at places that the
    text itself determines, so a repeated passage is found wherever it begins;
    a few words at its ends may stay where it begins or ends inside a paragraph.
    White space around a line does not count.

    A text from which nothing is removed is returned unchanged, null and empty
    included.  Ids are expected to be unique: rows that repeat an id lose the
    passages found in any of them.  An empty table gives no rows, and other
    columns do not matter.

    Returns ``id_col``, ``text_col``, ``n_lines`` (lines as written that are not
    blank) and ``n_removed_lines`` (those of them that lost text).
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    stretches = repeated_stretches(stored(windows_of(source), "line-windows"))
    marked = source.join(stretches, F.col("id").eqNullSafe(F.col("cut_id")), "left")
    marked = marked.withColumn("lines", F.when(F.col("stretches").isNotNull(), text_lines(F.col("body"))))

    def part(first: Column, last: Column) -> Column:
        return F.slice("lines", first, F.greatest(last - first + 1, F.lit(0)))

    def breaks(lines: Column) -> Column:
        return F.size(F.filter(lines, lambda line: line.endswith("\n")))

    def is_long(s: Column) -> Column:
        own = part(s["first"], s["last"])
        whole = breaks(own) + F.when(s["last"] >= F.size("lines"), 1).otherwise(0)
        return (whole >= WINDOW_LINES) | (F.regexp_count(F.array_join(own, ""), F.lit(r"\S+")) >= LEAST_WORDS)

    found = marked.withColumn("gone", F.filter("stretches", is_long)).withColumn("is_cut", F.coalesce(F.size("gone") > 0, F.lit(False)))
    # What stays lies between the end of each stretch and the beginning of the next.
    starts = F.concat(F.array(F.lit(1)), F.transform("gone", lambda s: s["last"] + 1))
    ends = F.concat(F.transform("gone", lambda s: s["first"] - 1), F.array(F.size("lines")))
    kept = F.array_join(F.flatten(F.zip_with(starts, ends, part)), "")
    # Numbers of the written lines that each stretch touches.
    touched = F.transform("gone", lambda s: F.sequence(breaks(part(F.lit(1), s["first"] - 1)), breaks(part(F.lit(1), s["last"] - 1))))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("is_cut"), kept).otherwise(F.col("body")).alias(text_col),
        F.coalesce(F.regexp_count("body", F.lit(r"(?m)^[ \t]*+\S")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("is_cut"), F.size(F.array_distinct(F.flatten(touched)))).otherwise(0).cast("long").alias("n_removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of an input folder without passages that repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
