"""Main text of made-up pages with unusual structure, odd names and broken markup."""

import time

import pytest
from pyspark.sql import functions as F

from loadlens.llm.main_text import extract_pages, main_text

LONG = ("A long sentence, with marks, that goes on; and on, until it ends. " * 8).strip()
ARTICLE = f"<article><h1>Title</h1><p>{LONG}<p>{LONG}</article>"
PLAIN = ["Title", LONG, LONG]


def page(inner, attributes=""):
    return f"<html><head><title>Tab</title></head><body {attributes}><nav><a href=x>Home</a></nav>{inner}<footer>End, all.</footer></body></html>"


@pytest.mark.parametrize(
    "source, expected",
    [
        (page(ARTICLE, 'class="single no-sidebar"'), PLAIN),
        (page(ARTICLE, "class=header-fixed"), PLAIN),
        (page(f'<div class="header-fixed"><h1>Title</h1><p>{LONG}</div>'), ["Title", LONG]),
        (page(ARTICLE.replace("<article", '<article class="post tags-news"')), PLAIN),
        (page(f"<form>{ARTICLE}<input></form>"), PLAIN),
        (page(f"<form><div><h2>Title</h2><p>{LONG}</div></form>"), ["Title", LONG]),
        (page(ARTICLE.replace("</article>", "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul></article>")), PLAIN + ["One", "Two"]),
        (page(ARTICLE.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>")), PLAIN),
        (page(f"{ARTICLE}<section class=comments><article class=comment-body><p>{LONG * 9}</article></section>"), PLAIN),
        (page(f"<div><h1>Title</h1></div><div><a href=x>Menu</a></div><div><p>{LONG}<div>Short</div></div>"), ["Title", LONG, "Short"]),
        (f"<p>{LONG}</p><a href='unfinished", [LONG]),
        ("<nav>Menu, only.</nav>", [""]),
    ],
)
def test_articles_stay_whole(source, expected):
    assert main_text(source).split("\n") == expected


@pytest.mark.parametrize("part", ['<b x="', "<!", "<b></i>", "<div>", "<b \"'>'", "<i><div></i>", "<li><p>", "</script"])
def test_long_broken_pages_are_read_in_linear_time(part):
    start = time.monotonic()
    main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 60


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, page(ARTICLE)), (1, page(ARTICLE)), (None, None)], "page_id long, html string")
    pages = pages.withColumn("n_chars", F.lit("old")).withColumn("region", F.lit("x"))
    found = extract_pages(pages)
    assert [r["n_chars"] for r in found.orderBy("page_id").collect()] == [0] + [len("\n".join(PLAIN))] * 2
    assert found.where("region = 'x'").count() == 3 and extract_pages(pages.limit(0)).count() == 0
