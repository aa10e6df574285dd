"""Mixing with odd tables: clashing names, repeated rows, nulls and no rows."""

import collections

import corpus_pipeline
from loadlens.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, id string, whole string, cut long, epoch string, budget string, row string"


def test_columns_keep_their_values(spark):
    rows = [(k // 2, "one two" if k % 3 else None, "en" if k % 2 else None, "web", f"i{k}", "w", k, "e", "b", "r") for k in range(40)]
    table = spark.createDataFrame(rows, DOCS)
    chosen = mixing.mix(table, {}, ["lang", "source"], budget_share=1.0, max_epochs=1)
    assert chosen.columns == [*[c for c in table.columns if c != "epoch"], "epoch"]
    assert sorted(map(repr, chosen.drop("epoch").collect())) == sorted(map(repr, table.drop("epoch").collect()))
    assert mixing.mix(table.limit(0), {}, ["lang", "source"]).count() == 0


def test_pipeline_mix_repeats_rare_languages_and_leaves_nothing_out(spark, scratch):
    rows = [(k, "one two three four", "en" if k < 120 else "de") for k in range(140)] + [(200, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'web' AS source")
    uses = [r["doc_id"] for r in corpus_pipeline.mix_languages(spark, docs, scratch).collect()]
    assert set(uses) == {r[0] for r in rows}
    by_lang = collections.Counter("en" if k < 120 else "de" for k in uses if k < 200)
    # English weighs twice as much as German, so 120 uses of English texts go with 60 of German ones.
    assert by_lang == {"en": 120, "de": 60}


def test_rare_languages_are_repeated_a_few_times_at_most(spark, scratch):
    rows = [(k, "one two", "en" if k else "fr", "web") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    uses = collections.Counter(r["doc_id"] for r in corpus_pipeline.mix_languages(spark, docs, scratch).collect())
    assert uses == {0: mixing.MAX_EPOCHS} | dict.fromkeys(range(1, 100), 1)
