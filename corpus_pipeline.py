"""From raw documents to token ids: filter, remove copies, mix and encode.

``run`` applies the stages to the ``documents`` table of an input folder.  Each
stage reads what the one before it wrote to the shared checkpoint folder, so a
lost executor never costs more than the running stage.  Rows keep all their
columns up to the last stage; columns beyond those of ``documents`` are allowed.

A text that is null or empty is scored, compared and encoded like any other; it
has no words, so the mix keeps it with its language.  Rows that repeat an id are
kept or dropped together.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.byte_pairs import encode_and_check, read_definition
from loadlens.llm.common import read_table, stored
from loadlens.llm.copies import find_copies
from loadlens.llm.mixing import LANGUAGE_WEIGHTS, LEVELS, MAX_EPOCHS, OTHER_WEIGHT, mix, with_domain
from loadlens.llm.quality import KEEP_SCORE, learn_quality, quality_score
from loadlens.llm.similar import find_similar


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is listed; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the quality model accepts; all of them where too few are labelled for a model."""
    net = learn_quality(docs, read_table(spark, folder, "labels").where("quality = 1"))
    if net is None:
        return docs
    return docs.where(quality_score(net, F.col("text")) >= KEEP_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text that differs in white space at most."""
    return _without(docs, find_copies(docs).where("NOT kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest id of each group of similar documents."""
    return _without(docs, find_similar(docs).where("component_id != doc_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str, share: float | None = None) -> DataFrame:
    """Documents in the proportions of the language weights, one row for each use (``epoch``, from 0).

    By default every document is used, and those of languages that have less than their weight are used
    again, up to ``MAX_EPOCHS`` times in all.  With ``share``, that share of all words is chosen instead and
    none is used twice.  Languages without any words are left out.
    """
    weights = {"lang": LANGUAGE_WEIGHTS | {"*": OTHER_WEIGHT}}
    if share is None:
        mixed = mix(docs, weights, ["lang"], budget_share=None, max_epochs=MAX_EPOCHS)
    else:
        mixed = mix(with_domain(docs), weights, LEVELS, budget_share=share, max_epochs=1)
    return mixed.select(*docs.drop("epoch").columns, "epoch")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each use of a text, with the digest of the text that they decode to."""
    encoded = encode_and_check(docs.select(F.struct("doc_id", "epoch").alias("use"), "text"), read_definition(), "use")
    return encoded.select("use.doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "text_sha256", "use.epoch")


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("language mix", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str, mix_share: float | None = None) -> DataFrame:
    """Token ids of the documents of an input folder that pass all stages.

    ``mix_share`` is the share of words that the language mix selects; by default it uses
    all of them and repeats the rarer languages.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        options = {"share": mix_share} if stage is mix_languages else {}
        docs = stored(stage(spark, docs, folder, **options), name.replace(" ", "-"))
    return docs
