"""Mixing sources to target weights by budgets that run down a tree of sources."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.common import join_same, read_table, stored
from loadlens.operators.joins import bounded_broadcast

LEVELS = ("domain", "lang", "source")
# Target shares of the languages; a language that is not listed weighs OTHER_WEIGHT.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_WEIGHT = 0.05
# Tokens to select, as a share of all there are, and how often a text may be used.
BUDGET_SHARE = 0.5
MAX_EPOCHS = 4
SEED = 17
# Parts of a source's order whose token sums are added up before the exact cut.
ORDER_BITS = 12


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Weight of a row's value at one level; 1 where the level has no weights."""
    if level not in weights:
        return F.lit(1.0)
    result = F.lit(float(weights[level].get("*", 0.0)))
    for value, weight in weights[level].items():
        if value != "*":
            result = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(result)
    return result


def _share_out(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's budget among its children by weight, none above its capacity.

    What a full child cannot take goes to its siblings by their weights.
    ``children`` has ``parent_budget``, ``weight`` and ``capacity``; the result
    replaces ``parent_budget`` by ``budget``.
    """
    group = Window.partitionBy(*parent, F.lit(0))
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0)
    ordered = group.orderBy(ratio, F.col("child"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    # Children in order of capacity per weight: those before the level are filled.
    full = F.col("capacity") * F.sum("weight").over(onwards) <= left * F.col("weight")
    marked = children.withColumn("full", full)
    taken = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(group)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
    fair = (F.col("parent_budget") - taken) * F.col("weight") / F.when(open_weight > 0, open_weight)
    budget = F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(
        F.least(F.coalesce(fair, F.lit(0.0)), F.col("capacity").cast("double"))
    )
    return marked.withColumn("budget", budget).drop("full", "parent_budget")


def _full_use(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """The smallest ``budget`` of the root with which every leaf that has ``capacity`` gets all its ``tokens``."""
    nodes = leaves.withColumn("need", F.when(F.col("capacity") > 0, F.col("tokens")).otherwise(0).cast("double"))
    for depth in range(len(levels), 0, -1):
        parent = list(levels[: depth - 1])
        nodes = nodes.withColumn("weight", _weight(levels[depth - 1], weights))
        ratio = F.when(F.col("weight") > 0, F.col("need") / F.col("weight")).otherwise(0)
        nodes = nodes.withColumn("most", F.max(ratio).over(Window.partitionBy(*parent, F.lit(0)))).groupBy(*parent).agg(
            F.sum(F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("most"))).alias("need"),
            F.sum("capacity").alias("capacity"))
    return nodes.select(F.coalesce("need", F.lit(0.0)).alias("budget"))


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float | None,
    budget_share: float | None, max_epochs: int,
) -> DataFrame:
    """Token budget of every leaf of the tree.

    ``supply`` has one row per leaf with its ``tokens``.  The budget starts at
    the root and runs down level by level.  A node's capacity is what its
    leaves can give, so a shortage is first made good by siblings and reaches
    the ancestors only where all of them are used up.
    """
    usable = functools.reduce(lambda a, b: a & b, [_weight(level, weights) > 0 for level in levels])
    leaves = supply.withColumn("capacity", F.when(usable, F.col("tokens") * max_epochs).otherwise(0))
    if total is None and budget_share is None:
        nodes = _full_use(leaves, levels, weights)
    else:
        wanted = F.lit(float(total)) if total is not None else F.sum("tokens") * budget_share
        nodes = leaves.agg(F.least(F.coalesce(wanted, F.lit(0.0)), F.sum("capacity").cast("double")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        children = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        children = children.withColumn("weight", _weight(path[-1], weights)).withColumn("child", F.col(path[-1]))
        above = nodes.withColumnRenamed("budget", "parent_budget")
        nodes = _share_out(join_same(children, above, parent), parent).select(*path, "budget")
    return join_same(supply, nodes, levels)


def mix(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    levels: Sequence[str] = LEVELS,
    token_count: Column | None = None,
    total: float | None = None,
    budget_share: float | None = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
) -> DataFrame:
    """Select documents so that their tokens follow target weights.

    ``levels`` are the columns of the tree from its root, ``weights`` gives a
    weight per value of a level (``"*"`` for those not listed, else 0; a level
    that is missing weighs all values alike).  ``total`` is the number of
    tokens to select, or ``budget_share`` of all there are; if both are None, it is
    the smallest number with which every document is used.

    In every epoch a leaf's documents stand in an order drawn from the seed.
    A leaf gives whole epochs while its budget lasts, then the prefix of the
    next one in which the budget is reached.  That prefix is a limit on a
    document's drawn number, so the documents themselves are never sorted or
    shuffled.  The order depends on ids only; rows that repeat an id stand
    together and are taken together.

    Null is a value of its own at each level.  Documents without text have no
    tokens and are in every prefix of their leaf; leaves without tokens and an
    empty table give no rows.  Returns the rows of ``docs`` with ``epoch``
    (from 0), one per use; an input column of that name is replaced.
    """
    count = F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    slim = stored(docs.select(*levels, F.col(id_col).alias("id"), F.coalesce(count, F.lit(0)).cast("long").alias("n")), "token-counts")
    supply = stored(slim.groupBy(*levels).agg(F.sum("n").alias("tokens")), "token-supply")
    budgets = leaf_budgets(supply, levels, weights, total, budget_share, max_epochs).where("tokens > 0 AND budget > 0")
    rest = F.col("budget") - F.col("whole") * F.col("tokens")
    plan = budgets.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn(
        "rest", F.when(rest > F.col("budget") * 1e-9, rest).otherwise(0.0)
    )
    plan = stored(plan.select(*levels, "whole", "rest"), "leaf-budgets")

    def drawn(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("id"))

    def planned(rows: DataFrame, leaves: DataFrame) -> DataFrame:
        return join_same(rows, bounded_broadcast(leaves), levels)

    # Token sums by part of the order find the part in which each budget ends;
    # only that part is then added up document by document.
    keyed = planned(slim, plan.where("rest > 0")).withColumn("key", drawn(F.col("whole")))
    keyed = keyed.withColumn("part", F.shiftright("key", 64 - ORDER_BITS))
    parts = keyed.groupBy(*levels, "part", "rest").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*levels).orderBy("part"))
    last = parts.withColumn("before", upto - F.col("n")).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
    last = last.select(*levels, F.col("part").alias("last_part"), "before")
    inside = planned(keyed, last).where("part = last_part")
    running = F.sum("n").over(Window.partitionBy(*levels).orderBy("key")) + F.col("before")
    cuts = inside.withColumn("reached", running >= F.col("rest")).where("reached").groupBy(*levels).agg(F.min("key").alias("cut"))

    limits = join_same(plan.select(*levels, "whole"), cuts, levels, "left")
    # The rows travel as one column, so their names cannot clash with those used here.
    packed = docs.drop("epoch").select(F.struct("*").alias("row"), *levels, F.col(id_col).alias("id"))
    rows = planned(packed, limits)
    uses = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole"))))
    chosen = uses.where((F.col("epoch") < F.col("whole")) | (drawn(F.col("whole")) <= F.col("cut")))
    return chosen.select("row.*", F.col("epoch").cast("int").alias("epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the family of their source (``news12`` belongs to ``news``) as domain."""
    return docs.withColumn("domain", F.regexp_replace("source", r"\d+$", ""))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of an input folder to use, and in which epochs, for the language weights."""
    docs = with_domain(read_table(spark, folder, "documents"))
    words = F.regexp_count("text", F.lit(r"\S+"))
    chosen = mix(docs, {"lang": LANGUAGE_WEIGHTS | {"*": OTHER_WEIGHT}}, token_count=words)
    return chosen.select("doc_id", *LEVELS, "epoch")
