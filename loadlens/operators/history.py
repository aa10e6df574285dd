"""What changed along the builds of a job: latency distributions, regressions and failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import config
from loadlens.functions.spelling import plain_spelling
from loadlens.operators import compare as C
from loadlens.operators.samples import with_time


def previous_builds(ranks: DataFrame) -> DataFrame:
    """Each build with the next older one of its job; the first build of a job has none."""
    older = F.lead("build_id").over(Window.partitionBy("job_name").orderBy("build_rank"))
    return ranks.select("build_id", older.alias("previous_build_id")).where("previous_build_id IS NOT NULL")


def with_previous(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of each build (``own`` 1) and of the one before it (``own`` 0), with the columns of their pair.

    ``pairs`` has ``build_id`` and ``previous_build_id``; the first is called ``of`` in the result.
    """
    more = [c for c in pairs.columns if c != "build_id"]
    sides = pairs.select("build_id", F.col("build_id").alias("of"), *more, F.lit(1).alias("own")).union(
        pairs.select("previous_build_id", "build_id", *more, F.lit(0)))
    return rows.join(sides, "build_id").drop("build_id")


def distribution_shift(valid: DataFrame, ranks: DataFrame) -> DataFrame:
    """How far each label's latency distribution moved since the previous build.

    ``slower_by`` is the greatest lead of the previous build's cumulative share
    over this build's at any latency, ``faster_by`` the greatest lead the other
    way (two-sided Kolmogorov-Smirnov distances).  Both are 0 for equal
    distributions.  Only latencies that are not null count, and only labels
    that have some in both builds.

    Samples are counted by latency first, so the histograms that are merged
    hold one row for each distinct latency, however many samples there are.
    """
    counts = valid.where("elapsed_ms IS NOT NULL").groupBy("build_id", "label", "elapsed_ms").agg(F.count("*").alias("cnt"))
    merged = with_previous(counts, previous_builds(ranks)).groupBy("of", "previous_build_id", "label", "elapsed_ms").agg(
        F.sum(F.col("cnt") * F.col("own")).alias("new"), F.sum(F.col("cnt") * (1 - F.col("own"))).alias("old"))

    label = Window.partitionBy("of", "previous_build_id", "label").orderBy("elapsed_ms")
    upto = label.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = label.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = merged.select(
        "of", "previous_build_id", "label", F.sum("new").over(whole).alias("n"), F.sum("old").over(whole).alias("previous_n"),
        F.sum("new").over(upto).alias("new_upto"), F.sum("old").over(upto).alias("old_upto"),
    ).where("n > 0 AND previous_n > 0")
    lead = F.col("old_upto") / F.col("previous_n") - F.col("new_upto") / F.col("n")
    return shares.groupBy(F.col("of").alias("build_id"), "previous_build_id", "label").agg(
        F.max("n").alias("n"), F.max("previous_n").alias("previous_n"), F.max(lead).alias("slower_by"), F.max(-lead + F.lit(0.0)).alias("faster_by"))


def regression_onset(summary: DataFrame, ranks: DataFrame, pct: float = config.REGRESSION_PCT,
                     floor_ms: float = config.LATENCY_FLOOR_MS) -> DataFrame:
    """For each label and metric that got worse in a job's current build, where that began.

    ``last_good_build`` is the newest build against which the current one has
    regressed, ``first_bad_build`` the next one that has a value for the label;
    builds without the label are passed over.  ``change`` is the current
    build's value minus that of the last good build.
    """
    diffs = C.compare_builds(summary, ranks)
    floors = {"mean": floor_ms, "median": floor_ms, "error_pct": config.ERROR_FLOOR_PCT}

    def metrics(change: dict[str, tuple[Column, ...]]) -> Column:
        return F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(column).alias("value"), *change[m]) for m, column in C.METRICS.items()]))

    older = diffs.select("job_name", "build_id", "label", metrics({
        m: (F.col(f"{m}_diff").alias("change"), C.verdict(f"{m}_diff", column, floors[m], pct).alias("verdict")) for m, column in C.METRICS.items()
    }).alias("m"))
    current = summary.join(ranks.where("build_rank = 0").select("build_id", "job_name"), "build_id").select(
        "job_name", "build_id", "label", metrics({m: (F.lit(None).cast("double").alias("change"), F.lit("current").alias("verdict")) for m in C.METRICS}).alias("m"))
    line = older.union(current).select("job_name", "build_id", "label", "m.*").where("value IS NOT NULL").join(
        ranks.select("build_id", "build_rank"), "build_id")

    history = Window.partitionBy("job_name", "label", "metric").orderBy(F.desc("build_rank"))
    newer = line.withColumn("first_bad_build", F.lead("build_id").over(history)).where("verdict = 'regressed'")
    last = newer.groupBy("job_name", "label", "metric").agg(
        F.min_by(F.struct(F.col("build_id").alias("last_good_build"), "first_bad_build", "change"), "build_rank").alias("found"))
    return last.join(ranks.where("build_rank = 0").select("job_name", "build_id"), "job_name").select(
        "job_name", "build_id", "label", "metric", "found.*")


def failure_kinds(valid: DataFrame, ranks: DataFrame) -> DataFrame:
    """Kinds of failure of each build, and the first build of the job that has each.

    A kind is a response code with a message in which every run of digits is
    one ``#``.  Null is a value of its own in both, apart from empty text.
    """
    failed = with_time(valid.where(~F.col("success")))
    kind = ["response_code", "message_pattern"]
    pattern = F.regexp_replace("failure_message", "[0-9]+", "#").alias("message_pattern")
    # Counted by label first, so a build with one frequent failure is still spread over tasks.
    by_label = failed.groupBy("build_id", "response_code", pattern, "label").agg(F.count("*").alias("cnt"), F.min("ts").alias("seen"))
    found = by_label.groupBy("build_id", *kind).agg(
        F.sum("cnt").alias("failures"), F.count("*").alias("labels"), F.min("seen").alias("first_seen"))
    oldest = Window.partitionBy("job_name", *kind).orderBy(F.desc("build_rank"))
    placed = found.join(ranks, "build_id").withColumn("first_build", F.first("build_id").over(oldest))
    return placed.select("job_name", "build_id", *kind, "failures", "labels", "first_seen", "first_build",
                         (F.col("first_build") == F.col("build_id")).alias("is_new"))


def latency_change_parts(valid: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each label added to the change of a build's mean latency since the previous build.

    ``slower_ms`` comes from the label's own requests having become slower,
    ``mix_ms`` from its share of all requests having changed.  Both, added up over the
    labels, give the change of the overall mean.  Only latencies that are not null
    count, and a build without any is compared with none.
    """
    total = F.sum(F.col("elapsed_ms").cast("decimal(19,0)"))
    sums = valid.where("elapsed_ms IS NOT NULL").groupBy("build_id", "label").agg(F.count("*").alias("n"), total.alias("ms"))
    builds = sums.groupBy("build_id").agg(F.sum("n").alias("all_n"), (F.sum("ms").cast("double") / F.sum("n")).alias("all_mean"))
    pairs = previous_builds(ranks).join(builds, "build_id").join(
        builds.toDF("previous_build_id", "previous_all_n", "previous_all_mean"), "previous_build_id")
    own = F.col("own") == 1
    merged = with_previous(sums, pairs).groupBy("of", *[c for c in pairs.columns if c != "build_id"], "label").agg(
        F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)).alias("n"), F.coalesce(F.max(F.when(~own, F.col("n"))), F.lit(0)).alias("previous_n"),
        F.max(F.when(own, F.col("ms"))).cast("double").alias("ms"), F.max(F.when(~own, F.col("ms"))).cast("double").alias("previous_ms"))
    share, previous_share = F.col("n") / F.col("all_n"), F.col("previous_n") / F.col("previous_all_n")
    mean, previous_mean = F.try_divide("ms", "n"), F.try_divide("previous_ms", "previous_n")
    # A label that only one of the builds has did not become slower.
    mean, previous_mean = F.coalesce(mean, previous_mean), F.coalesce(previous_mean, mean)
    middle = (F.col("all_mean") + F.col("previous_all_mean")) / 2
    return merged.select(
        F.col("of").alias("build_id"), "previous_build_id", "label", "n", "previous_n",
        ((share + previous_share) / 2 * (mean - previous_mean)).alias("slower_ms"),
        ((share - previous_share) * ((mean + previous_mean) / 2 - middle)).alias("mix_ms"))


def label_changes(labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """Labels (``build_id``, ``label``, ``n_rows``) that only one of a build and its previous build has.

    ``other_spelling`` names a label that went as this one came, or the other way
    round, and differs from it in case, white space or Unicode form only.  Builds
    without labels are compared with none.
    """
    builds = labels.groupBy("build_id").agg(F.sum("n_rows").alias("rows")).select("build_id")
    pairs = previous_builds(ranks).join(builds, "build_id", "left_semi").join(
        builds.toDF("previous_build_id"), "previous_build_id", "left_semi").select("build_id", "previous_build_id")
    merged = with_previous(labels.select("build_id", "label", "n_rows"), pairs).groupBy("of", "previous_build_id", "label").agg(
        F.sum("n_rows").alias("requests"), F.min("own").alias("own"), F.count("*").alias("builds"))
    changed = merged.where("builds = 1").withColumn("spelling", plain_spelling("label"))
    alike = Window.partitionBy("of", "spelling")
    added = F.col("own") == 1
    first_added, first_removed = F.min(F.when(added, F.col("label"))).over(alike), F.min(F.when(~added, F.col("label"))).over(alike)
    return changed.select(
        F.col("of").alias("build_id"), "previous_build_id", "label", F.when(added, "added").otherwise("removed").alias("change"), "requests",
        F.when(added, first_removed).otherwise(first_added).alias("other_spelling"))


def setting_changes(settings: DataFrame, known: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run settings (``build_id``, ``name``, ``values``) that differ from those of the previous build.

    Only builds in ``known`` (``build_id``) are compared, each with the next older one of
    them in its job; the settings of the others are not known.
    """
    pairs = previous_builds(ranks.join(known, "build_id", "left_semi"))
    own = F.col("own") == 1
    merged = with_previous(settings, pairs).groupBy("of", "previous_build_id", "name").agg(
        F.max(F.when(~own, F.col("values"))).alias("old_values"), F.max(F.when(own, F.col("values"))).alias("new_values"))
    change = F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed").otherwise("changed")
    return merged.where(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(
        F.col("of").alias("build_id"), "previous_build_id", "name", change.alias("change"), "old_values", "new_values")
