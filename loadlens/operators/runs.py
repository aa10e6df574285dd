"""What happened during a build's run: outages, steps in latency and requests in flight.

Each question needs running totals over the samples of a build or label in time
order.  They are built in two steps: within blocks of time first, then over one
or two rows per block.  So a label or build that holds a large share of all
samples is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions import quantiles as Q
from loadlens.functions.scalar import bucket_start_ms, instant
from loadlens.operators.joins import bounded_broadcast, by_label_number, dealt

BLOCK_MS = 600_000
LABEL = ["build_id", "label"]


def _block() -> Column:
    return F.expr(f"epoch_ms div {BLOCK_MS}").alias("block")


def _sum_before(column: str, keys: list[str], order: str) -> Column:
    """Sum of ``column`` over the earlier rows of the same keys; 0 for the first."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


@by_label_number
def outages(valid: DataFrame) -> DataFrame:
    """Stretches of time in which every request of a label failed.

    A moment is down when all samples recorded at it failed; an outage is an
    unbroken run of at least two such moments.  ``recovered_ms`` is the next
    moment at which a request passed, null if there is none.  Samples without an
    outcome do not count.
    """
    # Hardly any samples share a moment, so they are dealt by block at once, not counted before.
    judged = valid.where("success IS NOT NULL").select(*LABEL, _block(), "epoch_ms", "success")
    moments = dealt(judged, *LABEL, "block").groupBy(*LABEL, "block", "epoch_ms").agg(
        F.bool_or("success").cast("int").alias("up"), F.count_if(~F.col("success")).alias("failures"))
    # A stretch is a run of down moments and the one that ends it, if its block has that.
    in_block = moments.withColumn("stretch", _sum_before("up", [*LABEL, "block"], "epoch_ms"))
    down, up = F.col("up") == 0, F.col("up") == 1
    stretches = in_block.groupBy(*LABEL, "block", "stretch").agg(
        F.min(F.when(down, F.col("epoch_ms"))).alias("started_ms"), F.max(F.when(down, F.col("epoch_ms"))).alias("last_failure_ms"),
        F.min(F.when(up, F.col("epoch_ms"))).alias("recovered_ms"), F.sum(F.when(down, F.col("failures"))).alias("failures"),
        F.count_if(down).alias("moments"))

    # Only a block's first stretch, and its last if still open, can go on in another block.
    # The others stay with their block, so a label with many outages is spread over tasks.
    whole = (F.col("stretch") > 0) & F.col("recovered_ms").isNotNull()
    parts = stretches.where(~whole | (F.col("moments") > 1)).withColumn("own_block", F.when(whole, F.col("block")))
    place = Window.partitionBy(*LABEL, "own_block").orderBy("block", "stretch")
    begins = (F.col("stretch") > 0) | F.lag("recovered_ms").over(place).isNotNull()
    parts = parts.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    parts = parts.withColumn("outage", F.sum("begins").over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = parts.groupBy(*LABEL, "own_block", "outage").agg(
        F.min("started_ms").alias("started_ms"), F.max("last_failure_ms").alias("last_failure_ms"),
        F.min("recovered_ms").alias("recovered_ms"), F.sum("failures").alias("failures"), F.sum("moments").alias("moments"))
    return joined.where("moments > 1").select(*LABEL, "started_ms", "last_failure_ms", "recovered_ms", "failures")


@by_label_number
def latency_steps(valid: DataFrame) -> DataFrame:
    """The moment at which each label's latency changed most during a run (Pettitt's test).

    A moment splits the samples into those before it and the rest.  Its weight is
    the number of pairs across the split whose later request is slower, less those
    whose later one is faster; the greatest weight of either sign wins, then the
    earliest moment.  ``shift`` is the weight as a share of all pairs, and
    ``chance`` the approximate probability of one as great without any change.
    Labels whose weights are all 0 have no row.

    A sample's part in the weight depends on its rank among all latencies only, so
    the weights are running totals over time.  They are whole numbers that hold for
    up to four billion samples of a label in one build.
    """
    timed = valid.where("elapsed_ms IS NOT NULL").select(*LABEL, "elapsed_ms", "epoch_ms")
    values = timed.groupBy(*LABEL, "elapsed_ms").agg(F.count("*").alias("cnt"))
    # How many samples of the label are slower than this latency, less those that are faster.
    slower = F.col("_k") - F.col("_hi") - F.col("_lo")
    ranked = Q.histogram_positions(values, LABEL, "elapsed_ms", "cnt").select(*LABEL, "elapsed_ms", slower.alias("slower"))
    # Hardly any samples share a moment, so they are dealt by block at once, not added up before.
    parts = timed.join(ranked, [*LABEL, "elapsed_ms"]).select(*LABEL, _block(), "epoch_ms", "slower")
    moments = dealt(parts, *LABEL, "block", count=timed.count()).groupBy(*LABEL, "block", "epoch_ms").agg(F.sum("slower").alias("part"))

    in_block = moments.withColumn("weight", _sum_before("part", [*LABEL, "block"], "epoch_ms"))
    highest, lowest = F.struct(-F.col("weight"), "epoch_ms"), F.struct("weight", "epoch_ms")
    found = F.struct("weight", "epoch_ms")
    blocks = in_block.groupBy(*LABEL, "block").agg(
        F.sum("part").alias("part"), F.array(F.min_by(found, highest), F.min_by(found, lowest)).alias("found"))
    splits = blocks.withColumn("before", _sum_before("part", LABEL, "block")).select(*LABEL, "before", F.inline("found")).select(
        *LABEL, (F.col("before") + F.col("weight")).alias("weight"), "epoch_ms")
    best = splits.groupBy(*LABEL).agg(F.min_by(found, F.struct(-F.abs("weight"), "epoch_ms")).alias("best")).where("best.weight <> 0")
    best = bounded_broadcast(best.select(*LABEL, F.col("best.weight").cast("double").alias("weight"), F.col("best.epoch_ms").alias("changed_at_ms")))

    side = [*LABEL, "changed_at_ms", "weight", "later"]
    sides = timed.join(best, LABEL).withColumn("later", F.col("epoch_ms") >= F.col("changed_at_ms"))
    sides = Q.histogram_positions(sides.groupBy(*side, "elapsed_ms").agg(F.count("*").alias("cnt")), side, "elapsed_ms", "cnt")
    medians = sides.groupBy(*side).agg(F.max("_k").alias("n"), *Q.quantile_parts("0.5", "elapsed_ms", "median"))
    medians = medians.withColumn("median", Q.interpolate("0.5", "median"))

    def of_side(column: str, later: bool) -> Column:
        return F.max(F.when(F.col("later") == later, F.col(column)))

    both = medians.groupBy(*side[:-1]).agg(
        of_side("n", False).alias("n_before"), of_side("n", True).alias("n_after"),
        of_side("median", False).alias("median_before_ms"), of_side("median", True).alias("median_after_ms"))
    n = (F.col("n_before") + F.col("n_after")).cast("double")
    weight = F.col("weight")
    return both.select(
        *LABEL, "changed_at_ms", "n_before", "n_after", "median_before_ms", "median_after_ms",
        (weight / F.col("n_before") / F.col("n_after")).alias("shift"),
        F.least(F.lit(1.0), 2 * F.exp(-6 * weight * weight / (n * n * (n + 1)))).alias("chance"))


def requests_in_flight(valid: DataFrame) -> DataFrame:
    """Per build and 10-minute bucket, the most requests that were being answered at once.

    A request is in flight from its start up to, but not at, its end.  The peak is
    taken at moments at which a request starts, so only buckets with a start
    have a row.  Requests that took no time, and those whose start no
    timestamp can hold, do not count.
    """
    timed = valid.where(F.col("elapsed_ms") > 0).where(instant(F.col("epoch_ms")).isNotNull())
    ended = F.try_add("epoch_ms", "elapsed_ms")
    none = F.lit(None).cast("int")
    changes = timed.select("build_id", F.inline(F.array(
        F.struct(F.col("epoch_ms").alias("at"), F.lit(1).alias("change"), F.col("all_threads").alias("users")),
        F.struct(ended.alias("at"), F.lit(-1).alias("change"), none.alias("users"))))).where("at IS NOT NULL")
    # By minute, so that a busy bucket is spread over tasks as well.
    changes = dealt(changes.withColumn("minute", bucket_start_ms("at", 60)), "build_id", "minute", count=2 * timed.count())

    # The range takes in all changes of the same moment, so they need not be added up before.
    until = Window.partitionBy("build_id", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.col("change") > 0
    minutes = changes.withColumn("running", F.sum("change").over(until)).groupBy("build_id", "minute").agg(
        F.count_if(begins).alias("started"), F.sum("change").alias("change"), F.max("users").alias("users"),
        F.max(F.when(begins, F.col("running"))).alias("peak"),
        F.min_by("at", F.when(begins, F.struct(-F.col("running"), "at"))).alias("at"))
    minutes = minutes.withColumn("running", _sum_before("change", ["build_id"], "minute") + F.col("peak")).where("started > 0")
    buckets = minutes.groupBy("build_id", bucket_start_ms("minute").alias("start")).agg(
        F.sum("started").alias("started"), F.max("running").alias("peak_in_flight"),
        F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at_ms"), F.max("users").alias("peak_users"))
    return buckets.select("build_id", instant(F.col("start")).alias("bucket"), "started", "peak_in_flight", "peak_at_ms", "peak_users")
