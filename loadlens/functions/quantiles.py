"""Exact quantiles from a pre-aggregated value histogram.

Latencies are whole milliseconds, so a group of millions of samples holds only
thousands of distinct values.  Counting samples per (group, value) first lets
Spark combine map-side and spreads even a hot group over many reducers, since
the value is part of the shuffle key.  Quantiles are then read off the
cumulative counts of each group's histogram with one window, and interpolated
in exact integer arithmetic: with ``k`` values and ``q = num / den`` the
zero-based position is ``num * (k - 1) / den``, ``i`` its integer part and
``r / den`` its fraction, so the quantile is ``v[i] + r * (v[i+1] - v[i]) / den``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_fraction(q) -> Fraction:
    """A quantile in [0, 1] as an exact fraction (decimal text is exact)."""
    f = Fraction(str(q)) if not isinstance(q, Fraction) else q
    if f < 0 or f > 1:
        raise ValueError(f"quantile {q} is outside [0, 1]")
    return f


def histogram_positions(hist: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Add ``_lo``/``_hi`` (index range covered by each histogram row) and ``_k``.

    Rows with a null value cover no index.  One sort per group serves the
    running sum and the group total.
    """
    cnt = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0)).cast("long")
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        hist.withColumn("_c", cnt)
        .withColumn("_hi", F.sum("_c").over(running))
        .withColumn("_k", F.sum("_c").over(whole))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    )


def _index(q: Fraction) -> tuple[Column, Column]:
    pos = F.lit(q.numerator) * (F.col("_k") - 1)
    i = (pos - F.pmod(pos, F.lit(q.denominator))) / F.lit(q.denominator)
    return i.cast("long"), F.pmod(pos, F.lit(q.denominator))


def value_at(index: Column, value: str) -> Column:
    """Aggregate: the value of the histogram row covering ``index``."""
    return F.max(F.when((F.col("_lo") <= index) & (index < F.col("_hi")), F.col(value)))


def quantile_parts(q, value: str, name: str) -> list[Column]:
    """Aggregates giving the interpolation parts of quantile ``q``.

    Produces ``{name}__lo``, ``{name}__hi`` and ``{name}__r``; combine them with
    :func:`interpolate` or :func:`interpolate_tenth`.
    """
    f = as_fraction(q)
    i, r = _index(f)
    return [
        value_at(i, value).alias(f"{name}__lo"),
        value_at(i + 1, value).alias(f"{name}__hi"),
        F.max(F.when(F.col("_k") > 0, r)).alias(f"{name}__r"),
    ]


def _parts(name: str):
    lo, hi, r = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__r")
    return lo, F.coalesce(hi - lo, F.lit(0)), r


def interpolate(q, name: str, scale: int = 1) -> Column:
    """Unrounded quantile as a double, correctly rounded from the exact value.

    ``scale`` divides the result, for histograms kept in units of 1/scale.
    """
    den = as_fraction(q).denominator
    lo, d, r = _parts(name)
    exact = lo.cast("decimal(38,0)") * den + r.cast("decimal(38,0)") * d
    return (exact.cast("double") / F.lit(float(den * scale))).alias(name)


def interpolate_tenth(q, name: str) -> Column:
    """Quantile rounded to one decimal, half to even, from the exact value."""
    from loadlens.functions.scalar import round_ratio_tenth

    den = as_fraction(q).denominator
    lo, d, r = _parts(name)
    return round_ratio_tenth(lo * den + r * d, F.lit(den)).alias(name)
