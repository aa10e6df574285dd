"""Scalar column expressions.

Everything here composes built-in Spark functions, so it stays inside
whole-stage code generation.  Rounding is done in exact integer arithmetic
wherever the exact value is a ratio of integers, so a half-way value always
rounds to even, whatever the order in which its sums were built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens import config


# Timestamps count microseconds in 64 bits.
LAST_MS = (2**63 - 1) // 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_tenth(numer, denom) -> Column:
    """``numer / denom`` rounded to one decimal, half to even, exactly.

    Both arguments are integral columns.  Returns a double, or null when the
    denominator is null or zero.  The work is integer arithmetic: with
    ``N = 10 * numer`` the result is ``t / 10`` where ``t`` is ``N / denom``
    rounded half to even.
    """
    numer, denom = _col(numer).cast("long"), _col(denom).cast("long")
    n10 = numer * F.lit(10)
    sign = F.when((n10 < 0) != (denom < 0), F.lit(-1)).otherwise(F.lit(1))
    a, b = F.abs(n10), F.nullif(F.abs(denom), F.lit(0))
    rem = F.pmod(a, b)
    t = ((a - rem).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    up = (rem * 2 > b) | ((rem * 2 == b) & (F.pmod(t, F.lit(2)) == 1))
    t = F.when(up, t + 1).otherwise(t)
    return F.when(denom.isNull() | (denom == 0), F.lit(None).cast("double")).otherwise(
        (sign * t).cast("double") / F.lit(10.0) + F.lit(0.0)
    )


def tenths(x) -> Column:
    """A double already rounded to one decimal, as a whole number of tenths."""
    return F.rint(_col(x) * 10).cast("long")


def floor_second_ms(epoch_ms) -> Column:
    """Epoch milliseconds floored to the whole second (works for negatives)."""
    ms = _col(epoch_ms)
    return ms - F.pmod(ms, F.lit(1000))


def instant(ms: Column) -> Column:
    """Epoch milliseconds as a UTC instant; null beyond what a timestamp can hold."""
    return F.when(ms.between(-LAST_MS, LAST_MS), F.timestamp_millis(ms))


def sample_time(epoch_ms="epoch_ms") -> Column:
    """Request start as a UTC instant, floored to the second."""
    return instant(floor_second_ms(epoch_ms))


def bucket_start_ms(epoch_ms="epoch_ms", width_s: int = config.BUCKET_SECONDS) -> Column:
    """Start of the epoch-aligned, left-closed bucket holding ``epoch_ms``.

    Flooring to the second first and then to the bucket gives the same start
    as flooring straight to the bucket, because the width is whole seconds.
    """
    ms = _col(epoch_ms)
    return ms - F.pmod(ms, F.lit(width_s * 1000))


def bucket_time(epoch_ms="epoch_ms", width_s: int = config.BUCKET_SECONDS) -> Column:
    return instant(bucket_start_ms(epoch_ms, width_s))


def local_wall_clock(epoch_ms="epoch_ms", tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of ``epoch_ms`` floored to the second.

    Returns a zone-less timestamp, independent of the session time zone.
    """
    ms = floor_second_ms(epoch_ms)
    utc = F.timestamp_add("SECOND", F.floor(ms / 1000).cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    utc = F.when(ms.between(-LAST_MS, LAST_MS), utc)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def label_slug(label="label") -> Column:
    """File-name slug of a label: ``?``, ``/`` and ``"`` become ``_``."""
    return F.translate(_col(label), '?/"', "___")


def distinct_names(names: list[str]) -> list[str]:
    """Column names that differ in more than case, in the given order.

    Spark resolves names ignoring case.  The first of equal names stays as it
    is; the next get the first free of ``~2``, ``~3`` ...
    """
    taken = {name.lower() for name in names}
    seen, out = set(), []
    for name in names:
        unique, n = name, 1
        while unique.lower() in seen or n > 1 and unique.lower() in taken:
            n += 1
            unique = f"{name}~{n}"
        seen.add(unique.lower())
        out.append(unique)
    return out


def contains_text(c, text: str) -> Column:
    """Case-sensitive substring test (null stays null)."""
    return F.instr(_col(c), text) > 0


def job_name_from_path(path="path") -> Column:
    """Name of the job that a build's path belongs to; null when absent.

    Jobs may lie in folders, each with a ``jobs`` folder of its own, so
    ``jobs/team/jobs/app/builds/1`` belongs to ``team/app``.
    """
    v = F.regexp_extract(_col(path), r"(?:^|/)jobs/(.+?)/builds/", 1)
    return F.when(v != "", F.replace(v, F.lit("/jobs/"), F.lit("/")))


def build_number_from_path(path="path") -> Column:
    """First all-digit path segment after a ``builds`` segment.

    A digit run inside another segment, such as the ``2`` of a job called
    ``storefront-v2``, is never taken.
    """
    v = F.regexp_extract(_col(path), r"(?:^|/)builds/(?:[^/]*[^/0-9][^/]*/)*?([0-9]+)(?:/|$)", 1)
    return F.when(v == "", F.lit(None).cast("long")).otherwise(v.try_cast("long"))


def format_delta(diff, unit: str, decimals: int = 1) -> Column:
    """Display text of a diff: ``+`` before a positive value, then the unit.

    ``decimals=0`` prints a whole number.  A zero prints without sign; null
    stays null.
    """
    d = _col(diff)
    if decimals == 0:
        body = d.cast("long").cast("string")
    else:
        body = F.format_string(f"%.{decimals}f", d + F.lit(0.0))
    sign = F.when(d > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body, F.lit(unit)))


def build_caption(display_name="display_name", build_rank="build_rank") -> Column:
    """Caption above a build's report section.

    Current build: ``NAME (current)``, or ``CURRENT`` when unnamed.  Older
    builds: ``vs. NAME`` with each zero-width space shown as ``*``.
    """
    name, rank = _col(display_name), _col(build_rank)
    current = F.when(name == "unknown", F.lit("CURRENT")).otherwise(F.concat(name, F.lit(" (current)")))
    older = F.concat(F.lit("vs. "), F.regexp_replace(name, "​", "*"))
    return F.when(rank == 0, current).otherwise(older)
