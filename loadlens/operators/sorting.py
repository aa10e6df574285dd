"""Report-table ordering with an explicit position column.

Text keys sort trimmed and case-folded, with the exact text as a final
tie-break, and nulls sort last in either direction, as the report table does.
The position makes the order part of the data, so it survives any later
shuffle or file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _key(df: DataFrame, name: str, ascending: bool) -> list[Column]:
    col = F.col(name)
    text = isinstance(df.schema[name].dataType, T.StringType)
    keys = [F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))] if text else [col]
    out = [k.asc_nulls_last() if ascending else k.desc_nulls_last() for k in keys]
    if text:
        out.append(col.asc_nulls_last() if ascending else col.desc_nulls_last())
    return out


def sort_table(df: DataFrame, keys: list[tuple[str, bool]], within: list[str] | None = None,
               tie: str | None = "label", position: str = "position") -> DataFrame:
    """Number the rows of each ``within`` group in the order of ``keys``.

    ``keys`` are (column, ascending) pairs; ``tie`` is a last ascending key.
    """
    order = [k for name, asc in keys for k in _key(df, name, asc)]
    if tie is not None and tie in df.columns:
        order += _key(df, tie, True)
    w = Window.partitionBy(*(within or [])).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int"))
