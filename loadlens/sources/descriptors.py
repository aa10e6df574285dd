"""Build descriptors (``build.xml``): display name, start and run parameters.

Descriptors are small, one per build, and may be missing, partial or not
well-formed.  Spark's built-in XPath functions fail the whole job on one bad
document, so parsing runs in an Arrow-batched pandas UDF with the standard
library parser, which turns any parse error into "no name, no parameters".
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNNAMED = "unknown"

PARAMETER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
DESCRIPTOR = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("parameters", T.ArrayType(PARAMETER)),
    T.StructField("has_parameters", T.BooleanType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("is_readable", T.BooleanType()),
])


def _text(elem) -> str | None:
    if elem is None:
        return None
    return elem.text or ""


def parse_descriptor(xml: str | None) -> dict:
    """Display name and parameters of one descriptor.

    The name is the text of the root's first ``displayName`` child, or
    ``unknown`` when the document is missing, not well-formed or has none.
    Parameters are the children of the first ``parameters`` element inside
    the root's first ``actions`` child, in document order, whatever their tag;
    an empty or missing value is null and repeated names are kept.  The start is
    the text of the root's first ``startTime`` child.
    """
    out = {"display_name": UNNAMED, "parameters": [], "has_parameters": False, "start_time": None, "is_readable": False}
    if xml is None:
        return out
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, ValueError):
        return out
    out["is_readable"] = True
    name = root.find("displayName")
    if name is not None:
        out["display_name"] = _text(name)
    out["start_time"] = _text(root.find("startTime"))
    actions = root.find("actions")
    params = actions.find(".//parameters") if actions is not None else None
    if params is not None:
        out["has_parameters"] = True
        for child in params:
            value = _text(child.find("value"))
            out["parameters"].append({"name": _text(child.find("name")), "value": value or None})
    return out


@F.pandas_udf(DESCRIPTOR)
def _descriptor_udf(xml: pd.Series) -> pd.DataFrame:
    parsed = [parse_descriptor(x) for x in xml]
    return pd.DataFrame({
        "display_name": [p["display_name"] for p in parsed],
        "parameters": [p["parameters"] for p in parsed],
        "has_parameters": [p["has_parameters"] for p in parsed],
        "start_time": [p["start_time"] for p in parsed],
        "is_readable": [p["is_readable"] for p in parsed],
    })


def descriptor(xml_col: Column | str) -> Column:
    """Struct column (display_name, parameters, has_parameters) of a descriptor."""
    c = F.col(xml_col) if isinstance(xml_col, str) else xml_col
    return _descriptor_udf(c)


def build_names(builds: DataFrame) -> DataFrame:
    """Display name per build from its raw descriptor, ``unknown`` when absent."""
    return builds.select("build_id", descriptor("build_xml")["display_name"].alias("display_name"))


def build_starts(builds: DataFrame) -> DataFrame:
    """Start of each build in epoch milliseconds; null unless its descriptor has a whole number."""
    text = F.regexp_extract(descriptor("build_xml")["start_time"], r"^\s*([+-]?[0-9]+)\s*$", 1)
    return builds.select("build_id", text.try_cast("decimal(38,0)").alias("start_time"))


def build_parameters(builds: DataFrame) -> DataFrame:
    """One row per run parameter of each build, with its 0-based position."""
    parsed = builds.where(F.col("build_xml").isNotNull()).select(
        "build_id", descriptor("build_xml")["parameters"].alias("p"))
    return parsed.select("build_id", F.posexplode("p").alias("pos", "param")).select(
        "build_id", F.col("pos").cast("int").alias("pos"),
        F.col("param.name").alias("name"), F.col("param.value").alias("value"),
    )


def readable_builds(builds: DataFrame) -> DataFrame:
    """Builds (``build_id``) whose descriptor is well-formed XML."""
    return builds.where(descriptor("build_xml")["is_readable"]).select("build_id")


def build_settings(builds: DataFrame) -> DataFrame:
    """Each build's named settings with all values given for them (``values``), in document order."""
    given = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    return build_parameters(builds).where("name IS NOT NULL").groupBy("build_id", "name").agg(given.alias("values"))
