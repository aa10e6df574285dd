"""Labels brought to one spelling, to find those that were only written differently."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")


@F.pandas_udf(StringType())
def plain_spelling(label: pd.Series) -> pd.Series:
    """Composed form (NFC) in lower case, without white space.  Spark has no function for Unicode forms."""
    return label.map(lambda text: WHITE_SPACE.sub("", unicodedata.normalize("NFC", text).lower()), na_action="ignore")
