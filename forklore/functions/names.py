"""Name matching keys.

Spark has no Unicode normalisation function, so the key is computed in an
Arrow-batched pandas UDF: one vectorised call per batch, no per-row Python
round trip through the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)


def _key(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    return unicodedata.normalize("NFD", s).lower()


@pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(_key)


def name_key(col: Column | str) -> Column:
    """The name in Unicode NFD, then lower-cased: composed and decomposed
    accents give one key, case is ignored, `José` and `Jose` stay apart."""
    return _name_key(F.col(col) if isinstance(col, str) else col)
