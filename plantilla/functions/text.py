"""Text normalisation that Spark has no built-in for (Unicode normal forms).

These are Arrow-batched pandas UDFs.  Callers apply them after reducing the
data to distinct values or to pre-aggregated groups, so the Python work scales
with the number of distinct strings, not with the row count.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_BLANKS = re.compile(r"\s+")


def _nfc_key(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).lower()


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _BLANKS.sub(" ", stripped.lower().strip())


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(_nfc_key)


def _name_series(s: pd.Series) -> pd.Series:
    return s.map(_name_key)


@lru_cache(maxsize=None)
def _udf(fn):
    # Built on first use on the driver, so importing this module on an
    # executor creates no UDF object.
    return pandas_udf(fn, StringType())


def nfc_lower_trim(c: Column) -> Column:
    """Trim blanks, compose to Unicode NFC and lower-case."""
    return _udf(_nfc_series)(c)


def name_key(c: Column) -> Column:
    """NFKD, drop combining marks, lower-case, trim and collapse inner blanks."""
    return _udf(_name_series)(c)
