"""Text keys used to find repeated accounts and repeated places.

The name key needs Unicode compatibility decomposition, which Spark has no
built-in for; it runs as a vectorised pandas UDF over Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def edge_key(c) -> Column:
    """Text without edge white space (any Unicode white space, the no-break
    space included), lower-cased; inner characters kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


email_key = edge_key


def spaced_key(c) -> Column:
    """As ``edge_key``, with every run of inner white space as one blank."""
    return F.regexp_replace(edge_key(c), r"(?U)\s+", " ")


def _name_key_value(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_name_key_value, na_action="ignore")


def name_key(c) -> Column:
    """Name folded for matching: NFKD, combining marks removed, case-folded,
    white space runs (no-break space included) collapsed, ends trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return _name_key_udf(c)


def _folded_value(text: str | None) -> str:
    if not text or text.isascii():
        return (text or "").lower()
    return "".join(ch for ch in unicodedata.normalize("NFKD", text)
                   if not unicodedata.category(ch).startswith("M")).casefold()


@F.pandas_udf(T.StringType())
def _folded_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_folded_value)


def search_words(c) -> Column:
    """The words of a text in order, folded for search: runs of letters and
    decimal digits after NFKD, without marks, case-folded; none if it is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(_folded_udf(c), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
