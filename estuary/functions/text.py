"""Text clean-up expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip() sees it: ASCII space and control blanks,
# the no-break space and the other Unicode separators.
WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Trim white space, no-break space included, from both ends."""
    return F.regexp_replace(as_column(col), rf"^{WS}+|{WS}+$", "")


def squeeze_ws(col: Column | str) -> Column:
    """Trim both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(trim_ws(col), rf"{WS}+", " ")


def blank_to_null(col: Column | str) -> Column:
    c = as_column(col)
    return F.when(c != "", c)


def top_category(col: Column | str) -> Column:
    """Text before the first '>' of a category path, trimmed; NULL stays NULL."""
    return trim_ws(F.substring_index(as_column(col), ">", 1))


def brand_key(col: Column | str) -> Column:
    """Brand name with case and spacing normalized; NULL when nothing is left."""
    return blank_to_null(F.lower(squeeze_ws(col)))


def fold_text_value(s: str | None) -> str | None:
    """Canonical decomposition, combining marks dropped, case folded, spaces squeezed."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Vectorized `fold_text_value` for search matching.

    Spark has no Unicode normalization function, so this one helper runs in
    Python over Arrow batches; everything around it stays in the JVM.
    """
    return s.map(fold_text_value, na_action="ignore")


def searchable(col: Column | str) -> Column:
    """`fold_text_value` of a column; plain ASCII text, most of it, never leaves the JVM."""
    c = as_column(col)
    plain = F.coalesce(c.rlike(r"^[\x00-\x7F]*\z"), F.lit(True))
    folded = F.trim(F.regexp_replace(F.lower(c), r"[\s\x0B\x1C-\x1F]+", " "))
    return F.when(plain, folded).otherwise(fold_text(F.when(~plain, c)))
