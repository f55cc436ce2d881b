"""Missing-value markers.

Captured fields use ``N/A`` when an element was not found, and CSV drops
carry the other markers a CSV reader treats as missing.  Comparison is exact:
no trimming and no case folding, so ``' N/A'`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.schemas import POSTING_FIELDS

# Texts that mean "no value", compared exactly (the empty string included).
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing(col: Column) -> Column:
    """True when the value is NULL or exactly one of the markers."""
    return col.isNull() | col.isin(*MISSING_MARKERS)


def null_if_missing(col: Column) -> Column:
    """The value, or NULL when it is a missing marker."""
    return F.when(~col.isin(*MISSING_MARKERS), col)


def normalize_missing(df: DataFrame, columns=POSTING_FIELDS) -> DataFrame:
    """Turn missing markers into NULL in the given string columns; other columns pass through."""
    return df.withColumns({c: null_if_missing(F.col(c)) for c in columns})


def markers_sql_list() -> str:
    """The markers as a SQL list literal, for SQL texts that need them."""
    return ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
