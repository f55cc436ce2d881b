"""Text normalisation used for lookups and comparisons (never for stored values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, no-break space included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def lookup_key(col: Column) -> Column:
    """Place-name lookup form: outer white space removed, lower-cased."""
    return F.lower(strip_unicode(col))


def canonical_title(col: Column) -> Column:
    """Title comparison form: white-space runs to one space, outer spaces removed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(col, _INNER_SPACE, " ")))
