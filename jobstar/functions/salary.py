"""Salary text parsing and the three salary flags.

Recognised formats match the whole text, case-sensitively, with single
spaces and an ASCII hyphen.  ``N`` is one or more digits, commas or dots;
``I`` is one or more digits or commas.  Commas are dropped; an amount that is
then no valid decimal, or does not fit ``decimal(8,2)``, is NULL.  Amounts
are not annualised.

=============================  ==========  ==========
text                           min         max
=============================  ==========  ==========
``£N - £N a year``             first       second
``From £N a year``             amount      NULL
``£N a year``                  amount      NULL
``Up to £I a year``            NULL        amount
``£N - £N an hour``            first       second
``£N an hour``                 NULL        amount
``£I - £I a day``              first       second
``£N - £N a day`` (a dot)      NULL        second
``£N a day``                   NULL        amount
=============================  ==========  ==========
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstar.functions.missing import is_missing

SALARY_TYPE = "decimal(8,2)"

_N = "([0-9,.]+)"
_I = "([0-9,]+)"

# Whole-text patterns; \z anchors at the very end so a trailing line break never matches.
YEAR_RANGE = f"^£{_N} - £{_N} a year\\z"
YEAR_FROM = f"^From £{_N} a year\\z"
YEAR_SINGLE = f"^£{_N} a year\\z"
YEAR_UP_TO = f"^Up to £{_I} a year\\z"
HOUR_RANGE = f"^£{_N} - £{_N} an hour\\z"
HOUR_SINGLE = f"^£{_N} an hour\\z"
DAY_RANGE_WHOLE = f"^£{_I} - £{_I} a day\\z"
DAY_RANGE = f"^£{_N} - £{_N} a day\\z"
DAY_SINGLE = f"^£{_N} a day\\z"
MONTH_RANGE = f"^£{_N} - £{_N} a month\\z"
MONTH_SINGLE = f"^£{_N} a month\\z"

# Substrings that flag a position as full time, and as contract work (case-sensitive).
FULL_TIME_WORDS = ("£", "permanent", "Permanent", "full-time", "Full-time")
CONTRACT_WORDS = ("contract", "hour", "day", "Temporary")


def _group(col: Column, pattern: str, group: int) -> Column:
    extracted = F.regexp_extract(col, pattern, group)
    return F.when(col.rlike(pattern), F.regexp_replace(extracted, ",", "").try_cast(SALARY_TYPE))


def salary_min(col: Column) -> Column:
    """Lower salary bound of a salary text, or NULL."""
    return F.coalesce(
        _group(col, YEAR_RANGE, 1),
        _group(col, YEAR_FROM, 1),
        _group(col, YEAR_SINGLE, 1),
        _group(col, HOUR_RANGE, 1),
        _group(col, DAY_RANGE_WHOLE, 1),
    ).cast(SALARY_TYPE)


def salary_max(col: Column) -> Column:
    """Upper salary bound of a salary text, or NULL."""
    return F.coalesce(
        _group(col, YEAR_RANGE, 2),
        _group(col, YEAR_UP_TO, 1),
        _group(col, HOUR_RANGE, 2),
        _group(col, HOUR_SINGLE, 1),
        _group(col, DAY_RANGE, 2),
        _group(col, DAY_SINGLE, 1),
    ).cast(SALARY_TYPE)


def monthly_min(col: Column) -> Column:
    """Lower bound of a monthly salary text, which ``salary_min`` leaves out."""
    return _group(col, MONTH_RANGE, 1)


def monthly_max(col: Column) -> Column:
    """Upper bound, or only amount, of a monthly salary text, which ``salary_max`` leaves out."""
    return F.coalesce(_group(col, MONTH_RANGE, 2), _group(col, MONTH_SINGLE, 1))


def _contains_any(col: Column, words) -> Column:
    test = None
    for word in words:
        term = col.contains(word)
        test = term if test is None else (test | term)
    return F.coalesce(test, F.lit(False))


def flag_full_time(col: Column) -> Column:
    """True when the text names a permanent or full-time position, or any pound amount."""
    return _contains_any(col, FULL_TIME_WORDS)


def flag_contract(col: Column) -> Column:
    """True when the text suggests contract, temporary, hourly or daily work."""
    return _contains_any(col, CONTRACT_WORDS)


def flag_competitive(col: Column) -> Column:
    """True when no salary is stated: NULL or a missing marker."""
    return is_missing(col)
