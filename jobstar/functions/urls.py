"""URL and object-key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A site name is the first run of non-dot text enclosed by two dots.
SITE_IN_URL = r"\.([^.]+)\."

# Run date folder inside an object key: YYYY/MM/DD/.
RUN_DATE_IN_KEY = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/"


def site_from_url(url: Column) -> Column:
    """Site name of a URL (``https://uk.jobhaven.example/x`` gives ``jobhaven``), or NULL."""
    return F.nullif(F.regexp_extract(url, SITE_IN_URL, 1), F.lit(""))


def run_date(key: Column) -> Column:
    """The YYYY/MM/DD folder of an object key as a date, or NULL."""
    parts = [F.regexp_extract(key, RUN_DATE_IN_KEY, i) for i in (1, 2, 3)]
    return F.when(key.rlike(RUN_DATE_IN_KEY), F.concat_ws("-", *parts).try_cast("date"))


def site_of_key(key: Column) -> Column:
    """The first folder of an object key (the site it was landed for)."""
    return F.substring_index(key, "/", 1)


def folder_of_key(key: Column) -> Column:
    """The object key up to its last '/'."""
    return F.regexp_extract(key, r"^(.*)/", 1)
