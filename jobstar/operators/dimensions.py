"""Dimension building: distinct members numbered densely by first appearance.

A member is a distinct value of one landing column; NULL is a member too and
values compare exactly.  Ids run 1..n in the order in which members first
appear in the landing rows.  First appearance is the smallest *order key*
among a member's rows: run date, the site's processing rank (unlisted sites
last), source file, then line number.

Plan shape: one partial aggregation per dimension (map-side combine keeps a
hot member cheap), then a distributed dense numbering over the members.
Enrichment (calendar parts, coordinates, site URLs) runs on the members,
never on the landing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions.text import lookup_key
from jobstar.functions.urls import run_date
from jobstar.operators.ordering import global_positions

# Columns of the first-appearance order key, added by ``with_order_key``.
RUN_DATE_KEY = "_run_date_key"
RANK_KEY = "_rank_key"
ORDER_KEY = (RUN_DATE_KEY, RANK_KEY, "source_file", "line_no")

_LAST_DATE = "9999-12-31"
_LAST_RANK = 2_147_483_647


def with_order_key(rows: DataFrame, job_sites: DataFrame) -> DataFrame:
    """Add the first-appearance order key to landing rows (which carry source_file, line_no)."""
    ranks = job_sites.select(F.col("website_name").alias("_rank_site"), "source_rank")
    keyed = rows.join(ranks, rows["website_name"] == ranks["_rank_site"], "left")
    return keyed.withColumns({
        RUN_DATE_KEY: F.coalesce(run_date(F.col("source_file")), F.lit(_LAST_DATE).cast("date")),
        RANK_KEY: F.coalesce(F.col("source_rank"), F.lit(_LAST_RANK)),
    }).drop("_rank_site", "source_rank")


def _first_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_KEY])


def members_by_first_appearance(rows: DataFrame, value_col: str, value: Column | None = None,
                                group_key: Column | None = None) -> DataFrame:
    """Distinct members of ``value`` (default: the column) with their first order key.

    ``group_key`` groups by a digest of long values instead of the value itself.
    Returns columns ``value_col``, ``_first`` (struct of the order key) and,
    when ``group_key`` is given, ``_member_key``.
    """
    value = F.col(value_col) if value is None else value
    if group_key is None:
        return rows.groupBy(value.alias(value_col)).agg(F.min(_first_struct()).alias("_first"))
    return (rows.groupBy(group_key.alias("_member_key"))
            .agg(F.min(_first_struct()).alias("_first"), F.any_value(value).alias(value_col)))


def number_members(members: DataFrame, value_col: str, id_col: str,
                   tie: Column | None = None) -> DataFrame:
    """Give members ids 1..n in first-appearance order (``tie`` breaks equal order keys)."""
    tie = F.col(value_col).asc_nulls_first() if tie is None else tie
    order = [F.col(f"_first.{c}").asc() for c in ORDER_KEY] + [tie]
    return global_positions(members, order, id_col)


def build_dimension(rows: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """(id_col, value_col): distinct values, NULL included, numbered by first appearance."""
    members = members_by_first_appearance(rows, value_col)
    return number_members(members, value_col, id_col).select(id_col, value_col)


def description_key(col: Column) -> Column:
    """Join key of a description: its SHA-256, so long texts stay out of the join shuffles."""
    return F.sha2(col, 256)


def build_description_dimension(rows: DataFrame, value_col: str = "job_description",
                                id_col: str = "job_description_id") -> DataFrame:
    """The description dimension; members are grouped and joined by their SHA-256."""
    members = members_by_first_appearance(rows, value_col, group_key=description_key(F.col(value_col)))
    numbered = number_members(members, value_col, id_col, tie=F.col("_member_key").asc_nulls_first())
    return numbered.select(id_col, value_col)


def build_date_dimension(rows: DataFrame, text_col: str = "date_extracted") -> DataFrame:
    """The 16-column date dimension over distinct parsed capture timestamps (NULL a member)."""
    members = members_by_first_appearance(rows, "date_extracted", cal.parse_timestamp(F.col(text_col)))
    numbered = number_members(members, "date_extracted", "date_extracted_id")
    return date_attributes(numbered)


def date_attributes(dates: DataFrame, *kept: str) -> DataFrame:
    """Calendar columns of a (date_extracted_id, date_extracted) table, in dimension order, then the ``kept`` ones."""
    ts = F.col("date_extracted")
    parts = cal.date_parts(ts)
    flags = cal.calendar_flags(ts)
    return dates.select(
        "date_extracted_id",
        cal.timestamp_uuid(ts).alias("date_uuid"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["date"].alias("date"),
        parts["timestamp"].alias("timestamp"),
        ts.alias("date_extracted"),
        parts["quarter"].alias("quarter"),
        parts["day_of_week"].alias("day_of_week"),
        parts["month_name"].alias("month_name"),
        flags["is_month_start"].alias("is_month_start"),
        flags["is_month_end"].alias("is_month_end"),
        flags["is_leap_year"].alias("is_leap_year"),
        flags["is_quarter_start"].alias("is_quarter_start"),
        flags["is_quarter_end"].alias("is_quarter_end"),
        *kept,
    )


def best_gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """One entry per lookup name: smallest rank (NULL last), then smaller latitude, longitude."""
    ranked = F.struct(
        F.col("rank").isNull().alias("no_rank"), F.col("rank"), F.col("latitude"), F.col("longitude"))
    return (gazetteer.groupBy(lookup_key(F.col("name")).alias("_place"))
            .agg(F.min(ranked).alias("_best"))
            .select("_place", F.col("_best.latitude").alias("latitude"),
                    F.col("_best.longitude").alias("longitude")))


def geocode(locations: DataFrame, gazetteer: DataFrame, location_col: str = "location",
            best: DataFrame | None = None) -> DataFrame:
    """Add latitude and longitude from the gazetteer; no entry, or NULL, gives NULL.

    ``best`` may pass the gazetteer's best entries when they are already computed.
    """
    best = best_gazetteer_entries(gazetteer) if best is None else best
    joined = locations.join(best, lookup_key(locations[location_col]) == best["_place"], "left")
    return joined.drop("_place")


def build_location_dimension(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(location_id, location, latitude, longitude), coordinates looked up per member."""
    dim = build_dimension(rows, "location", "location_id")
    return geocode(dim, gazetteer).select("location_id", "location", "latitude", "longitude")


def attach_website_url(sites: DataFrame, job_sites: DataFrame, name_col: str = "website_name") -> DataFrame:
    """Add each site's base URL by exact name; unlisted names and NULL get NULL."""
    urls = job_sites.select(F.col("website_name").alias("_url_site"), "website_url")
    return sites.join(urls, sites[name_col] == urls["_url_site"], "left").drop("_url_site")


def build_website_dimension(rows: DataFrame, job_sites: DataFrame) -> DataFrame:
    """(website_name_id, website_name, website_url)."""
    dim = build_dimension(rows, "website_name", "website_name_id")
    return attach_website_url(dim, job_sites).select("website_name_id", "website_name", "website_url")
