"""Jobs over the star schema: dimensions, fact, views, key checks and key maintenance."""

from __future__ import annotations

import contextlib
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.text import lookup_key
from jobstar.functions.urls import run_date
from jobstar.jobs.common import (
    LANDING_SQL, TIMESTAMP_SQL, dimension_sql, landing, ordered_rows, source,
    warehouse,
)
from jobstar.operators import checks, dimensions as dims, keys
from jobstar.plans import star, views
from jobstar.plans import warehouse as wh
from jobstar.schemas import LINEAGE, POSTING_FIELDS
from jobstar.session import work_path
from jobstar.sources import csv_landing

# Stored members come from rows with a run date before this day; the batch from the rest.
BATCH_CUTOFF = "2025-01-01"


# ---------------------------------------------------------------- dimensions

def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension: distinct names, NULL included, numbered densely by first appearance."""
    return dims.build_dimension(ordered_rows(spark, data_dir, "company_name"), "company_name", "company_name_id")


BUILD_DIMENSION_SQL = dimension_sql("company_name", "company_name_id")


def build_description_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description dimension; long texts are grouped and matched by their SHA-256."""
    return dims.build_description_dimension(ordered_rows(spark, data_dir, "job_description"))


BUILD_DESCRIPTION_DIMENSION_SQL = dimension_sql("job_description", "job_description_id")


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-column date dimension over distinct parsed capture timestamps."""
    return dims.build_date_dimension(ordered_rows(spark, data_dir, "date_extracted"))


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension with gazetteer coordinates."""
    return dims.build_location_dimension(ordered_rows(spark, data_dir, "location"), source(spark, data_dir, "gazetteer"))


_BEST_PLACE_SQL = r"""
SELECT place, latitude, longitude FROM (
  SELECT lower(regexp_replace(name, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS place,
         latitude, longitude,
         row_number() OVER (PARTITION BY lower(regexp_replace(name, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'))
                            ORDER BY rank ASC NULLS LAST, latitude, longitude) AS rn
  FROM gazetteer) WHERE rn = 1
"""

_PLACE_OF = r"lower(regexp_replace({c}, '^[\s\x{{0B}}\x{{85}}\pZ]+|[\s\x{{0B}}\x{{85}}\pZ]+$', '', 'g'))"

BUILD_LOCATION_DIMENSION_SQL = f"""
SELECT d.location_id, d.location, g.latitude, g.longitude
FROM ({dimension_sql("location", "location_id")}) d
LEFT JOIN ({_BEST_PLACE_SQL}) g ON {_PLACE_OF.format(c="d.location")} = g.place
"""


def build_website_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website dimension with each listed site's base URL."""
    return dims.build_website_dimension(ordered_rows(spark, data_dir, "website_name"), source(spark, data_dir, "job_sites"))


BUILD_WEBSITE_DIMENSION_SQL = f"""
SELECT d.website_name_id, d.website_name, s.website_url
FROM ({dimension_sql("website_name", "website_name_id")}) d
LEFT JOIN job_sites s ON d.website_name = s.website_name
"""


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each distinct location (NULL included) from the gazetteer."""
    locations = landing(spark, data_dir).select("location").distinct()
    return dims.geocode(locations, source(spark, data_dir, "gazetteer")).select(
        "location", "latitude", "longitude")


GEOCODE_LOCATIONS_SQL = f"""
SELECT d.location, g.latitude, g.longitude
FROM (SELECT DISTINCT location FROM ({LANDING_SQL})) d
LEFT JOIN ({_BEST_PLACE_SQL}) g ON {_PLACE_OF.format(c="d.location")} = g.place
"""


def attach_website_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct site name (NULL included) with its base URL."""
    sites = landing(spark, data_dir).select("website_name").distinct()
    return dims.attach_website_url(sites, source(spark, data_dir, "job_sites")).select(
        "website_name", "website_url")


ATTACH_WEBSITE_URL_SQL = f"""
SELECT d.website_name, s.website_url
FROM (SELECT DISTINCT website_name FROM ({LANDING_SQL})) d
LEFT JOIN job_sites s ON d.website_name = s.website_name
"""


def ungeocoded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations the gazetteer cannot place, with the number of landing rows using each."""
    rows = landing(spark, data_dir).where(F.col("location").isNotNull())
    counted = rows.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    best = dims.best_gazetteer_entries(source(spark, data_dir, "gazetteer"))
    return counted.join(best, lookup_key(counted["location"]) == best["_place"], "left_anti")


UNGEOCODED_LOCATIONS_SQL = f"""
SELECT location, count(*) AS rows FROM ({LANDING_SQL}) l
WHERE location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_BEST_PLACE_SQL}) g WHERE g.place = {_PLACE_OF.format(c="l.location")})
GROUP BY location
"""


# ---------------------------------------------------------------- fact and star

def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven surrogate ids of every distinct landing row (lineage kept)."""
    tables = warehouse(spark, data_dir)
    rows = star.keyed_rows(landing(spark, data_dir), source(spark, data_dir, "job_sites"))
    resolved = star.resolve_keys(rows, tables)
    return resolved.select("source_file", "line_no", "job_title_id", "company_name_id", "location_id",
                           "job_url_id", "job_description_id", "date_extracted_id", "website_name_id")


def _resolve_sql() -> str:
    def dim(col, id_col, expr=None):
        return f"LEFT JOIN ({dimension_sql(col, id_col, expr)}) {id_col}_d ON {expr or 'r.' + col} IS NOT DISTINCT FROM {id_col}_d.{col}"
    ts = TIMESTAMP_SQL.format(t="r.date_extracted")
    return f"""
SELECT r.source_file, r.line_no, job_title_id, company_name_id, location_id, job_url_id,
       job_description_id, date_extracted_id, website_name_id
FROM (SELECT DISTINCT * FROM ({LANDING_SQL})) r
{dim('job_title', 'job_title_id')}
{dim('company_name', 'company_name_id')}
{dim('location', 'location_id')}
{dim('job_url', 'job_url_id')}
{dim('job_description', 'job_description_id')}
LEFT JOIN ({dimension_sql('date_extracted', 'date_extracted_id', TIMESTAMP_SQL.format(t='date_extracted'))}) dd
  ON {ts} IS NOT DISTINCT FROM dd.date_extracted
{dim('website_name', 'website_name_id')}
"""


RESOLVE_KEYS_SQL = _resolve_sql()


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-column posting fact, one row per landing row."""
    return warehouse(spark, data_dir)["fact_job_data"].select(*star.FACT_JOB_DATA.fieldNames())


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all nine warehouse tables; one row per table with its row count."""
    return star.table_counts(spark, warehouse(spark, data_dir))


BUILD_STAR_SQL = f"""
SELECT 'land_job_data' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM landing_postings
UNION ALL SELECT 'fact_job_data', count(*) FROM landing_postings
UNION ALL SELECT 'dim_company', count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_job_title', count(DISTINCT job_title) + max(CASE WHEN job_title IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_description', count(DISTINCT job_description) + max(CASE WHEN job_description IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_job_url', count(DISTINCT job_url) + max(CASE WHEN job_url IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_location', count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_website', count(DISTINCT website_name) + max(CASE WHEN website_name IS NULL THEN 1 ELSE 0 END) FROM ({LANDING_SQL})
UNION ALL SELECT 'dim_date', count(DISTINCT ts) + max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END)
  FROM (SELECT {TIMESTAMP_SQL.format(t='date_extracted')} AS ts FROM ({LANDING_SQL}))
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable posting rows: the fact joined to six dimensions, one row per fact row."""
    return views.star_rows(warehouse(spark, data_dir))


STAR_ROWS_SQL = f"""
SELECT job_title, company_name, location, salary_range,
       CAST({TIMESTAMP_SQL.format(t='date_extracted')} AS DATE) AS date, website_name, job_url
FROM ({LANDING_SQL})
"""

STAR_JOIN_SQL = STAR_ROWS_SQL


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of the seven listing columns."""
    return views.distinct_listings(views.star_rows(warehouse(spark, data_dir)))


DISTINCT_LISTINGS_SQL = f"SELECT DISTINCT * FROM ({STAR_ROWS_SQL})"


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings sorted by date, NULL dates last."""
    return views.order_by_date(views.distinct_listings(views.star_rows(warehouse(spark, data_dir))))


ORDER_BY_DATE_SQL = DISTINCT_LISTINGS_SQL + " ORDER BY date ASC NULLS LAST"


def filter_title_like(spark: SparkSession, data_dir: str, text: str = "Data Engineer") -> DataFrame:
    """Distinct titles containing ``text`` (case-sensitive) with their landing row counts."""
    rows = views.filter_title_like(landing(spark, data_dir), text)
    return rows.groupBy("job_title").agg(F.count(F.lit(1)).alias("match_count"))


FILTER_TITLE_LIKE_SQL = f"""
SELECT job_title, count(*) AS match_count FROM ({LANDING_SQL})
WHERE contains(job_title, 'Data Engineer') GROUP BY job_title
"""


def _role_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    views.define_role_views(spark, warehouse(spark, data_dir))
    return spark.table(view)


def cloud_engineering_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role view: distinct listings whose title contains 'Cloud', by date."""
    return _role_view(spark, data_dir, "cloud_engineering_jobs")


def data_analyst_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role view: distinct listings whose title contains 'Analyst', by date."""
    return _role_view(spark, data_dir, "data_analyst_jobs")


def data_engineering_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role view: distinct listings whose title contains 'Data Engineer', by date."""
    return _role_view(spark, data_dir, "data_engineering_jobs")


def role_view_reference_sql(text: str) -> str:
    """DuckDB text of a role view computed straight from the landing rows."""
    return (f"SELECT DISTINCT * FROM ({STAR_ROWS_SQL}) WHERE contains(job_title, '{text}') "
            "ORDER BY date ASC NULLS LAST")


CLOUD_ENGINEERING_JOBS_SQL = role_view_reference_sql("Cloud")
DATA_ANALYST_JOBS_SQL = role_view_reference_sql("Analyst")
DATA_ENGINEERING_JOBS_SQL = role_view_reference_sql("Data Engineer")


# ---------------------------------------------------------------- key checks

def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations of the built warehouse (none when the build is correct)."""
    return checks.primary_key_violations(warehouse(spark, data_dir))


CHECK_PRIMARY_KEYS_SQL = ("SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS key_value, "
                          "CAST(NULL AS BIGINT) AS occurrences WHERE FALSE")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key violations of the built warehouse (none when the build is correct)."""
    return checks.foreign_key_violations(warehouse(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = ("SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS missing_id, "
                          "CAST(NULL AS BIGINT) AS fact_rows WHERE FALSE")


# ---------------------------------------------------------------- key maintenance

def _stored_and_members(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored company dimension, and the later rows' members with their first appearance."""
    rows = ordered_rows(spark, data_dir, "company_name")
    before = run_date(F.col("source_file")) < F.lit(BATCH_CUTOFF).cast("date")
    stored_rows = rows.where(before)
    batch_rows = rows.where(~before | run_date(F.col("source_file")).isNull())
    stored = dims.build_dimension(stored_rows, "company_name", "company_name_id")
    return stored, dims.members_by_first_appearance(batch_rows, "company_name")


def _stored_and_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored company dimension and that of the later rows, numbered on its own."""
    stored, members = _stored_and_members(spark, data_dir)
    return stored, dims.number_members(members, "company_name", "company_name_id")


def offset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch company ids moved above the largest stored id."""
    stored, batch = _stored_and_batch(spark, data_dir)
    offset = keys.stored_max_id(stored, "company_name_id")
    return keys.offset_ids(batch.select("company_name_id", "company_name"), "company_name_id", offset)


_STORED_DIM_SQL = dimension_sql("company_name", "company_name_id", where="run_date < DATE '2025-01-01'")
_BATCH_DIM_SQL = dimension_sql("company_name", "company_name_id", where="run_date >= DATE '2025-01-01'")

OFFSET_IDS_SQL = f"""
SELECT b.company_name_id + (SELECT coalesce(max(company_name_id), 0) FROM ({_STORED_DIM_SQL})) AS company_name_id,
       b.company_name
FROM ({_BATCH_DIM_SQL}) b
"""


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted batch members that are not stored yet (ids keep gaps)."""
    stored, batch = _stored_and_batch(spark, data_dir)
    return keys.new_dimension_members(batch.select("company_name_id", "company_name"), stored,
                                      "company_name", "company_name_id")


NEW_DIMENSION_MEMBERS_SQL = f"""
SELECT o.* FROM ({OFFSET_IDS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_STORED_DIM_SQL}) s WHERE s.company_name IS NOT DISTINCT FROM o.company_name)
"""


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored members keep their ids; unseen batch members continue densely."""
    stored, batch_members = _stored_and_members(spark, data_dir)
    added = keys.upsert_members(stored, batch_members, "company_name", "company_name_id")
    return stored.unionByName(added.select("company_name_id", "company_name"))


UPSERT_DIMENSION_SQL = BUILD_DIMENSION_SQL


def union_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and shifted batch rows, one per name, the stored row winning."""
    stored, batch = _stored_and_batch(spark, data_dir)
    offset = keys.stored_max_id(stored, "company_name_id")
    shifted = keys.offset_ids(batch, "company_name_id", offset)
    return keys.union_keep_first(stored, shifted, "company_name", "company_name_id")


UNION_KEEP_FIRST_SQL = f"""
SELECT company_name_id, company_name, 'stored' AS origin FROM ({_STORED_DIM_SQL})
UNION ALL
SELECT o.company_name_id, o.company_name, 'batch' FROM ({NEW_DIMENSION_MEMBERS_SQL}) o
"""


def _appended(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, data_dir)
    offset = keys.stored_max_id(stored, "company_name_id")
    shifted = keys.offset_ids(batch.select("company_name_id", "company_name"), "company_name_id", offset)
    return stored.unionByName(shifted)


def dedup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest id per name after appending the shifted batch to the stored members."""
    return keys.dedup_dimension(_appended(spark, data_dir), "company_name", "company_name_id")


DEDUP_DIMENSION_SQL = f"""
SELECT min(company_name_id) AS company_name_id, company_name FROM (
  SELECT * FROM ({_STORED_DIM_SQL}) UNION ALL SELECT * FROM ({OFFSET_IDS_SQL})
) GROUP BY company_name
"""


def renumber_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of the dedup renumbered 1..n by old id, with the old-to-new map."""
    deduped = keys.dedup_dimension(_appended(spark, data_dir), "company_name", "company_name_id")
    return keys.renumber_ids(deduped, "company_name", "company_name_id")


RENUMBER_IDS_SQL = f"""
SELECT company_name_id AS old_id, CAST(row_number() OVER (ORDER BY company_name_id) AS BIGINT) AS new_id,
       company_name FROM ({DEDUP_DIMENSION_SQL})
"""


# ---------------------------------------------------------------- loads

def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new warehouse from all landing rows; one row per written table with its count."""
    return wh.first_load(spark, work_path(spark, "first-load"), source(spark, data_dir, "landing_postings"),
                         source(spark, data_dir, "job_sites"), source(spark, data_dir, "gazetteer"))


FIRST_LOAD_SQL = BUILD_STAR_SQL


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing rows one run date at a time into a new warehouse; the final fact table."""
    return wh.incremental_load(spark, work_path(spark, "incremental"), source(spark, data_dir, "landing_postings"),
                               source(spark, data_dir, "job_sites"), source(spark, data_dir, "gazetteer"))


class Stopped(RuntimeError):
    """Raised to end a load part-way on purpose."""


def stop_at(wanted: int):
    """A progress function that ends a load at its n-th step."""
    steps = itertools.count(1)

    def progress(step: str) -> None:
        if next(steps) == wanted:
            raise Stopped(f"stopped after {step}")

    return progress


def resume_interrupted_load(spark: SparkSession, data_dir: str, steps: tuple[int, ...] = (4, 11)) -> DataFrame:
    """Interrupt an incremental load during its table writes and again between batches, then finish it; the final fact table."""
    args = (spark, work_path(spark, "resumed"), source(spark, data_dir, "landing_postings"),
            source(spark, data_dir, "job_sites"), source(spark, data_dir, "gazetteer"))
    for step in steps:
        with contextlib.suppress(Stopped):
            wh.incremental_load(*args, progress=stop_at(step))
    return wh.incremental_load(*args)


def apply_corrected_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV drops, then put corrected files in the place of the faulty ones; readable rows with file and record number.

    ``X_retry.csv`` corrects ``X.csv`` of the same folder.  A file that does not match its header corrects nothing.
    """
    parsed = csv_landing.parse_csv_objects(source(spark, data_dir, "csv_objects")).checkpoint(eager=True)
    files = parsed.groupBy("object_key").agg(F.bool_and(F.col("file_error").isNull()).alias("accepted"))
    originals = files.select(F.col("object_key").alias("source_file"), F.regexp_replace(
        "object_key", r"\.csv$", "_retry.csv").alias("corrected_by"))
    pairs = originals.join(files.withColumnRenamed("object_key", "corrected_by"), "corrected_by").checkpoint(eager=True)
    corrections = pairs.select(F.col("corrected_by").alias("source_file"))
    replaced = pairs.where("accepted").select("source_file", "corrected_by")
    landing = csv_landing.landing_from_parsed(parsed).select(*POSTING_FIELDS, *LINEAGE)
    sites, gazetteer, path = source(spark, data_dir, "job_sites"), source(spark, data_dir, "gazetteer"), work_path(spark, "corrected")
    wh.first_load(spark, path, landing.join(corrections, "source_file", "left_anti"), sites, gazetteer)
    corrected = landing.join(corrections, "source_file", "left_semi").join(replaced, "source_file", "left_anti")
    wh.replace_facts(spark, path, corrected, replaced, sites, gazetteer, "corrected files")
    return views.listings_with_lineage(wh.open_warehouse(spark, path))
