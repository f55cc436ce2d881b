"""Declared schemas, column lists and storage limits of every table.

Types are declared once here and applied on read and write; nothing is
inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of one posting record, in landing order.
POSTING_FIELDS = (
    "job_title", "company_name", "location", "salary_range",
    "job_url", "job_description", "date_extracted", "website_name",
)

# Lineage carried by every landing row: the object it came from and its record number.
LINEAGE = ("source_file", "line_no")

# Storage limits in characters of the posting fields (website_name is not limited).
LENGTH_LIMITS = {
    "job_title": 255,
    "company_name": 255,
    "location": 255,
    "salary_range": 255,
    "job_url": 2000,
    "job_description": 30000,
}

# Columns stored beside a table's declared ones: lineage, the fact's run-date partition, and
# the description digest that lets key lookups skip reading the texts.
STORED_EXTRAS = ("source_file", "line_no", "run_date", "description_sha256")

# The columns every role view returns.
LISTING_COLUMNS = (
    "job_title", "company_name", "location", "salary_range", "date", "website_name", "job_url",
)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(8,2)": T.DecimalType(8, 2),
    "decimal(10,7)": T.DecimalType(10, 7),
}


def _struct(columns: str) -> T.StructType:
    """A schema from 'name type, name type' text; usable before any session exists."""
    fields = []
    for column in columns.split(", "):
        name, type_name = column.split(" ")
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


LANDING = _struct(
    "job_title string, company_name string, location string, salary_range string, "
    "job_url string, job_description string, date_extracted string, website_name string, "
    "source_file string, line_no bigint")

JOB_SITES = _struct("website_name string, website_url string, source_rank int")
SEARCH_TERMS = _struct("site string, term string, number_of_pages int")
SITE_RULES = _struct("site string, field string, rule_kind string, rule_value string")
GAZETTEER = _struct("name string, rank int, latitude decimal(10,7), longitude decimal(10,7)")
RESULT_PAGES = _struct(
    "capture_id bigint, site string, term string, page_no int, url string, html string, "
    "captured_at timestamp_ntz")
DETAIL_PAGES = _struct(
    "capture_id bigint, site string, url string, html string, captured_at timestamp_ntz")
CSV_OBJECTS = _struct(
    "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string")

LAND_JOB_DATA = _struct(
    "job_title string, company_name string, location string, salary_range string, "
    "job_url string, job_description string, date_extracted string, website_name string")

DIM_COMPANY = _struct("company_name_id bigint, company_name string")
DIM_JOB_TITLE = _struct("job_title_id bigint, job_title string")
DIM_DESCRIPTION = _struct("job_description_id bigint, job_description string")
DIM_JOB_URL = _struct("job_url_id bigint, job_url string")
DIM_LOCATION = _struct(
    "location_id bigint, location string, latitude decimal(10,7), longitude decimal(10,7)")
DIM_DATE = _struct(
    "date_extracted_id bigint, date_uuid string, year int, month int, day int, date date, "
    "timestamp string, date_extracted timestamp_ntz, quarter int, day_of_week string, "
    "month_name string, is_month_start boolean, is_month_end boolean, is_leap_year boolean, "
    "is_quarter_start boolean, is_quarter_end boolean")
DIM_WEBSITE = _struct("website_name_id bigint, website_name string, website_url string")
FACT_JOB_DATA = _struct(
    "unique_id string, date_uuid string, job_title_id bigint, company_name_id bigint, "
    "location_id bigint, job_url_id bigint, job_description_id bigint, "
    "date_extracted_id bigint, website_name_id bigint, salary_range string, "
    "min_salary decimal(8,2), max_salary decimal(8,2), full_time_flag boolean, "
    "contract_flag boolean, competitive_flag boolean")

LISTING = _struct(
    "job_title string, company_name string, location string, salary_range string, "
    "date date, website_name string, job_url string")

# Source tables by name, so a folder of Parquet tables is read without inference.
SOURCE_SCHEMAS = {
    "landing_postings": LANDING,
    "job_sites": JOB_SITES,
    "search_terms": SEARCH_TERMS,
    "site_rules": SITE_RULES,
    "gazetteer": GAZETTEER,
    "result_pages": RESULT_PAGES,
    "detail_pages": DETAIL_PAGES,
    "csv_objects": CSV_OBJECTS,
}

# Warehouse tables in load order: landing, the dimensions, then the fact.
WAREHOUSE_SCHEMAS = {
    "land_job_data": LAND_JOB_DATA,
    "dim_company": DIM_COMPANY,
    "dim_job_title": DIM_JOB_TITLE,
    "dim_description": DIM_DESCRIPTION,
    "dim_job_url": DIM_JOB_URL,
    "dim_location": DIM_LOCATION,
    "dim_date": DIM_DATE,
    "dim_website": DIM_WEBSITE,
    "fact_job_data": FACT_JOB_DATA,
}

# Primary key of each warehouse table (the landing table has none).
PRIMARY_KEYS = {
    "dim_company": "company_name_id",
    "dim_job_title": "job_title_id",
    "dim_description": "job_description_id",
    "dim_job_url": "job_url_id",
    "dim_location": "location_id",
    "dim_date": "date_uuid",
    "dim_website": "website_name_id",
    "fact_job_data": "unique_id",
}

# Fact column -> (dimension table, dimension key) for the seven foreign keys.
FOREIGN_KEYS = {
    "job_title_id": ("dim_job_title", "job_title_id"),
    "company_name_id": ("dim_company", "company_name_id"),
    "location_id": ("dim_location", "location_id"),
    "job_url_id": ("dim_job_url", "job_url_id"),
    "job_description_id": ("dim_description", "job_description_id"),
    "date_extracted_id": ("dim_date", "date_extracted_id"),
    "website_name_id": ("dim_website", "website_name_id"),
}
