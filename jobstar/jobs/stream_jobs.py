"""Streaming jobs: each drains its source table as a stream and returns the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobstar.jobs.common import source
from jobstar.operators import extract
from jobstar.schemas import CSV_OBJECTS, DETAIL_PAGES, LANDING
from jobstar.plans import views
from jobstar.plans.warehouse import open_warehouse
from jobstar.session import work_path
from jobstar.sources.tables import table_path
from jobstar.streaming import ingest


def stream_dedup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows streamed in, repeated file lines dropped whenever they arrive, late rows kept."""
    root = work_path(spark, "stream-dedup")
    ingest.dedup_sightings(spark, table_path(data_dir, "landing_postings"), LANDING,
                           f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(LANDING).parquet(f"{root}/sink")


STREAM_DEDUP_SIGHTINGS_SQL = "SELECT DISTINCT * FROM landing_postings"


def stream_page_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records extracted from detail captures as they stream in."""
    root = work_path(spark, "stream-capture")
    rules = source(spark, data_dir, "site_rules")
    # Without captures the sink has no file to take a schema from.  A missing table fails here.
    schema = extract.extract_records(source(spark, data_dir, "detail_pages"), rules).schema
    ingest.capture_pages(spark, table_path(data_dir, "detail_pages"), DETAIL_PAGES, rules,
                         f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(schema).parquet(f"{root}/sink").select(
        "capture_id", "job_title", "company_name", "location", "salary_range", "job_url",
        "job_description", "date_extracted", "website_name")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV drops streamed into the warehouse; every loaded record with its listing columns."""
    root = work_path(spark, "stream-ingest")
    ingest.ingest_landing(spark, table_path(data_dir, "csv_objects"), CSV_OBJECTS, f"{root}/warehouse",
                          f"{root}/checkpoint", source(spark, data_dir, "job_sites"),
                          source(spark, data_dir, "gazetteer"))
    return views.listings_with_lineage(open_warehouse(spark, f"{root}/warehouse"))
