"""Shared access to a data folder's tables and to a warehouse built from them."""

from __future__ import annotations

import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.missing import markers_sql_list
from jobstar.plans import star
from jobstar.plans.warehouse import stored_tables, write_star
from jobstar.schemas import POSTING_FIELDS
from jobstar.session import work_path
from jobstar.sources.tables import read_source

_lock = threading.Lock()
_built: dict[tuple[str, str, str], str] = {}


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table of the data folder under its declared schema."""
    return read_source(spark, data_dir, name)


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with missing markers turned into NULL (posting fields and lineage)."""
    return star.landing_rows(source(spark, data_dir, "landing_postings"))


def ordered_rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Distinct landing rows (one per lineage) with the first-appearance order key.

    With ``fields``, only those posting fields (and the site name) are read.
    """
    return star.distinct_rows(landing(spark, data_dir), source(spark, data_dir, "job_sites"), fields or POSTING_FIELDS)


def _files_stamp(spark: SparkSession, data_dir: str) -> str:
    """A digest of the files that a warehouse is built from: it changes when they do.  Reads no column."""
    files = reduce(DataFrame.unionByName, [
        source(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        for name in ("landing_postings", "job_sites", "gazetteer")]).distinct()
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def warehouse_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of the warehouse built from ``data_dir``, built once per session and state of its files."""
    key = (spark.sparkContext.applicationId, data_dir, _files_stamp(spark, data_dir))
    with _lock:
        if key not in _built:
            path = work_path(spark, "warehouse")
            write_star(spark, source(spark, data_dir, "landing_postings"),
                       source(spark, data_dir, "job_sites"), source(spark, data_dir, "gazetteer"), path)
            _built[key] = path
        return _built[key]


def warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine warehouse tables built from ``data_dir`` (declared types, the fact with its lineage)."""
    return stored_tables(spark, warehouse_folder(spark, data_dir))


# DuckDB texts shared by the reference SQL of many jobs.  LANDING_SQL converts the
# missing markers of the eight posting fields to NULL and keeps lineage; ORDERED_SQL
# adds the first-appearance order key (run date, site rank with unlisted sites last).
LANDING_SQL = (
    "SELECT "
    + ", ".join(f"CASE WHEN {c} IN ({markers_sql_list()}) THEN NULL ELSE {c} END AS {c}"
                for c in POSTING_FIELDS)
    + ", source_file, line_no FROM landing_postings"
)

ORDERED_SQL = f"""
SELECT l.*,
       coalesce(try_strptime(regexp_extract(l.source_file, '(?:^|/)(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 1),
                             '%Y/%m/%d')::DATE, DATE '9999-12-31') AS run_date,
       coalesce(s.source_rank, 2147483647) AS site_rank
FROM ({LANDING_SQL}) l LEFT JOIN job_sites s ON l.website_name = s.website_name
"""

# The accepted capture-stamp form, as a DuckDB expression over a text column named t.
TIMESTAMP_SQL = ("CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
                 "THEN try_cast({t} AS TIMESTAMP) END")


def dimension_sql(value: str, id_col: str, value_expr: str | None = None, where: str = "TRUE") -> str:
    """DuckDB text numbering the distinct values of a column by first appearance."""
    expr = value_expr or value
    return f"""
WITH o AS (SELECT {expr} AS v, run_date, site_rank, source_file, line_no FROM ({ORDERED_SQL}) WHERE {where}),
f AS (SELECT v, run_date, site_rank, source_file, line_no,
             row_number() OVER (PARTITION BY v ORDER BY run_date, site_rank, source_file, line_no) AS rn
      FROM o)
SELECT CAST(row_number() OVER (ORDER BY run_date, site_rank, source_file, line_no, v NULLS FIRST) AS BIGINT)
         AS {id_col}, v AS {value}
FROM f WHERE rn = 1
"""
