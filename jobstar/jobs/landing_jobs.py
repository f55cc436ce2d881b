"""Jobs over landed files: listing, CSV parsing, landing tables, sinks and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.jobs.common import LANDING_SQL, TIMESTAMP_SQL, landing, source
from jobstar.operators import validation
from jobstar.schemas import LANDING, LENGTH_LIMITS, LINEAGE, POSTING_FIELDS
from jobstar.session import work_path
from jobstar.sources import csv_landing, files, objects, tables


def scan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV objects per site/run-date folder, marking the latest one in each folder."""
    return objects.scan_prefix(source(spark, data_dir, "csv_objects"))


SCAN_PREFIX_SQL = """
SELECT object_key, regexp_extract(object_key, '^(.*)/', 1) AS folder, last_modified, size_bytes,
       object_key = max(object_key) OVER (PARTITION BY regexp_extract(object_key, '^(.*)/', 1)) AS is_last
FROM csv_objects WHERE suffix(object_key, '.csv')
"""


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting records of every landed CSV file, columns matched by header name."""
    return csv_landing.read_landing_csv(source(spark, data_dir, "csv_objects"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all sites concatenated by column name, with each site's processing rank."""
    return csv_landing.union_sources(source(spark, data_dir, "csv_objects"), source(spark, data_dir, "job_sites"))


def land_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every CSV drop into a typed landing table partitioned by site and run date; read it back."""
    root = work_path(spark, "landing")
    csv_landing.land_csv_drops(source(spark, data_dir, "csv_objects"), f"{root}/landing", f"{root}/rejected")
    landed = spark.read.parquet(f"{root}/landing")
    return landed.select(*POSTING_FIELDS, *LINEAGE, "site", "run_date")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing rows as CSV files with a header to a fresh folder and read them back."""
    path = work_path(spark, "csv")
    files.write_csv(source(spark, data_dir, "landing_postings"), path)
    return files.read_csv(spark, path, LANDING)


WRITE_CSV_SQL = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in (*POSTING_FIELDS, "source_file"))
                 + ", line_no FROM landing_postings")


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land rows into site/year/month/day folders (dynamic overwrite) and read them back."""
    path = work_path(spark, "partitioned")
    rows = files.with_landing_partitions(source(spark, data_dir, "landing_postings"))
    files.write_partitioned(rows, path)
    back = spark.read.parquet(path)
    return back.select(*POSTING_FIELDS, *LINEAGE, "site", F.col("year").cast("int"),
                       F.col("month").cast("int"), F.col("day").cast("int"))


WRITE_PARTITIONED_SQL = """
SELECT *, split_part(source_file, '/', 1) AS site,
       CAST(split_part(source_file, '/', 2) AS INTEGER) AS year,
       CAST(split_part(source_file, '/', 3) AS INTEGER) AS month,
       CAST(split_part(source_file, '/', 4) AS INTEGER) AS day
FROM landing_postings
"""


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored landing table under its declared schema, values unchanged."""
    return tables.read_source(spark, data_dir, "landing_postings")


READ_TABLE_SQL = "SELECT * FROM landing_postings"


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing rows in mode fail (a new table), then append them again; read back."""
    path = work_path(spark, "table")
    rows = tables.read_source(spark, data_dir, "landing_postings")
    tables.write_table(rows, path, "fail")
    tables.write_table(rows, path, "append")
    return tables.read_written_table(spark, path, LANDING)


WRITE_TABLE_SQL = "SELECT * FROM landing_postings UNION ALL SELECT * FROM landing_postings"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing value that would not fit its declared column, with its length."""
    return validation.conform_schema(landing(spark, data_dir))


def _violations_sql() -> str:
    parts = [f"SELECT source_file, line_no, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
             f"'length' AS reason FROM ({LANDING_SQL}) WHERE length({c}) > {limit}"
             for c, limit in LENGTH_LIMITS.items()]
    parts.append("SELECT source_file, line_no, 'date_extracted', CAST(length(date_extracted) AS INTEGER), "
                 f"'timestamp' FROM ({LANDING_SQL}) WHERE date_extracted IS NOT NULL AND "
                 f"({TIMESTAMP_SQL.format(t='date_extracted')}) IS NULL")
    return " UNION ALL ".join(parts)


CONFORM_SCHEMA_SQL = f"SELECT DISTINCT source_file, line_no, column_name, length FROM ({_violations_sql()})"


def quarantine_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside before loading, with their reasons; accepted rows, quarantined rows and the count of each are written apart."""
    rows = landing(spark, data_dir)
    accepted, quarantined = validation.split_quarantine(rows)
    root = work_path(spark, "quarantine")
    validation.write_counted({"accepted": accepted, "quarantined": quarantined}, root)
    return spark.read.parquet(f"{root}/quarantined").select(*LINEAGE, "reasons").dropDuplicates(list(LINEAGE))


QUARANTINE_LANDING_ROWS_SQL = f"""
SELECT source_file, line_no, list_sort(list_distinct(list(reason))) AS reasons
FROM ({_violations_sql()}) GROUP BY source_file, line_no
"""
