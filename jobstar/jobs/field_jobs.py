"""Jobs that show one column function over the distinct values it applies to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.missing import markers_sql_list, normalize_missing as convert_markers
from jobstar.functions.urls import site_from_url as site_of_url
from jobstar.jobs.common import LANDING_SQL, TIMESTAMP_SQL, source
from jobstar.schemas import LINEAGE, POSTING_FIELDS


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "landing_postings")


def _distinct_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("salary_range").distinct()


# DuckDB expressions of the salary formats over a column named salary_range.
_N = "([0-9,.]+)"
_I = "([0-9,]+)"


def _amount_sql(pattern: str, group: int) -> str:
    return (f"CASE WHEN regexp_full_match(salary_range, '{pattern}') THEN "
            f"try_cast(replace(regexp_extract(salary_range, '{pattern}', {group}), ',', '') AS DECIMAL(8,2)) END")


SALARY_MIN_EXPR_SQL = "coalesce(" + ", ".join([
    _amount_sql(f"£{_N} - £{_N} a year", 1),
    _amount_sql(f"From £{_N} a year", 1),
    _amount_sql(f"£{_N} a year", 1),
    _amount_sql(f"£{_N} - £{_N} an hour", 1),
    _amount_sql(f"£{_I} - £{_I} a day", 1),
]) + ")"

SALARY_MAX_EXPR_SQL = "coalesce(" + ", ".join([
    _amount_sql(f"£{_N} - £{_N} a year", 2),
    _amount_sql(f"Up to £{_I} a year", 1),
    _amount_sql(f"£{_N} - £{_N} an hour", 2),
    _amount_sql(f"£{_N} an hour", 1),
    _amount_sql(f"£{_N} - £{_N} a day", 2),
    _amount_sql(f"£{_N} a day", 1),
]) + ")"


def salary_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower salary bound of each distinct salary text."""
    return _distinct_salaries(spark, data_dir).select(
        "salary_range", sal.salary_min(F.col("salary_range")).alias("min_salary"))


SALARY_MIN_SQL = (f"SELECT salary_range, {SALARY_MIN_EXPR_SQL} AS min_salary "
                  "FROM (SELECT DISTINCT salary_range FROM landing_postings)")


def salary_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper salary bound of each distinct salary text."""
    return _distinct_salaries(spark, data_dir).select(
        "salary_range", sal.salary_max(F.col("salary_range")).alias("max_salary"))


SALARY_MAX_SQL = (f"SELECT salary_range, {SALARY_MAX_EXPR_SQL} AS max_salary "
                  "FROM (SELECT DISTINCT salary_range FROM landing_postings)")


def flag_full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time flag of each distinct salary text."""
    return _distinct_salaries(spark, data_dir).select(
        "salary_range", sal.flag_full_time(F.col("salary_range")).alias("full_time_flag"))


def _contains_any_sql(words) -> str:
    return "coalesce(" + " OR ".join(f"contains(salary_range, '{w}')" for w in words) + ", FALSE)"


FLAG_FULL_TIME_SQL = (f"SELECT salary_range, {_contains_any_sql(sal.FULL_TIME_WORDS)} AS full_time_flag "
                      "FROM (SELECT DISTINCT salary_range FROM landing_postings)")


def flag_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract flag of each distinct salary text."""
    return _distinct_salaries(spark, data_dir).select(
        "salary_range", sal.flag_contract(F.col("salary_range")).alias("contract_flag"))


FLAG_CONTRACT_SQL = (f"SELECT salary_range, {_contains_any_sql(sal.CONTRACT_WORDS)} AS contract_flag "
                     "FROM (SELECT DISTINCT salary_range FROM landing_postings)")


def flag_competitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitive (no stated salary) flag of each distinct salary text."""
    return _distinct_salaries(spark, data_dir).select(
        "salary_range", sal.flag_competitive(F.col("salary_range")).alias("competitive_flag"))


FLAG_COMPETITIVE_SQL = (f"SELECT salary_range, (salary_range IS NULL OR salary_range IN ({markers_sql_list()})) "
                        "AS competitive_flag FROM (SELECT DISTINCT salary_range FROM landing_postings)")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct capture-date text with its naive timestamp (NULL when not a valid stamp)."""
    texts = _raw(spark, data_dir).select("date_extracted").distinct()
    return texts.select("date_extracted", cal.parse_timestamp(F.col("date_extracted")).alias("ts"))


PARSE_TIMESTAMP_SQL = (f"SELECT date_extracted, {TIMESTAMP_SQL.format(t='date_extracted')} AS ts "
                       "FROM (SELECT DISTINCT date_extracted FROM landing_postings)")


def _distinct_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    stamps = _raw(spark, data_dir).select(cal.parse_timestamp(F.col("date_extracted")).alias("date_extracted"))
    return stamps.where(F.col("date_extracted").isNotNull()).distinct()


_STAMPS_SQL = (f"SELECT DISTINCT {TIMESTAMP_SQL.format(t='date_extracted')} AS date_extracted "
               "FROM landing_postings")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct capture timestamp."""
    ts = F.col("date_extracted")
    parts = cal.date_parts(ts)
    return _distinct_stamps(spark, data_dir).select(
        "date_extracted", *[parts[k].alias(k) for k in
                            ("year", "month", "day", "date", "timestamp", "quarter", "day_of_week", "month_name")])


DATE_PARTS_SQL = f"""
SELECT date_extracted, CAST(year(date_extracted) AS INTEGER) AS year, CAST(month(date_extracted) AS INTEGER) AS month,
       CAST(day(date_extracted) AS INTEGER) AS day, CAST(date_extracted AS DATE) AS date,
       strftime(date_extracted, '%H:%M:%S') AS timestamp, CAST(quarter(date_extracted) AS INTEGER) AS quarter,
       dayname(date_extracted) AS day_of_week, monthname(date_extracted) AS month_name
FROM ({_STAMPS_SQL}) WHERE date_extracted IS NOT NULL
"""


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter and leap-year flags of each distinct capture timestamp."""
    flags = cal.calendar_flags(F.col("date_extracted"))
    return _distinct_stamps(spark, data_dir).select(
        "date_extracted", *[flags[k].alias(k) for k in
                            ("is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end", "is_leap_year")])


CALENDAR_FLAGS_SQL = f"""
SELECT date_extracted,
       day(d) = 1 AS is_month_start,
       d = last_day(d) AS is_month_end,
       day(d) = 1 AND month(d) IN (1, 4, 7, 10) AS is_quarter_start,
       d = last_day(d) AND month(d) IN (3, 6, 9, 12) AS is_quarter_end,
       (year(d) % 4 = 0 AND year(d) % 100 <> 0) OR year(d) % 400 = 0 AS is_leap_year
FROM (SELECT date_extracted, CAST(date_extracted AS DATE) AS d FROM ({_STAMPS_SQL}) WHERE date_extracted IS NOT NULL)
"""


def row_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable UUID for each distinct capture timestamp."""
    return _distinct_stamps(spark, data_dir).select(
        "date_extracted", cal.timestamp_uuid(F.col("date_extracted")).alias("date_uuid"))


def site_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site name of each distinct non-NULL posting URL."""
    urls = _raw(spark, data_dir).select("job_url").where(F.col("job_url").isNotNull()).distinct()
    return urls.select("job_url", site_of_url(F.col("job_url")).alias("site"))


SITE_FROM_URL_SQL = """
SELECT job_url, nullif(regexp_extract(job_url, '\\.([^.]+)\\.', 1), '') AS site
FROM (SELECT DISTINCT job_url FROM landing_postings WHERE job_url IS NOT NULL)
"""


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the missing markers of the eight posting fields turned into NULL."""
    return convert_markers(_raw(spark, data_dir)).select(*POSTING_FIELDS, *LINEAGE)


NORMALIZE_MISSING_SQL = LANDING_SQL


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight posting columns of the landing table, in order, values unchanged."""
    return _raw(spark, data_dir).select(*POSTING_FIELDS)


PROJECT_COLUMNS_SQL = "SELECT " + ", ".join(POSTING_FIELDS) + " FROM landing_postings"
