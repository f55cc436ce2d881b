"""Reporting jobs over the landing rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobstar.jobs.common import LANDING_SQL, ORDERED_SQL, TIMESTAMP_SQL, landing, ordered_rows, source
from jobstar.jobs.field_jobs import SALARY_MAX_EXPR_SQL, SALARY_MIN_EXPR_SQL
from jobstar.operators import analytics, components, extract, learning, similarity

_log = logging.getLogger(__name__)

_RUN_DATE_SQL = ("try_strptime(regexp_extract(source_file, '(?:^|/)(\\d{4}/\\d{2}/\\d{2})/', 1), "
                 "'%Y/%m/%d')::DATE")

_SIGHTINGS_SQL = f"""
SELECT *, {_RUN_DATE_SQL} AS run_date, {TIMESTAMP_SQL.format(t='date_extracted')} AS stamp
FROM (SELECT DISTINCT * FROM ({LANDING_SQL}))
"""

_ROLES_SQL = """
(SELECT 'cloud' AS role, 'Cloud' AS txt UNION ALL SELECT 'analyst', 'Analyst'
 UNION ALL SELECT 'data_engineering', 'Data Engineer')
"""


def posting_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when each posting URL was sighted across runs."""
    return analytics.posting_sightings(landing(spark, data_dir))


POSTING_SIGHTINGS_SQL = f"""
SELECT job_url, count(*) AS sightings, count(DISTINCT run_date) AS run_days, min(run_date) AS first_run,
       max(run_date) AS last_run, min(stamp) AS first_seen, max(stamp) AS last_seen,
       count(DISTINCT website_name) AS sites
FROM ({_SIGHTINGS_SQL}) WHERE job_url IS NOT NULL GROUP BY job_url
"""


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary bounds per role and site over distinct listings."""
    return analytics.salary_by_role(landing(spark, data_dir))


SALARY_BY_ROLE_SQL = f"""
WITH listings AS (
  SELECT DISTINCT job_title, company_name, location, salary_range,
         CAST({TIMESTAMP_SQL.format(t='date_extracted')} AS DATE) AS date, website_name, job_url
  FROM ({LANDING_SQL})),
valued AS (
  SELECT r.role, l.website_name, {SALARY_MIN_EXPR_SQL} AS min_salary, {SALARY_MAX_EXPR_SQL} AS max_salary
  FROM listings l JOIN {_ROLES_SQL} r ON contains(l.job_title, r.txt))
SELECT role, website_name, count(*) AS listings, count(min_salary) AS with_min,
       min(min_salary) AS lowest_min, max(max_salary) AS highest_max, CAST(avg(min_salary) AS DOUBLE) AS avg_min
FROM valued GROUP BY role, website_name
"""


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings whose salary text changed since the posting's previous sighting."""
    return analytics.salary_changes(landing(spark, data_dir))


SALARY_CHANGES_SQL = f"""
SELECT source_file, line_no, job_url, changed_at, old_salary, new_salary FROM (
  SELECT source_file, line_no, job_url, stamp AS changed_at, salary_range AS new_salary,
         lag(salary_range) OVER w AS old_salary, row_number() OVER w AS rn
  FROM ({_SIGHTINGS_SQL}) WHERE job_url IS NOT NULL AND stamp IS NOT NULL
  WINDOW w AS (PARTITION BY job_url ORDER BY stamp, source_file, line_no))
WHERE rn > 1 AND old_salary IS DISTINCT FROM new_salary
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how many stamped rows arrive after their capture day, and how late."""
    return analytics.late_rows_report(landing(spark, data_dir))


LATE_ROWS_REPORT_SQL = f"""
SELECT website_name, count(stamp) AS rows,
       count(CASE WHEN CAST(stamp AS DATE) < run_date THEN 1 END) AS late_rows,
       CAST(coalesce(max(CASE WHEN CAST(stamp AS DATE) < run_date THEN run_date - CAST(stamp AS DATE) END), 0) AS INTEGER)
         AS max_days_late
FROM ({_SIGHTINGS_SQL}) GROUP BY website_name
"""


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 companies with the most distinct posting URLs."""
    return analytics.top_hiring_companies(landing(spark, data_dir))


TOP_HIRING_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INTEGER) AS rank, company_name, postings
FROM (SELECT company_name, count(DISTINCT job_url) AS postings FROM ({LANDING_SQL})
      WHERE company_name IS NOT NULL AND job_url IS NOT NULL GROUP BY company_name)
ORDER BY postings DESC, company_name LIMIT 20
"""


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles differing only in case or white space from another title."""
    return analytics.title_variants(landing(spark, data_dir))


TITLE_VARIANTS_SQL = f"""
WITH t AS (
  SELECT job_title, count(*) AS rows,
         lower(trim(regexp_replace(job_title, '[\\s\\x{{0B}}\\x{{85}}\\pZ]+', ' ', 'g'))) AS canonical
  FROM ({LANDING_SQL}) WHERE job_title IS NOT NULL GROUP BY job_title)
SELECT job_title, canonical, rows FROM t
WHERE canonical IN (SELECT canonical FROM t GROUP BY canonical HAVING count(*) >= 2)
"""


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting URLs per site and run month."""
    return analytics.approx_distinct_postings(landing(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of yearly lower salary bounds per role."""
    return analytics.approx_salary_quantiles(landing(spark, data_dir))


def posting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting URLs grouped into reposts of the same job (connected components)."""
    return components.posting_clusters(landing(spark, data_dir))


POSTING_CLUSTERS_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM ({LANDING_SQL})),
nodes AS (SELECT DISTINCT job_url AS url FROM l WHERE job_url IS NOT NULL),
pairs AS (SELECT DISTINCT job_url AS url, company_name, job_title, job_description FROM l
          WHERE job_url IS NOT NULL AND company_name IS NOT NULL AND job_title IS NOT NULL
            AND job_description IS NOT NULL),
edges AS (SELECT DISTINCT a.url AS src, b.url AS dst FROM pairs a JOIN pairs b
          ON a.company_name = b.company_name AND a.job_title = b.job_title
         AND a.job_description = b.job_description),
reach(url, cl) AS (SELECT url, url FROM nodes
                   UNION SELECT e.dst, r.cl FROM reach r JOIN edges e ON r.url = e.src),
labels AS (SELECT url, min(cl) AS cluster FROM reach GROUP BY url)
SELECT url AS job_url, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
"""


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different descriptions whose 5-word shingle sets have Jaccard similarity >= 0.7."""
    return similarity.near_duplicates(landing(spark, data_dir))


def predict_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned yearly salary for every posting that states none (held-out error is logged)."""
    predicted, metrics = learning.predict_missing_salary(landing(spark, data_dir))
    _log.info("predict_missing_salary held-out metrics: %s", metrics)
    return predicted


def classify_role_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """A role category for every posting, learned from its description (held-out accuracy is logged)."""
    predicted, metrics = learning.classify_role_from_description(landing(spark, data_dir))
    _log.info("classify_role_from_description held-out metrics: %s", metrics)
    return predicted


def site_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: detail captures and the share of each extracted field that was not found."""
    details = source(spark, data_dir, "detail_pages")
    fields = extract.extract_fields(details, source(spark, data_dir, "site_rules"))
    return analytics.site_extraction_health(details, fields)


def dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members each run date brought to each dimension (first appearances per day)."""
    return analytics.dimension_growth(ordered_rows(spark, data_dir))


def _first_days_sql(dimension: str, value: str) -> str:
    return (f"SELECT '{dimension}' AS dimension, run_date FROM (SELECT {value} AS v, min(run_date) AS run_date "
            f"FROM ({ORDERED_SQL}) GROUP BY v)")


DIMENSION_GROWTH_SQL = "SELECT dimension, run_date, count(*) AS new_members FROM (" + " UNION ALL ".join([
    _first_days_sql("dim_company", "company_name"),
    _first_days_sql("dim_job_title", "job_title"),
    _first_days_sql("dim_description", "job_description"),
    _first_days_sql("dim_job_url", "job_url"),
    _first_days_sql("dim_location", "location"),
    _first_days_sql("dim_date", TIMESTAMP_SQL.format(t="date_extracted")),
    _first_days_sql("dim_website", "website_name"),
]) + ") GROUP BY dimension, run_date"


def stale_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings not sighted in at least 14 of their site's later run dates (likely taken down)."""
    return analytics.stale_postings(landing(spark, data_dir))


STALE_POSTINGS_SQL = f"""
WITH s AS (SELECT * FROM ({_SIGHTINGS_SQL}) WHERE job_url IS NOT NULL AND run_date IS NOT NULL),
last AS (SELECT website_name, job_url, max(run_date) AS last_run FROM s GROUP BY website_name, job_url),
runs AS (SELECT DISTINCT website_name, run_date FROM s)
SELECT l.website_name, l.job_url, l.last_run, count(r.run_date) AS missed_runs
FROM last l LEFT JOIN runs r ON l.website_name IS NOT DISTINCT FROM r.website_name AND r.run_date > l.last_run
GROUP BY l.website_name, l.job_url, l.last_run HAVING count(r.run_date) >= 14
"""
