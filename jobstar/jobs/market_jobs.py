"""Jobs about the job market: skills, yearly pay, posting versions, alerts, places, and the stored role views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.urls import run_date
from jobstar.jobs.common import LANDING_SQL, TIMESTAMP_SQL, landing, source, warehouse_folder
from jobstar.jobs.field_jobs import SALARY_MAX_EXPR_SQL, SALARY_MIN_EXPR_SQL
from jobstar.jobs.warehouse_jobs import BATCH_CUTOFF
from jobstar.operators import market
from jobstar.plans import views, warehouse
from jobstar.session import work_path

_DAY_SQL = "try_strptime(regexp_extract(source_file, '(?:^|/)(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d')::DATE"


def _two_runs(rows: DataFrame) -> list[DataFrame]:
    """Landing rows as two runs, the earlier run dates first."""
    before = F.coalesce(run_date(F.col("source_file")) < F.lit(BATCH_CUTOFF).cast("date"), F.lit(False))
    return [rows.where(before), rows.where(~before)]


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills postings ask for, per role and month."""
    return market.skill_demand(landing(spark, data_dir))


SKILL_DEMAND_SQL = f"""
WITH r AS (SELECT role, date_trunc('month', {_DAY_SQL})::DATE AS month, job_url, job_description
           FROM ({LANDING_SQL}) JOIN (VALUES ('cloud', 'Cloud'), ('analyst', 'Analyst'), ('data_engineering', 'Data Engineer'))
             t(role, txt) ON contains(job_title, txt) WHERE job_url IS NOT NULL),
s AS (SELECT unnest([{", ".join(f"'{s}'" for s in market.SKILLS)}]) AS skill),
m AS (SELECT role, month, skill, count(DISTINCT job_url) AS postings,
             count(DISTINCT CASE WHEN regexp_matches(job_description, '(^|[^\\pL\\pN])' || skill || '([^\\pL\\pN]|$)', 'i')
                                 THEN job_url END) AS mentions
      FROM r, s GROUP BY ALL)
SELECT role, month, skill, postings, mentions, mentions / postings AS share FROM m
"""


def salary_annualised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct salary text on a yearly scale."""
    return market.annualised(source(spark, data_dir, "landing_postings").select("salary_range").distinct())


_N = "£([0-9,.]+)"


def _monthly_sql(pattern: str, group: int) -> str:
    return (f"CASE WHEN regexp_full_match(salary_range, '{pattern}') THEN "
            f"try_cast(replace(regexp_extract(salary_range, '{pattern}', {group}), ',', '') AS DECIMAL(8,2)) END")


SALARY_ANNUALISED_SQL = f"""
WITH a AS (SELECT salary_range, coalesce({SALARY_MIN_EXPR_SQL}, {_monthly_sql(f"{_N} - {_N} a month", 1)}) AS low,
                  coalesce({SALARY_MAX_EXPR_SQL}, {_monthly_sql(f"{_N} - {_N} a month", 2)},
                           {_monthly_sql(f"{_N} a month", 1)}) AS high
           FROM (SELECT DISTINCT salary_range FROM landing_postings)),
p AS (SELECT *, CASE WHEN low IS NOT NULL OR high IS NOT NULL THEN regexp_extract(salary_range, '[a-z]+$') END AS pay_period FROM a),
y AS (SELECT *, CASE pay_period WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'day' THEN 260 WHEN 'hour' THEN 1950 END AS n FROM p)
SELECT salary_range, pay_period, low * n AS min_yearly, high * n AS max_yearly,
       coalesce((low::DOUBLE + high::DOUBLE) / 2, low::DOUBLE, high::DOUBLE) * n AS yearly
FROM y
"""


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each posting, from sightings recorded in two runs."""
    store = work_path(spark, "sightings")
    for rows in _two_runs(landing(spark, data_dir)):
        market.record_sightings(spark, store, rows)
    return market.posting_versions(spark.read.parquet(store))


_STATE_SQL = "job_title, company_name, location, salary_range, job_description"
POSTING_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT job_url, {_STATE_SQL}, source_file, line_no, {TIMESTAMP_SQL.format(t='date_extracted')} AS stamp
           FROM ({LANDING_SQL}) WHERE job_url IS NOT NULL),
c AS (SELECT *, row({_STATE_SQL}) IS DISTINCT FROM lag(row({_STATE_SQL})) OVER w AS changed
      FROM s WHERE stamp IS NOT NULL WINDOW w AS (PARTITION BY job_url ORDER BY stamp, source_file, line_no)),
v AS (SELECT *, sum(changed::INT) OVER (PARTITION BY job_url ORDER BY stamp, source_file, line_no) AS version FROM c),
g AS (SELECT job_url, version::INT AS version, {_STATE_SQL}, min(stamp) AS valid_from, count(*) AS sightings FROM v GROUP BY ALL)
SELECT job_url, version, {_STATE_SQL}, valid_from,
       lead(valid_from) OVER (PARTITION BY job_url ORDER BY version) AS valid_to, sightings
FROM g
"""


def new_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New postings for each search term, from alerts given in two runs."""
    store = work_path(spark, "alerts")
    for rows in _two_runs(landing(spark, data_dir)):
        market.alert_run(spark, store, rows, source(spark, data_dir, "search_terms"))
    return spark.read.parquet(f"{store}/alerts")


NEW_JOB_ALERTS_SQL = f"""
WITH r AS (SELECT *, {_DAY_SQL} AS run_date FROM (SELECT DISTINCT * FROM ({LANDING_SQL})) WHERE job_url IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY job_url ORDER BY run_date NULLS LAST, source_file, line_no) AS of_url,
             row_number() OVER (PARTITION BY company_name, job_title, job_description
                                ORDER BY run_date NULLS LAST, source_file, line_no) AS of_content
      FROM r)
SELECT run_date, term, job_url, job_title, company_name, location, salary_range, website_name
FROM n JOIN (SELECT DISTINCT term FROM search_terms) ON contains(lower(job_title), lower(term))
WHERE of_url = 1 AND (of_content = 1 OR company_name IS NULL OR job_title IS NULL OR job_description IS NULL)
"""


def local_job_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings at each place and within commuting distance of it; unplaced locations are stored beside the result."""
    placed = market.placed_postings(landing(spark, data_dir), source(spark, data_dir, "gazetteer")).checkpoint()
    market.unplaced_locations(placed).write.parquet(work_path(spark, "unplaced-locations"))
    return market.local_market(placed)


LOCAL_JOB_MARKET_SQL = f"""
WITH g AS (SELECT place, latitude, longitude FROM (
             SELECT lower(trim(name, '  ')) AS place, latitude, longitude,
                    row_number() OVER (PARTITION BY lower(trim(name, '  '))
                                       ORDER BY rank NULLS LAST, latitude, longitude) AS rn FROM gazetteer) WHERE rn = 1),
p AS (SELECT DISTINCT job_url, lower(trim(location, '  ')) AS whole,
             trim(regexp_replace(regexp_replace(lower(trim(location, '  ')), '^hybrid remote in ', ''), ',.*', ''), '  ') AS town
      FROM ({LANDING_SQL}) WHERE job_url IS NOT NULL AND location IS NOT NULL),
t AS (SELECT DISTINCT g.*, job_url FROM p JOIN g
      ON place = CASE WHEN whole IN (SELECT place FROM g) THEN whole ELSE town END)
SELECT a.place, a.latitude, a.longitude,
       count(DISTINCT CASE WHEN a.place = b.place THEN b.job_url END) AS local_postings,
       count(DISTINCT b.job_url) AS nearby_postings
FROM (SELECT DISTINCT place, latitude, longitude FROM t) a JOIN t b
  ON 12742 * asin(sqrt(pow(sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2), 2)
     + cos(radians(a.latitude::DOUBLE)) * cos(radians(b.latitude::DOUBLE))
       * pow(sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2), 2))) <= 50
GROUP BY ALL
"""


def query_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings of all role views, served from the folder of a stored warehouse."""
    return views.all_role_listings(warehouse.open_warehouse(spark, warehouse_folder(spark, data_dir)))


QUERY_STORED_WAREHOUSE_SQL = f"""
SELECT DISTINCT view_name, job_title, company_name, location, salary_range,
       {TIMESTAMP_SQL.format(t='date_extracted')}::DATE AS date, website_name, job_url
FROM ({LANDING_SQL}) JOIN (VALUES {", ".join(f"('{v}', '{t}')" for v, t in views.ROLE_VIEWS.items())}) t(view_name, txt)
  ON contains(job_title, txt)
"""


def vacancy_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, the share of postings that are still advertised after each number of days."""
    return market.vacancy_durations(landing(spark, data_dir))


VACANCY_DURATIONS_SQL = f"""
WITH d AS (SELECT job_url, job_title, {_DAY_SQL} AS run FROM ({LANDING_SQL})),
p AS (SELECT job_url, min(run) AS first, max(run) AS last FROM d WHERE job_url IS NOT NULL GROUP BY job_url),
r AS (SELECT DISTINCT job_url, role FROM d JOIN (VALUES ('cloud', 'Cloud'), ('analyst', 'Analyst'), ('data_engineering', 'Data Engineer'))
        t(role, txt) ON contains(job_title, txt) WHERE job_url IS NOT NULL),
l AS (SELECT role, CAST(last - first AS INTEGER) AS days, (SELECT max(run) FROM d) - last > 14 AS gone
      FROM p JOIN r USING (job_url) WHERE last IS NOT NULL),
c AS (SELECT role, days, count(*) AS closed FROM l WHERE gone GROUP BY role, days),
k AS (SELECT c.role, c.days, (SELECT count(*) FROM l WHERE l.role = c.role AND l.days >= c.days) AS at_risk, c.closed FROM c)
SELECT role, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY role ORDER BY days) AS share_open FROM k
"""
