"""Readable posting rows and the three role views over the warehouse tables.

The role views join the fact to six dimensions (all but the description),
keep titles containing a role's text (case-sensitive substring), collapse
repeat sightings that agree on all seven listing columns, and sort by date
with NULL dates last.  The title filter is applied to the title dimension
before it meets the fact, so the fact is cut down by the first join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.schemas import LISTING_COLUMNS

# Role view name -> the text its titles must contain (case-sensitive).
ROLE_VIEWS = {
    "cloud_engineering_jobs": "Cloud",
    "data_analyst_jobs": "Analyst",
    "data_engineering_jobs": "Data Engineer",
}

# Role name used in reports -> the text its titles must contain.
ROLES = {"cloud": "Cloud", "analyst": "Analyst", "data_engineering": "Data Engineer"}

_STAR_FROM = """
FROM fact_job_data f
JOIN dim_job_title t ON f.job_title_id = t.job_title_id
JOIN dim_company c ON f.company_name_id = c.company_name_id
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_job_url u ON f.job_url_id = u.job_url_id
JOIN dim_date d ON f.date_extracted_id = d.date_extracted_id
JOIN dim_website w ON f.website_name_id = w.website_name_id
"""

_LISTING_SELECT = ("t.job_title, c.company_name, l.location, f.salary_range, d.date, "
                   "w.website_name, u.job_url")


def role_view_sql(text: str) -> str:
    """Spark SQL of a role view over the registered warehouse tables."""
    literal = text.replace("'", "''")
    return (f"SELECT DISTINCT {_LISTING_SELECT} {_STAR_FROM}"
            f"WHERE contains(t.job_title, '{literal}') ORDER BY d.date ASC NULLS LAST")


def register_warehouse(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose warehouse tables as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def define_role_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the warehouse tables and define the three role views; return the view names."""
    register_warehouse(spark, tables)
    for view, text in ROLE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {role_view_sql(text)}")
    return list(ROLE_VIEWS)


def star_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One readable row per fact row: the seven listing columns."""
    f = tables["fact_job_data"]
    out = (f.join(tables["dim_job_title"], "job_title_id")
           .join(tables["dim_company"], "company_name_id")
           .join(tables["dim_location"].select("location_id", "location"), "location_id")
           .join(tables["dim_job_url"], "job_url_id")
           .join(tables["dim_date"].select("date_extracted_id", "date"), "date_extracted_id")
           .join(tables["dim_website"].select("website_name_id", "website_name"), "website_name_id"))
    return out.select(*LISTING_COLUMNS)


def described_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The star's readable rows with coordinates and salary bounds, repeats kept."""
    f = tables["fact_job_data"]
    out = (f.join(tables["dim_job_title"], "job_title_id")
           .join(tables["dim_company"], "company_name_id")
           .join(tables["dim_location"], "location_id")
           .join(tables["dim_job_url"], "job_url_id")
           .join(tables["dim_date"].select("date_extracted_id", "date"), "date_extracted_id")
           .join(tables["dim_website"].select("website_name_id", "website_name"), "website_name_id"))
    return out.select("job_title", "company_name", "location", "latitude", "longitude", "salary_range", "min_salary",
                      "max_salary", "date", "website_name", "job_url")


def listings_with_lineage(tables: dict[str, DataFrame]) -> DataFrame:
    """(object_key, record_no) and the seven listing columns of every loaded fact."""
    f = tables["fact_job_data"]
    out = (f.join(tables["dim_job_title"], "job_title_id")
           .join(tables["dim_company"], "company_name_id")
           .join(tables["dim_location"].select("location_id", "location"), "location_id")
           .join(tables["dim_job_url"], "job_url_id")
           .join(tables["dim_date"].select("date_extracted_id", "date"), "date_extracted_id")
           .join(tables["dim_website"].select("website_name_id", "website_name"), "website_name_id"))
    return out.select(F.col("source_file").alias("object_key"), F.col("line_no").alias("record_no"), *LISTING_COLUMNS)


def distinct_listings(rows: DataFrame) -> DataFrame:
    """Collapse rows that agree on all seven listing columns (NULL equals NULL)."""
    return rows.select(*LISTING_COLUMNS).distinct()


def order_by_date(listings: DataFrame) -> DataFrame:
    """Sort by date ascending, NULL dates last."""
    return listings.orderBy(F.col("date").asc_nulls_last())


def filter_title_like(df: DataFrame, text: str, title_col: str = "job_title") -> DataFrame:
    """Rows whose title contains ``text`` (case-sensitive, no trimming); NULL never matches."""
    return df.where(F.col(title_col).contains(text))


def all_role_listings(tables: dict[str, DataFrame]) -> DataFrame:
    """The listings of all role views, each with its ``view_name``, from one pass over the fact."""
    wanted = reduce(Column.__or__, [F.col("job_title").contains(text) for text in ROLE_VIEWS.values()])
    listings = distinct_listings(star_rows(dict(tables, dim_job_title=tables["dim_job_title"].where(wanted))))
    named = F.array_compact(F.array(*[F.when(F.col("job_title").contains(text), F.lit(view))
                                      for view, text in ROLE_VIEWS.items()]))
    return listings.select(F.explode(named).alias("view_name"), *LISTING_COLUMNS)


def role_listings(tables: dict[str, DataFrame], text: str) -> DataFrame:
    """A role view built with the DataFrame API (same result as the SQL view)."""
    titles = filter_title_like(tables["dim_job_title"], text)
    slim = dict(tables, dim_job_title=titles)
    return order_by_date(distinct_listings(star_rows(slim)))
