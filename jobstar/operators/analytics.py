"""Reports over landing rows: sightings, salary movements, lateness, hiring and title variants.

Inputs are landing rows with missing markers already NULL and lineage
(``source_file``, ``line_no``) present.  A *sighting* is one distinct lineage;
exact repeated file lines are one sighting.  Every aggregation here is
partial (map-side combine), so a hot company or URL is not funnelled into
one task; the one ordered comparison (salary changes) uses the skew-safe
previous-row operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.text import canonical_title
from jobstar.functions.urls import run_date
from jobstar.operators.ordering import with_previous
from jobstar.plans.members import batch_members
from jobstar.plans.views import ROLES
from jobstar.schemas import LINEAGE, LISTING_COLUMNS


def sightings(rows: DataFrame, *fields: str) -> DataFrame:
    """One row per lineage with the named fields, the run date and the parsed capture stamp."""
    # Rows with the same lineage are copies of one file line: whole-row distinct is a hash aggregate.
    return rows.select(*fields, "date_extracted", *LINEAGE).distinct().withColumns({
        "run_date": run_date(F.col("source_file")),
        "stamp": cal.parse_timestamp(F.col("date_extracted")),
    })


def posting_sightings(rows: DataFrame) -> DataFrame:
    """Per posting URL: sightings, distinct run days, first/last run and stamp, distinct sites."""
    s = sightings(rows.where(F.col("job_url").isNotNull()), "job_url", "website_name")
    return s.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("run_date").alias("run_days"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.min("stamp").alias("first_seen"),
        F.max("stamp").alias("last_seen"),
        F.countDistinct("website_name").alias("sites"),
    )


def listing_rows(rows: DataFrame) -> DataFrame:
    """The seven listing columns of each landing row (date from the capture stamp)."""
    return rows.withColumn("date", F.to_date(cal.parse_timestamp(F.col("date_extracted")))).select(
        *LISTING_COLUMNS)


def role_names(title) -> "F.Column":
    """Array of the report roles whose text the title contains (case-sensitive)."""
    tagged = [F.when(title.contains(text), F.lit(role)) for role, text in ROLES.items()]
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())


def salary_by_role(rows: DataFrame) -> DataFrame:
    """Per role and site over distinct listings: counts and salary bounds."""
    listings = listing_rows(rows).distinct()
    by_role = listings.withColumn("role", F.explode(role_names(F.col("job_title"))))
    salary = F.col("salary_range")
    valued = by_role.withColumns({"min_salary": sal.salary_min(salary), "max_salary": sal.salary_max(salary)})
    return valued.groupBy("role", "website_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("min_salary").alias("with_min"),
        F.min("min_salary").alias("lowest_min"),
        F.max("max_salary").alias("highest_max"),
        F.avg("min_salary").cast("double").alias("avg_min"),
    )


def salary_changes(rows: DataFrame) -> DataFrame:
    """Sightings whose salary text differs from the previous sighting of the same URL."""
    s = (sightings(rows, "job_url", "salary_range")
         .where(F.col("job_url").isNotNull() & F.col("stamp").isNotNull())
         .select("job_url", "stamp", "source_file", "line_no", "salary_range"))
    ordered = with_previous(s, ["job_url"], [F.col("stamp").asc(), F.col("source_file").asc(),
                                             F.col("line_no").asc()], ["salary_range"])
    changed = ordered.where(~F.col("_is_first") & ~F.col("salary_range").eqNullSafe(F.col("prev_salary_range")))
    return changed.select("source_file", "line_no", "job_url", F.col("stamp").alias("changed_at"),
                          F.col("prev_salary_range").alias("old_salary"),
                          F.col("salary_range").alias("new_salary"))


def late_rows_report(rows: DataFrame) -> DataFrame:
    """Per site: stamped rows, rows stamped before their run date, and the largest lateness in days."""
    s = sightings(rows, "website_name")
    days_late = F.datediff(F.col("run_date"), F.to_date(F.col("stamp")))
    late = F.col("stamp").isNotNull() & (days_late > 0)
    return s.groupBy("website_name").agg(
        F.count("stamp").alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def top_hiring_companies(rows: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` companies by distinct posting URLs (ties by name), ranked 1..top."""
    pairs = (rows.where(F.col("company_name").isNotNull() & F.col("job_url").isNotNull())
             .select("company_name", "job_url").distinct())
    counted = pairs.groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"))
    best = counted.orderBy(F.col("postings").desc(), F.col("company_name").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("postings").desc(), F.col("company_name").asc()))
    return best.select(rank.cast("int").alias("rank"), "company_name", "postings")


def title_variants(rows: DataFrame) -> DataFrame:
    """Titles that share a canonical form (space runs, outer spaces, case) with another title."""
    titles = (rows.where(F.col("job_title").isNotNull())
              .groupBy("job_title").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("canonical", canonical_title(F.col("job_title"))))
    shared = (titles.groupBy("canonical").agg(F.count(F.lit(1)).alias("_variants"))
              .where(F.col("_variants") >= 2).select("canonical"))
    return titles.join(shared, "canonical").select("job_title", "canonical", "rows")


def approx_distinct_postings(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct posting URLs per site and run month (HyperLogLog++)."""
    monthly = rows.withColumn("run_month", F.trunc(run_date(F.col("source_file")), "month"))
    return monthly.groupBy("website_name", "run_month").agg(
        F.approx_count_distinct("job_url", relative_error).cast("double").alias("est_postings"))


def approx_salary_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per role: count, approximate median and 90th percentile of yearly lower salary bounds."""
    salary = F.col("salary_range")
    yearly = rows.where(salary.endswith(" a year")).withColumn("min_salary", sal.salary_min(salary))
    valued = yearly.where(F.col("min_salary").isNotNull()).withColumn(
        "role", F.explode(role_names(F.col("job_title"))))
    q = F.percentile_approx("min_salary", [0.5, 0.9], accuracy)
    return valued.groupBy("role").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "role", "n", F.col("_q")[0].cast(sal.SALARY_TYPE).alias("p50"),
        F.col("_q")[1].cast(sal.SALARY_TYPE).alias("p90"))


def site_extraction_health(detail_pages: DataFrame, fields: DataFrame,
                           field_names=("job_title", "company_name", "location", "salary_range",
                                        "job_description")) -> DataFrame:
    """Per site: captures, and for each extracted field the share of captures where it was not found.

    A share that jumps for one site usually means its page layout changed.
    """
    joined = detail_pages.select("capture_id", "site").join(fields, "capture_id")
    shares = [F.avg(F.coalesce((F.col(f) == "N/A").cast("double"), F.lit(1.0))).alias(f"{f}_missing_share")
              for f in field_names]
    return joined.groupBy("site").agg(F.count(F.lit(1)).alias("captures"), *shares)


def dimension_growth(rows: DataFrame) -> DataFrame:
    """New members per dimension and run date: how many values each run date introduced first.

    ``rows`` are distinct landing rows with the first-appearance order key.
    """
    members = batch_members(rows)
    first_day = F.col("_first._run_date_key")
    return (members.groupBy(F.col("_table").alias("dimension"), first_day.alias("run_date"))
            .agg(F.count(F.lit(1)).alias("new_members")))


def stale_postings(rows: DataFrame, min_missed_runs: int = 14) -> DataFrame:
    """Postings whose last sighting is followed by at least ``min_missed_runs`` later run dates.

    A posting that stops appearing in a site's runs has usually been taken down.
    Run dates are counted per site, so a quiet site does not make its postings stale.
    """
    s = sightings(rows, "job_url", "website_name").where(F.col("job_url").isNotNull() & F.col("run_date").isNotNull())
    last = s.groupBy("website_name", "job_url").agg(F.max("run_date").alias("last_run"))
    # Each site's run dates, numbered in order: one row per site and day, so a small table.
    runs = s.select("website_name", "run_date").distinct()
    by_site = Window.partitionBy("website_name")
    numbered = runs.select(
        F.col("website_name").alias("_run_site"), F.col("run_date").alias("_run"),
        F.row_number().over(by_site.orderBy("run_date")).alias("_position"),
        F.count(F.lit(1)).over(by_site).alias("_site_runs"))
    later = (last.join(numbered, F.col("website_name").eqNullSafe(F.col("_run_site"))
                       & (F.col("last_run") == F.col("_run")))
             .select("website_name", "job_url", "last_run",
                     (F.col("_site_runs") - F.col("_position")).alias("missed_runs")))
    return later.where(F.col("missed_runs") >= min_missed_runs)
