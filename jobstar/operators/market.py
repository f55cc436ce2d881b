"""The job market seen through landing rows: skills, yearly pay, posting versions, alerts and places.

Inputs are landing rows with missing markers already NULL and lineage
(``source_file``, ``line_no``) present.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.text import lookup_key, strip_unicode
from jobstar.functions.urls import run_date
from jobstar.operators.analytics import role_names
from jobstar.operators.dimensions import best_gazetteer_entries
from jobstar.sources.published import read_table_if_present
from jobstar.schemas import LINEAGE

SKILLS = ("python", "sql", "java", "scala", "spark", "kafka", "airflow", "dbt", "aws", "azure", "snowflake", "tableau")

# How many of each pay period a working year has.
PERIODS_A_YEAR = {"year": 1, "month": 12, "day": 260, "hour": 1950}

EARTH_RADIUS_KM = 6371.0

# What identifies a posting whatever its URL, and what makes a new version of it.
CONTENT = ("company_name", "job_title", "job_description")
STATE = ("job_title", "company_name", "location", "salary_range", "job_description")


def names_skill(text: Column, skill: str) -> Column:
    """Whether a text names a skill: any case, with no letter or digit directly beside it."""
    return text.rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}]){re.escape(skill)}(?![\p{{L}}\p{{N}}])")


def skill_demand(rows: DataFrame, skills: tuple[str, ...] = SKILLS) -> DataFrame:
    """Per role, run month and skill: postings, those that name the skill, and their share.

    Descriptions are searched where they are read; only one flag a skill is shuffled.
    """
    flags = {f"_{i}": F.coalesce(names_skill(F.col("job_description"), skill), F.lit(False))
             for i, skill in enumerate(skills)}
    seen = rows.where(F.col("job_url").isNotNull()).select(
        F.explode(role_names(F.col("job_title"))).alias("role"),
        F.trunc(run_date(F.col("source_file")), "month").alias("month"), "job_url",
        *[flag.alias(name) for name, flag in flags.items()])
    postings = seen.groupBy("role", "month", "job_url").agg(*[F.max(name).alias(name) for name in flags])
    counted = postings.groupBy("role", "month").agg(
        F.count(F.lit(1)).alias("postings"), *[F.count_if(F.col(name)).alias(name) for name in flags])
    by_skill = F.array(*[F.struct(F.lit(skill).alias("skill"), F.col(f"_{i}").alias("mentions"))
                         for i, skill in enumerate(skills)])
    return counted.select("role", "month", "postings", F.inline(by_skill)).select(
        "role", "month", "skill", "postings", "mentions", (F.col("mentions") / F.col("postings")).alias("share"))


def annualised(salaries: DataFrame, periods: dict[str, int] | None = None) -> DataFrame:
    """Salary texts (``salary_range``) with their pay period and yearly amounts.

    ``periods`` says how many years, months, days and hours of work make a year.
    """
    periods = periods or PERIODS_A_YEAR
    text = F.col("salary_range")
    low = F.coalesce(sal.salary_min(text), sal.monthly_min(text))
    high = F.coalesce(sal.salary_max(text), sal.monthly_max(text))
    named = F.coalesce(*[F.when(text.endswith(f" {period}"), F.lit(period)) for period in periods])
    per_year = F.coalesce(*[F.when(F.col("pay_period") == period, F.lit(n)) for period, n in periods.items()])
    paid = salaries.select("salary_range", low.alias("_low"), high.alias("_high"), named.alias("_period")).withColumn(
        "pay_period", F.when(F.coalesce("_low", "_high").isNotNull(), F.col("_period")))
    yearly = paid.select("salary_range", "pay_period", *[
        (F.col(bound) * per_year).cast("decimal(12,2)").alias(name)
        for bound, name in (("_low", "min_yearly"), ("_high", "max_yearly"))])
    both = [F.col(c).cast("double") for c in ("min_yearly", "max_yearly")]
    return yearly.withColumn("yearly", F.coalesce((both[0] + both[1]) / 2, *both))


def record_sightings(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Add a run's sightings of postings to the stored ones; those stored already are left out."""
    sighted = rows.where(F.col("job_url").isNotNull()).select(
        "job_url", *STATE, cal.parse_timestamp(F.col("date_extracted")).alias("stamp"), *LINEAGE,
        run_date(F.col("source_file")).alias("run_date")).where(F.col("stamp").isNotNull())
    stored = read_table_if_present(spark, store)
    if stored is not None:
        sighted = sighted.join(stored.select(*LINEAGE), list(LINEAGE), "left_anti").select(*sighted.columns)
    sighted.write.mode("append").parquet(store)


def posting_versions(sightings: DataFrame) -> DataFrame:
    """Versions of each posting with the time they were valid, from recorded sightings in any order.

    A version is a run of sightings, in the order of their stamps, that agree
    in all fields.  Copies of a file line count as one sighting.  A late
    sighting takes its place by its stamp, so it corrects earlier versions.
    """
    ordered = Window.partitionBy("job_url").orderBy("stamp", *LINEAGE)
    state = F.sha2(F.to_json(F.struct(*STATE)), 256)
    line = F.struct(*LINEAGE)
    marked = sightings.withColumns({"_state": state, "_line": line}).withColumns({
        "_copy": F.coalesce(F.lag("_line").over(ordered) == F.col("_line"), F.lit(False)),
        "_starts": F.coalesce(F.lag("_state").over(ordered) != F.col("_state"), F.lit(True))})
    placed = marked.where(~F.col("_copy")).withColumn("_place", F.row_number().over(ordered))
    starts = placed.where("_starts").withColumns({
        "version": F.row_number().over(ordered), "_next": F.lead("_place").over(ordered),
        "valid_to": F.lead("stamp").over(ordered)})
    totals = sightings.select("job_url", *LINEAGE).distinct().groupBy("job_url").agg(F.count(F.lit(1)).alias("_all"))
    return starts.join(totals, "job_url").select(
        "job_url", "version", *STATE, F.col("stamp").alias("valid_from"), "valid_to",
        (F.coalesce(F.col("_next"), F.col("_all") + 1) - F.col("_place")).cast("bigint").alias("sightings"))


def alert_run(spark: SparkSession, store: str, rows: DataFrame, terms: DataFrame) -> None:
    """Add the alerts of a run's rows to ``store``/alerts: one per new posting and search term in its title.

    A posting is new if no earlier row has its URL and none has the same
    company, title and description.  URLs and contents seen are kept in
    ``store``/seen between runs, so running a day again repeats no alert.
    """
    content = F.when(F.array_size(F.array_compact(F.array(*CONTENT))) == len(CONTENT),
                     F.sha2(F.to_json(F.struct(*CONTENT)), 256))
    day = run_date(F.col("source_file"))
    order = F.struct(F.coalesce(day, F.lit("9999-12-31").cast("date")).alias("day"), *LINEAGE)
    lines = rows.where(F.col("job_url").isNotNull()).select(
        order.alias("_order"), day.alias("run_date"), "job_url", content.alias("_content"), "job_title", "company_name",
        "location", "salary_range", "website_name")
    first_of_url = lines.groupBy("job_url").agg(F.min_by(F.struct(*[c for c in lines.columns if c != "job_url"]),
                                                         "_order").alias("_row")).select("job_url", "_row.*")
    first_of_content = lines.where(F.col("_content").isNotNull()).groupBy("_content").agg(F.min("_order").alias("_first"))
    new = first_of_url.join(first_of_content, "_content", "left").where(
        F.col("_first").isNull() | (F.col("_first") == F.col("_order")))
    keys = first_of_url.select(F.lit("url").alias("kind"), F.col("job_url").alias("key")).unionByName(
        first_of_content.select(F.lit("content").alias("kind"), F.col("_content").alias("key")))
    seen = read_table_if_present(spark, f"{store}/seen")
    if seen is not None:
        new = (new.join(seen.where("kind = 'url'").select(F.col("key").alias("job_url")), "job_url", "left_anti")
               .join(seen.where("kind = 'content'").select(F.col("key").alias("_content")), "_content", "left_anti"))
        keys = keys.join(seen, ["kind", "key"], "left_anti")
    wanted = terms.select("term").distinct()
    alerts = new.join(wanted, F.lower("job_title").contains(F.lower("term"))).select(
        "run_date", "term", "job_url", "job_title", "company_name", "location", "salary_range", "website_name")
    stored = read_table_if_present(spark, f"{store}/alerts")
    if stored is not None:  # left by a run that stopped before it recorded what it had seen
        alerts = alerts.join(stored.select("term", "job_url"), ["term", "job_url"], "left_anti").select(*stored.columns)
    alerts.write.mode("append").parquet(f"{store}/alerts")
    keys.write.mode("append").parquet(f"{store}/seen")


def placed_postings(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct (location, job_url) with the gazetteer's place and coordinates, NULL where it has none.

    'Town, Region' and 'Hybrid remote in Town' are looked up as 'Town' if the whole text is no known place.
    """
    best = best_gazetteer_entries(gazetteer)
    postings = rows.where(F.col("job_url").isNotNull() & F.col("location").isNotNull()).select("location", "job_url").distinct()
    whole = lookup_key(F.col("location"))
    town = strip_unicode(F.regexp_replace(F.regexp_replace(whole, "^hybrid remote in ", ""), "(?s),.*", ""))
    names = postings.select("location").distinct().select("location", whole.alias("_whole"), town.alias("_town"))
    found = (names.join(best.select(F.col("_place").alias("_whole"), F.struct(*best.columns).alias("_as_whole")), "_whole", "left")
             .join(best.select(F.col("_place").alias("_town"), F.struct(*best.columns).alias("_as_town")), "_town", "left")
             .select("location", F.coalesce("_as_whole", "_as_town").alias("_best")))
    return postings.join(found, "location").select(
        "location", "job_url", F.col("_best._place").alias("place"), "_best.latitude", "_best.longitude")


def unplaced_locations(placed: DataFrame) -> DataFrame:
    """(location, postings) of the locations that the gazetteer cannot place."""
    return placed.where(F.col("place").isNull()).groupBy("location").agg(F.count(F.lit(1)).alias("postings"))


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points of two column prefixes."""
    lat_a, lon_a, lat_b, lon_b = [F.radians(F.col(f"{p}.{c}").cast("double")) for p in (a, b) for c in ("latitude", "longitude")]
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def local_market(placed: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Per place with a posting: distinct postings there, and within ``radius_km`` of it.

    Places meet only within their band of latitude or the next, and postings only join near pairs of places.
    """
    there = placed.where(F.col("place").isNotNull()).select("place", "latitude", "longitude", "job_url").distinct()
    local = there.groupBy("place", "latitude", "longitude").agg(F.count(F.lit(1)).alias("local_postings"))
    band = F.floor(F.col("latitude").cast("double") / math.degrees(1.001 * radius_km / EARTH_RADIUS_KM))
    a = local.withColumn("_band", F.explode(F.array(band - 1, band, band + 1))).alias("a")
    b = local.withColumn("_band", band).alias("b")
    near = a.join(b, F.col("a._band") == F.col("b._band")).where(_distance_km("a", "b") <= radius_km).select(
        F.col("a.place").alias("place"), F.col("b.place").alias("_near"))
    nearby = (near.join(there.select(F.col("place").alias("_near"), "job_url"), "_near")
              .select("place", "job_url").distinct().groupBy("place").agg(F.count(F.lit(1)).alias("nearby_postings")))
    return local.join(nearby, "place").select("place", "latitude", "longitude", "local_postings", "nearby_postings")


def vacancy_durations(rows: DataFrame, closed_after: int = 14) -> DataFrame:
    """Per role, how long postings stay advertised: a survival curve that counts open postings too.

    A posting lasts from its first to its last run date.  It has closed if it was last seen more than ``closed_after`` days before the
    latest run date of all rows; else its duration is a lower bound.  Returns (role, days, at_risk, closed, share_open), a row for
    each duration at which postings closed.  Postings without a readable run date are left out.
    """
    dated = rows.select("job_url", "job_title", run_date(F.col("source_file")).alias("run"))
    latest = dated.agg(F.max("run")).first()[0]
    titled = dated.where(F.col("job_url").isNotNull()).groupBy("job_url", "job_title").agg(
        F.min("run").alias("first"), F.max("run").alias("last"))
    postings = titled.groupBy("job_url").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_set(role_names(F.col("job_title"))))).alias("roles"))
    lasting = postings.where(F.col("last").isNotNull()).select(
        F.explode("roles").alias("role"), F.date_diff("last", "first").alias("days"),
        (F.date_diff(F.lit(latest).cast("date"), "last") > closed_after).alias("gone"))
    # One row per role and day: the windows below are as small as the time span.
    by_days = lasting.groupBy("role", "days").agg(F.count("*").alias("postings"), F.count_if("gone").alias("closed"))
    longer = Window.partitionBy("role").orderBy(F.desc("days"))
    at_risk = by_days.withColumn("at_risk", F.sum("postings").over(longer)).where(F.col("closed") > 0)
    shorter = Window.partitionBy("role").orderBy("days")
    return at_risk.select("role", "days", "at_risk", "closed",
                          F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter).alias("share_open"))
