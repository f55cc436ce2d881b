"""The scheduled daily run: capture the day's pages, land the day's drops, load, refresh views.

Steps for one run date:

1. Capture: links of the selected result pages are paired with the posting
   pages captured on the run date; each (site, term, link) gives one record
   from its latest capture, landed as CSV under site/year/month/day folders
   (a re-run replaces only that day's folders).
2. Land: CSV drops whose key names the run date are parsed by header; files
   whose records do not match their header are listed apart.
3. Validate: rows that cannot be stored (overlong values, bad stamps) are
   quarantined with their reasons.
4. Load: the accepted rows are one batch of the incremental load (the first
   run creates the warehouse); running a day again adds only what is new, such
   as a drop that arrived late.
5. Serve: the role views are redefined over the loaded tables.

Returns one row per step with the number of rows it handled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.missing import normalize_missing
from jobstar.functions.urls import run_date as run_date_of
from jobstar.operators import extract, validation
from jobstar.plans import views, warehouse
from jobstar.schemas import LINEAGE, POSTING_FIELDS
from jobstar.sources import csv_landing, files, published


def captured_landing_rows(records: DataFrame, day: dt.date) -> DataFrame:
    """Landing rows (text fields and lineage) from capture records of one day.

    Lineage is the search (site, day and term) and the capture's own id, so a
    later capture never changes the lineage of those already loaded.
    """
    folder = day.strftime("%Y/%m/%d")
    keyed = records.withColumns({
        "source_file": F.concat("site", F.lit(f"/{folder}/captured/"), "term"), "line_no": F.col("capture_id")})
    return keyed.select(*[F.col(c).cast("string").alias(c) for c in POSTING_FIELDS], *LINEAGE)


def daily_run(spark: SparkSession, day: dt.date, sources: dict[str, DataFrame], raw_zone: str,
              warehouse_path: str, quarantine_path: str) -> DataFrame:
    """Run every step for ``day``; ``sources`` holds the source tables by name."""
    summary = []
    detail = sources["detail_pages"]
    todays = detail.where(F.to_date(F.col("captured_at")) == F.lit(day))
    links = extract.selected_links(sources["result_pages"], sources["search_terms"], sources["site_rules"])
    records = extract.capture_records(links, todays, sources["site_rules"]).checkpoint(eager=True)
    files.write_site_days(records.drop("capture_id"), f"{raw_zone}/captured", F.col("site"), F.col("date_extracted"))
    summary.append(("captured", records.count()))

    drops = sources["csv_objects"].where(run_date_of(F.col("object_key")) == F.lit(day))
    parsed = csv_landing.parse_csv_objects(drops).checkpoint(eager=True)
    landed = csv_landing.landing_from_parsed(parsed).select(*POSTING_FIELDS, *LINEAGE)
    summary.append(("landed", landed.count()))
    summary.append(("rejected_files", parsed.where(F.col("file_error").isNotNull()).count()))

    rows = normalize_missing(captured_landing_rows(records, day).unionByName(landed))
    accepted, quarantined = validation.split_quarantine(rows)
    stored = published.read_table_if_present(spark, quarantine_path)
    fresh = quarantined if stored is None else quarantined.join(stored, list(LINEAGE), "left_anti")
    fresh.write.mode("append").parquet(quarantine_path)
    accepted = accepted.checkpoint(eager=True)
    summary.append(("quarantined", quarantined.count()))
    summary.append(("accepted", accepted.count()))

    warehouse.load_batch(spark, warehouse_path, accepted, sources["job_sites"], sources["gazetteer"],
                         f"day-{day.isoformat()}")
    tables = warehouse.stored_tables(spark, warehouse_path)
    views.define_role_views(spark, tables)
    summary.append(("fact_rows", tables["fact_job_data"].count()))
    return spark.createDataFrame(summary, "step string, rows bigint")
