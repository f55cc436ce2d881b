"""Plan shape: column functions stay in the JVM, filters reach the scan, scans read only what is used."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.missing import null_if_missing
from jobstar.functions.urls import run_date, site_from_url
from jobstar.jobs import warehouse_jobs
from jobstar.session import work_path
from jobstar.sources import published


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_functions_need_no_python(spark):
    df = spark.createDataFrame([("£1 a day", "2024-01-01 00:00:00", "https://a.b.c/x", "a/2024/01/01/f.csv")],
                               "s string, t string, u string, k string")
    ts = cal.parse_timestamp(F.col("t"))
    out = df.select(sal.salary_min(F.col("s")), sal.salary_max(F.col("s")), sal.flag_full_time(F.col("s")),
                    sal.flag_contract(F.col("s")), sal.flag_competitive(F.col("s")), null_if_missing(F.col("s")),
                    *cal.date_parts(ts).values(), *cal.calendar_flags(ts).values(), cal.timestamp_uuid(ts),
                    site_from_url(F.col("u")), run_date(F.col("k")))
    plan = _plan(out)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_role_view_filters_titles_at_the_scan_and_prunes_the_fact(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(warehouse_jobs.data_engineering_jobs(spark, data_dir))
    title_scans = [line for line in plan.splitlines() if "FileScan" in line and "job_title#" in line
                   and "job_title_id#" in line]
    assert any("Contains(job_title" in line for line in title_scans)
    fact_scans = [line for line in plan.splitlines() if "FileScan" in line and "salary_range#" in line]
    assert fact_scans and all("min_salary" not in line and "unique_id" not in line for line in fact_scans)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_key_lookup_groups_no_description_texts(spark, small_dir):
    plan = _plan(warehouse_jobs.resolve_keys(spark, small_dir))
    groupings = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert groupings and not any("job_description#" in line for line in groupings)


def test_stored_tables_are_compressed_with_zstd(spark):
    root = work_path(spark, "compressed")
    parts = published.write_parts(spark.range(3), root, "numbers", published.new_load())
    assert all(file.endswith(".zstd.parquet") for file in published.read_parts(spark, root, "numbers", parts).inputFiles())
