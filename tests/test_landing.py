"""CSV drops: parsing by header name, rejected files, round trips and partitioned landing."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.operators import validation
from jobstar.schemas import LANDING
from jobstar.session import work_path
from jobstar.sources import files

T0 = dt.datetime(2024, 10, 1, 9, 0, 0)

# Made-up CSV drops: different column orders, a missing column, quoted commas,
# doubled quotes and line breaks, a byte-order mark, CRLF line ends, a note file,
# a retry file in the same folder, and a file whose record has a field too many.
DROPS = [
    ("alpha/2024/10/01/alpha_jobs_000.csv",
     'job_title,company_name,location,salary_range,job_url,job_description,date_extracted,website_name\n'
     '"Data Engineer, Platform",Acme Ltd, Leeds ,"£40,000 - £55,000 a year",https://a.example/1,'
     '"Line one\nLine ""two""",2024-10-01 09:00:00,alpha\n'
     'Analyst,,N/A,,https://a.example/2,,2024-10-01 10:00:00.5,alpha\n'),
    ("alpha/2024/10/01/alpha_jobs_000_retry.csv",
     '\ufeffwebsite_name,job_title,job_url\r\nalpha,Retry Title,https://a.example/3\r\n'),
    ("beta/2024/10/02/beta_jobs_000.csv",
     'date_extracted,job_url,job_title,company_name,location,salary_range,job_description\n'
     '2024-10-02 08:00:00,https://b.example/1,Cloud Engineer,Beta Co,Leeds,Permanent,"a, b"\n'),
    ("beta/2024/10/02/notes_000.txt", "not a csv"),
    ("gamma/2024/10/03/gamma_jobs_000.csv", 'job_title,job_url\nA,https://g.example/1,extra\n'),
]


def _objects(spark):
    return spark.createDataFrame([(k, T0, len(b.encode()), b) for k, b in DROPS],
                                 "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string")


def test_csv_round_trip_keeps_values(spark):
    values = [("  padded  ", 'quote " and, comma', "line\nbreak\r\nend", "£ ünïcode", "", None,
               "2024-10-01 09:00:00", "alpha", "alpha/2024/10/01/a.csv", 1)]
    df = spark.createDataFrame(values * 2, LANDING)
    path = work_path(spark, "csv-test")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, LANDING).collect()
    expected = tuple(v if v != "" else None for v in values[0])
    assert [tuple(r) for r in back] == [expected, expected]


def test_partitioned_rewrite_replaces_only_its_folders(spark):
    cols = "job_title string, source_file string, line_no bigint"
    first = spark.createDataFrame([("a", "s1/2024/10/01/f.csv", 1), ("b", "s1/2024/10/02/f.csv", 1)], cols)
    second = spark.createDataFrame([("c", "s1/2024/10/02/f.csv", 1)], cols)
    path = work_path(spark, "partitioned-test")
    files.write_partitioned(files.with_landing_partitions(first), path)
    files.write_partitioned(files.with_landing_partitions(second), path)
    files.write_partitioned(files.with_landing_partitions(second), path)
    got = sorted((r.job_title, r.day) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("c", 2)]


def test_rows_are_counted_while_they_are_written(spark):
    root = work_path(spark, "counted")
    assert validation.write_counted({"accepted": spark.range(5), "quarantined": spark.range(0)}, root) == {"accepted": 5, "quarantined": 0}
    assert spark.read.parquet(f"{root}/accepted").count() == 5
    assert {tuple(r) for r in spark.read.parquet(f"{root}/counts").collect()} == {("accepted", 5), ("quarantined", 0)}


def test_empty_text_and_null_stay_apart_in_csv(spark):
    path = work_path(spark, "exact")
    rows = [("", None), (None, ""), ("a,b", "N/A")]
    files.write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = spark.read.schema("a string, b string").options(**files.CSV_READ_EXACT).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_large_csv_output_is_cut_into_short_files(spark):
    path = work_path(spark, "short-files")
    rows = files.ROWS_PER_CSV_FILE + 1
    files.write_csv(spark.range(0, rows, 1, 1).select(F.col("id").cast("string").alias("a")), path)
    back = files.read_csv(spark, path, StructType().add("a", "string"))
    assert len(back.inputFiles()) == 2
    assert back.distinct().count() == rows
