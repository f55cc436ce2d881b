"""Golden cases of the column functions: salaries, flags, site names, calendar parts, markers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.missing import MISSING_MARKERS, normalize_missing
from jobstar.functions.text import canonical_title, lookup_key
from jobstar.functions.urls import run_date, site_from_url

D = Decimal
SALARIES = [
    ("£40,000 - £55,000 a year", D("40000.00"), D("55000.00"), True, False, False),
    ("£40,100.25 - £90,200.75 a year", D("40100.25"), D("90200.75"), True, False, False),
    ("From £45,000 a year", D("45000.00"), None, True, False, False),
    ("£70,000 a year", D("70000.00"), None, True, False, False),
    ("Up to £65,000 a year", None, D("65000.00"), True, False, False),
    ("Up to £65,000.50 a year", None, None, True, False, False),
    ("£12.50 - £16.25 an hour", D("12.50"), D("16.25"), True, True, False),
    ("£30 an hour", None, D("30.00"), True, True, False),
    ("£500 - £650 a day", D("500.00"), D("650.00"), True, True, False),
    ("£500.50 - £650 a day", None, D("650.00"), True, True, False),
    ("£225.75 a day", None, D("225.75"), True, True, False),
    ("£3,000 a month", None, None, True, False, False),
    ("£40,000 - £50,000 per annum", None, None, True, False, False),
    ("Permanent", None, None, True, False, False),
    ("Temporary contract", None, None, False, True, False),
    ("Contract", None, None, False, False, False),
    ("Generous holiday", None, None, False, True, False),
    ("Competitive", None, None, False, False, False),
    ("N/A", None, None, False, False, True),
    (None, None, None, False, False, True),
    ("£1.2.3 a year", None, None, True, False, False),
    ("£1,000,000 a year", None, None, True, False, False),
    # Odd inputs: an en dash, padding, and a trailing line break never match a format.
    ("£40,000 – £55,000 a year", None, None, True, False, False),
    (" £70,000 a year", None, None, True, False, False),
    ("£30 an hour\n", None, None, True, True, False),
]


def test_salary_golden(spark):
    df = spark.createDataFrame([(r[0],) for r in SALARIES], "s string")
    s = F.col("s")
    got = df.select("s", sal.salary_min(s), sal.salary_max(s), sal.flag_full_time(s),
                    sal.flag_contract(s), sal.flag_competitive(s)).collect()
    assert [tuple(r) for r in got] == SALARIES


@pytest.mark.parametrize("url,site", [
    ("https://uk.alpha.com/", "alpha"),
    ("https://www.beta-jobs.co.uk/", "beta-jobs"),
    ("https://beta.co.uk/", "co"),
    ("https://alpha.com/a.html", "com/a"),
    ("https://alpha.com/", None),
    ("https://Uk.JobHaven.example/x", "JobHaven"),
])
def test_site_from_url(spark, url, site):
    assert spark.createDataFrame([(url,)], "u string").select(site_from_url(F.col("u"))).first()[0] == site


def test_calendar_golden(spark):
    rows = ["2024-01-01 00:00:00", "2024-02-29 12:30:45.5", "2024-09-30 23:59:59.9", "2100-02-28 08:00:00",
            "2024-02-30 10:00:00", "19/10/2024 09:15", "N/A", "", None, "2024-10-01 06:58:55.561925"]
    df = spark.createDataFrame([(r,) for r in rows], "t string").withColumn("ts", cal.parse_timestamp(F.col("t")))
    parts, flags = cal.date_parts(F.col("ts")), cal.calendar_flags(F.col("ts"))
    got = df.select("ts", parts["timestamp"], parts["quarter"], parts["day_of_week"], parts["month_name"],
                    flags["is_month_start"], flags["is_month_end"], flags["is_quarter_start"],
                    flags["is_quarter_end"], flags["is_leap_year"]).collect()
    assert tuple(got[0])[1:] == ("00:00:00", 1, "Monday", "January", True, False, True, False, True)
    assert tuple(got[1])[1:] == ("12:30:45", 1, "Thursday", "February", False, True, False, False, True)
    assert tuple(got[2])[1:] == ("23:59:59", 3, "Monday", "September", False, True, False, True, True)
    assert tuple(got[3])[1:] == ("08:00:00", 1, "Sunday", "February", False, True, False, False, False)
    assert got[1][0] == dt.datetime(2024, 2, 29, 12, 30, 45, 500000)
    for bad in got[4:9]:
        assert bad[0] is None and tuple(bad)[5:] == (False,) * 5
    assert got[9][0] == dt.datetime(2024, 10, 1, 6, 58, 55, 561925)


def test_timestamp_uuid_is_repeatable_and_distinct(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-01 00:00:01",), (None,)], "t string")
    ids = [r[0] for r in df.select(cal.timestamp_uuid(cal.parse_timestamp(F.col("t")))).collect()]
    assert len(set(ids)) == 3
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)
    assert ids == [r[0] for r in df.select(cal.timestamp_uuid(cal.parse_timestamp(F.col("t")))).collect()]


def test_markers_are_exact(spark):
    values = list(MISSING_MARKERS) + [" N/A", "n/a ", "NAME", "Competitive", None]
    df = spark.createDataFrame([(v,) for v in values], "job_title string")
    got = [r[0] for r in normalize_missing(df, ["job_title"]).collect()]
    assert got[:len(MISSING_MARKERS)] == [None] * len(MISSING_MARKERS)
    assert got[len(MISSING_MARKERS):] == [" N/A", "n/a ", "NAME", "Competitive", None]


def test_lookup_and_canonical_forms(spark):
    df = spark.createDataFrame([("  Leeds \t",), ("Data  Engineer ",)], "v string")
    got = df.select(lookup_key(F.col("v")), canonical_title(F.col("v"))).collect()
    assert got[0][0] == "leeds"
    assert got[1][1] == "data engineer"


def test_run_date_from_key(spark):
    df = spark.createDataFrame([("jobhaven/2024/10/01/a.csv",), ("archive/000/readme.txt",)], "k string")
    assert [r[0] for r in df.select(run_date(F.col("k"))).collect()] == [dt.date(2024, 10, 1), None]
