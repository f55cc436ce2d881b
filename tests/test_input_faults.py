"""Landed text that must arrive unchanged, and values that must not depend on the session."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobstar.functions import calendar as cal


def test_time_of_day_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:  # 01:30 does not exist in London on this day
        stamp = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-30 01:30:00' AS ts")
        assert stamp.select(cal.date_parts(F.col("ts"))["timestamp"]).first()[0] == "01:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
