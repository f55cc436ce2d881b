"""From stored pages to landing files: links, detail captures, folders and plans.  All pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from jobstar.sources import files

RULES = [("alpha", "card", "card", "li"), ("alpha", "link", "link", "a"), ("alpha", "job_title", "text", "h1"),
         ("alpha", "company_name", "text", "b"), ("alpha", "job_url", "page_url", None), ("alpha", "date_extracted", "capture_time", None),
         ("alpha", "website_name", "constant", "Alpha")]


def _cards(*urls: str) -> str:
    return "".join(f'<li><a href="{url}">job</a></li>' if url else "<li>advert</li>" for url in urls)


@pytest.fixture(scope="module")
def pages(spark):
    result = [(1, "alpha", "data", 1, _cards("/1", "", "/2", "/1"), 9), (2, "alpha", "data", 1, _cards("/9"), 10),
              (3, "alpha", "data", 2, _cards("/1", "/3"), 9), (4, "alpha", "data", 3, _cards("/8"), 9), (5, "alpha", "cook", 1, _cards("/8"), 9)]
    detail = [(11, "/1", "<h1>Old</h1><b></b>", 9), (12, "/1", "<h1>New</h1><b></b>", 10), (13, "/2", "<h1>Two</h1>", 10), (14, "/8", "<h1>Eight</h1>", 10)]
    stamp = "make_timestamp_ntz(2024, 10, 1, hour, 0, 0) AS captured_at"
    return {
        "result_pages": spark.createDataFrame(result, "capture_id long, site string, term string, page_no int, html string, hour int").selectExpr(
            "*", "'https://a.example/search' AS url", stamp).drop("hour"),
        "search_terms": spark.createDataFrame([("alpha", "data", 2)], "site string, term string, number_of_pages int"),
        "site_rules": spark.createDataFrame(RULES, "site string, field string, rule_kind string, rule_value string"),
        "detail_pages": spark.createDataFrame(detail, "capture_id long, path string, html string, hour int").selectExpr(
            "capture_id", "'alpha' AS site", "'https://a.example' || path AS url", "html", stamp)}


def _short(url: str) -> str:
    return url.removeprefix("https://a.example")


def test_a_rewritten_day_replaces_its_folder_only(spark, tmp_path):
    def write(*rows):
        df = spark.createDataFrame(rows, "site string, day date, title string")
        files.write_site_days(df, str(tmp_path), F.col("site"), F.col("day"))

    first, second = dt.date(2024, 10, 1), dt.date(2024, 10, 2)
    write(("alpha", first, "a"), ("alpha", second, "b"), ("beta & co", first, ""), ("beta & co", None, None))
    write(("alpha", first, "c"))
    assert (tmp_path / "alpha/2024/10/01").is_dir() and (tmp_path / "beta & co/undated").is_dir()
    read = files.read_site_days(spark, str(tmp_path), "site string, day date, title string")
    assert sorted((tuple(r) for r in read.collect()), key=str) == sorted([
        ("alpha", first, "c"), ("alpha", second, "b"), ("beta & co", first, ""), ("beta & co", None, None)], key=str)
