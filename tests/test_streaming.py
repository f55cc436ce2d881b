"""Streams keep their state across restarts: repeated lines are dropped whenever they arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from jobstar.jobs import stream_jobs
from jobstar.jobs.common import source
from jobstar.plans import views
from jobstar.plans.warehouse import open_warehouse
from jobstar.schemas import CSV_OBJECTS, DETAIL_PAGES, LANDING
from jobstar.session import work_path
from jobstar.streaming import ingest


def _row(title, source_file, line_no, stamp="2024-10-01 09:00:00"):
    return (title, "Acme", "Leeds", "N/A", f"https://a.example/{line_no}", "d", stamp, "alpha", source_file, line_no)


def test_dedup_survives_restart_and_keeps_late_rows(spark):
    root = work_path(spark, "stream-test")
    arrivals, sink, checkpoint = f"{root}/arrivals", f"{root}/sink", f"{root}/checkpoint"
    first = [_row("A", "alpha/2024/10/01/f.csv", 1), _row("A", "alpha/2024/10/01/f.csv", 1),
             _row("B", "alpha/2024/10/01/f.csv", 2)]
    # The second arrival repeats a line of the first and brings a row stamped days before its run date.
    second = [_row("B", "alpha/2024/10/01/f.csv", 2), _row("C", "alpha/2024/10/05/f.csv", 1, "2024-10-01 08:00:00")]
    spark.createDataFrame(first, LANDING).coalesce(1).write.mode("append").parquet(arrivals)
    ingest.dedup_sightings(spark, arrivals, LANDING, sink, checkpoint)
    spark.createDataFrame(second, LANDING).coalesce(1).write.mode("append").parquet(arrivals)
    ingest.dedup_sightings(spark, arrivals, LANDING, sink, checkpoint)
    got = sorted((r.job_title, r.source_file, r.line_no) for r in spark.read.schema(LANDING).parquet(sink).collect())
    assert got == [("A", "alpha/2024/10/01/f.csv", 1), ("B", "alpha/2024/10/01/f.csv", 2),
                   ("C", "alpha/2024/10/05/f.csv", 1)]


def test_two_streams_load_all_their_files_and_list_rejected_ones(spark, small_dir):
    root = work_path(spark, "ingest-test")
    sites, gazetteer = source(spark, small_dir, "job_sites"), source(spark, small_dir, "gazetteer")
    for stream in ("one", "two"):
        bodies = {"good": "job_title,job_url\nEngineer,https://a.example/1\n", "broken": "job_title,job_url\nEngineer\n"}
        rows = [(f"alpha/2024/10/01/{stream}-{name}.csv", dt.datetime(2024, 10, 1), len(body), body)
                for name, body in bodies.items()]
        spark.createDataFrame(rows, CSV_OBJECTS).write.parquet(f"{root}/{stream}")
        ingest.ingest_landing(spark, f"{root}/{stream}", CSV_OBJECTS, f"{root}/warehouse", f"{root}/checkpoint-{stream}",
                              sites, gazetteer)
    loaded = views.listings_with_lineage(open_warehouse(spark, f"{root}/warehouse")).collect()
    assert sorted(r["object_key"][17:] for r in loaded) == ["one-good.csv", "two-good.csv"]
    rejected = spark.read.parquet(f"{root}/warehouse/{ingest.REJECTED}").collect()
    assert sorted(r["object_key"][17:] for r in rejected) == ["one-broken.csv", "two-broken.csv"]


def test_streams_read_a_table_that_is_one_file_or_a_folder_of_files(spark, small_dir):
    root = work_path(spark, "stream-folder")
    pages = source(spark, small_dir, "detail_pages")
    pages.repartition(3).write.parquet(f"{root}/tables/detail_pages.parquet")
    ids = sorted(r.capture_id for r in pages.select("capture_id").collect())
    for number, table in enumerate((f"{root}/tables/detail_pages.parquet", f"{small_dir}/detail_pages.parquet")):
        ingest.capture_pages(spark, table, DETAIL_PAGES, source(spark, small_dir, "site_rules"), f"{root}/sink-{number}",
                             f"{root}/checkpoint-{number}")
        assert sorted(r.capture_id for r in spark.read.parquet(f"{root}/sink-{number}").collect()) == ids


def test_page_capture_of_a_table_in_a_folder_and_of_one_without_rows(spark, small_dir):
    root = work_path(spark, "capture-tables")
    for name in ("detail_pages", "site_rules"):
        source(spark, small_dir, name).repartition(2).write.parquet(f"{root}/full/{name}.parquet")
        rows = source(spark, small_dir, name)
        (rows.limit(0) if name == "detail_pages" else rows).write.parquet(f"{root}/empty/{name}.parquet")
    whole = stream_jobs.stream_page_capture(spark, small_dir)
    assert sorted(map(tuple, stream_jobs.stream_page_capture(spark, f"{root}/full").collect())) == sorted(map(tuple, whole.collect()))
    none = stream_jobs.stream_page_capture(spark, f"{root}/empty")
    assert none.columns == whole.columns and none.count() == 0


def test_page_capture_before_the_first_capture_arrives(spark, small_dir, tmp_path):
    source(spark, small_dir, "site_rules").write.parquet(f"{tmp_path}/site_rules.parquet")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):  # a missing table is not one without captures
        stream_jobs.stream_page_capture(spark, str(tmp_path))
    (tmp_path / "detail_pages.parquet").mkdir()
    none = stream_jobs.stream_page_capture(spark, str(tmp_path))
    assert none.dtypes == stream_jobs.stream_page_capture(spark, small_dir).dtypes and none.count() == 0
