"""Daily runs repeated on one warehouse, folders of CSV files, and stored warehouses opened again."""

from __future__ import annotations

import datetime as dt

import pytest

from jobstar.jobs.common import source
from jobstar.plans import daily, views, warehouse
from jobstar.session import work_path

HEADER = "job_title,company_name,location,salary_range,job_url,job_description,date_extracted,website_name\n"


def _line(url: str, title: str = "Data Engineer") -> str:
    """A made-up posting record."""
    return f'{title},Acme,Leeds,"£40,000 a year",{url},text,2024-10-01 09:00:00,jobhaven\n'


def _sources(spark, small_dir, drops: dict[str, str]) -> dict:
    names = ("result_pages", "detail_pages", "search_terms", "site_rules", "job_sites", "gazetteer")
    rows = [(key, dt.datetime(2024, 10, 1), len(body), body) for key, body in drops.items()]
    objects = spark.createDataFrame(rows, "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string")
    return {name: source(spark, small_dir, name) for name in names} | {"csv_objects": objects}


def test_late_drop_of_a_loaded_day_is_loaded_once(spark, small_dir):
    root = work_path(spark, "daily-test")
    captured = source(spark, small_dir, "detail_pages").selectExpr("max(to_date(captured_at))").first()[0]
    folder = f"jobhaven/{captured:%Y/%m/%d}"
    drops = {f"{folder}/a.csv": HEADER + _line("https://a.example/1") + _line("https://a.example/2", "x" * 300)}

    def run():
        steps = daily.daily_run(spark, captured, _sources(spark, small_dir, drops), f"{root}/raw", f"{root}/warehouse",
                                f"{root}/quarantine")
        return {r["step"]: r["rows"] for r in steps.collect()}

    first = run()
    assert first["captured"] > 0 and first["fact_rows"] == first["accepted"]
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == first["quarantined"] >= 1
    drops[f"{folder}/a_retry.csv"] = HEADER + _line("https://a.example/3")
    assert run()["fact_rows"] == first["fact_rows"] + 1
    assert run()["fact_rows"] == first["fact_rows"] + 1
    assert spark.read.parquet(f"{root}/quarantine").count() == quarantined


def test_csv_folder_is_loaded_and_served_to_another_session(spark, small_dir, tmp_path):
    files = {"jobhaven/2024/10/01/a.csv": HEADER + _line("https://a.example/1") * 2,
             "jobhaven/2024/10/02/b c.csv": HEADER + _line("https://a.example/2", "Cloud Data Engineer"),
             "jobhaven/2024/10/02/broken.csv": HEADER + "one,two\n",
             "jobhaven/2024/10/02/notes.txt": "no data"}
    for key, body in files.items():
        path = tmp_path / "files" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    sites, gazetteer = source(spark, small_dir, "job_sites"), source(spark, small_dir, "gazetteer")
    tables = warehouse.load_csv_folder(spark, str(tmp_path / "files"), str(tmp_path / "wh"), sites, gazetteer,
                                       str(tmp_path / "rejected"))
    assert sorted(r["job_url"][-1] for r in views.described_rows(tables).collect()) == ["1", "1", "2"]
    assert {r["source_file"] for r in tables["fact_job_data"].select("source_file").collect()} == set(list(files)[:2])
    assert [r["object_key"] for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [list(files)[2]]

    other = spark.newSession()
    served = views.all_role_listings(warehouse.open_warehouse(other, str(tmp_path / "wh"))).collect()
    assert sorted((r["view_name"], r["job_url"][-1]) for r in served) == [
        ("cloud_engineering_jobs", "2"), ("data_engineering_jobs", "1"), ("data_engineering_jobs", "2")]
    with pytest.raises(warehouse.WarehouseMissing):
        warehouse.open_warehouse(other, str(tmp_path / "files"))
