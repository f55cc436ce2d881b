"""Warehouse loads on a small built landing set: first load, incremental, replay and resume."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobstar.jobs import warehouse_jobs
from jobstar.operators import checks
from jobstar.plans import members, star, views, warehouse
from jobstar.schemas import FACT_JOB_DATA, LANDING, POSTING_FIELDS
from jobstar.session import work_path
from jobstar.sources import published

# Made-up landing rows over three run dates, with a repeated file line, a NULL
# company, markers, an unlisted site, an unparseable stamp and a repost.
ROWS = [
    ("Data Engineer", "Acme", "Leeds", "£40,000 a year", "https://a.example/1", "desc one",
     "2024-10-01 09:00:00", "alpha", "alpha/2024/10/01/f.csv", 1),
    ("Data Engineer", "Acme", "Leeds", "£40,000 a year", "https://a.example/1", "desc one",
     "2024-10-01 09:00:00", "alpha", "alpha/2024/10/01/f.csv", 1),
    ("Cloud Engineer", "N/A", "Remote", "N/A", "https://a.example/2", "desc two",
     "19/10/2024 09:15", "alpha", "alpha/2024/10/01/f.csv", 2),
    ("Analyst", "Beta", "York", "£30 an hour", "https://b.example/1", "desc three",
     "2024-10-02 10:00:00.5", "beta", "beta/2024/10/02/f.csv", 1),
    ("Data Engineer", "Acme", "Leeds", "£45,000 a year", "https://a.example/1", "desc one",
     "2024-10-03 09:00:00", "alpha", "alpha/2024/10/03/f.csv", 1),
    ("Cloud Data Engineer", "Gamma", "", "Competitive", "https://g.example/1", None,
     "2024-10-03 11:00:00", "gamma", "gamma/2024/10/03/f.csv", 1),
]


@pytest.fixture()
def inputs(spark):
    landing = spark.createDataFrame(ROWS, LANDING)
    sites = spark.createDataFrame([("alpha", "https://a.example/", 1), ("beta", "https://b.example/", 2)],
                                  "website_name string, website_url string, source_rank int")
    gazetteer = spark.createDataFrame([(" leeds", 1, 53.8, -1.55)],
                                      "name string, rank int, latitude double, longitude double").selectExpr(
        "name", "rank", "cast(latitude as decimal(10,7)) latitude", "cast(longitude as decimal(10,7)) longitude")
    return landing, sites, gazetteer


FACT = FACT_JOB_DATA.fieldNames()


def _facts(df):
    return Counter(tuple(r) for r in df.select(*FACT).collect())


def _listed(spark, path):
    """Every loaded line with its readable values."""
    return Counter(tuple(r) for r in views.listings_with_lineage(warehouse.stored_tables(spark, path)).collect())


def test_incremental_equals_one_build_and_replay_adds_nothing(spark, inputs):
    landing, sites, gazetteer = inputs
    built = work_path(spark, "built")
    warehouse.write_star(spark, landing, sites, gazetteer, built)
    tables = warehouse.stored_tables(spark, built)
    expected = _facts(tables["fact_job_data"])
    assert sum(expected.values()) == len(ROWS)
    assert tables["land_job_data"].columns == list(POSTING_FIELDS) and tables["land_job_data"].count() == len(ROWS)
    path = work_path(spark, "incremental")
    assert _facts(warehouse.incremental_load(spark, path, landing, sites, gazetteer)) == expected
    loaded = warehouse.stored_tables(spark, path)
    for name in members.DIMENSIONS:
        assert sorted(map(tuple, tables[name].collect()), key=str) == sorted(map(tuple, loaded[name].collect()), key=str), name
    assert loaded["land_job_data"].count() == 2  # the last run date's rows only
    first_day = star.landing_rows(landing).where("source_file LIKE '%2024/10/01%'")
    warehouse.load_batch(spark, path, first_day, sites, gazetteer, "replayed")
    assert _facts(warehouse.stored_tables(spark, path)["fact_job_data"]) == expected


def test_readers_see_whole_batches_wherever_a_load_stops(spark, inputs):
    landing, sites, gazetteer = inputs
    clean = work_path(spark, "clean")
    expected = _facts(warehouse.incremental_load(spark, clean, landing, sites, gazetteer))
    by_day = {day: n for day, n in [("2024-10-01", 3), ("2024-10-02", 1), ("2024-10-03", 2)]}
    path = work_path(spark, "resume")
    for step in (1, 5, 9, 10, 1, 10):  # nine table writes come first, then one publication for each run date
        with pytest.raises(warehouse_jobs.Stopped):
            warehouse.incremental_load(spark, path, landing, sites, gazetteer, progress=warehouse_jobs.stop_at(step))
        seen = warehouse.loaded_batches(spark, path)
        tables = warehouse.stored_tables(spark, path)
        assert tables["fact_job_data"].count() == sum(by_day[day] for day in seen)
        assert tables["dim_job_url"].count() == {0: 0, 1: 2, 2: 3, 3: 4}[len(seen)]
        checks.require_integrity(tables)
    assert _facts(warehouse.incremental_load(spark, path, landing, sites, gazetteer)) == expected


def test_a_stopped_load_goes_on_from_its_finished_tables_unless_its_input_changed(spark, inputs, monkeypatch):
    landing, sites, gazetteer = inputs
    path, clean = work_path(spark, "goes-on"), work_path(spark, "changed")
    tables, write = [], published.write_parts
    monkeypatch.setattr(published, "write_parts", lambda df, root, table, *rest: tables.append(table) or write(df, root, table, *rest))

    def stop(rows, step):
        tables.clear()
        with pytest.raises(warehouse_jobs.Stopped):
            warehouse.incremental_load(spark, path, rows, sites, gazetteer, progress=warehouse_jobs.stop_at(step))
        return sorted(tables)

    assert stop(landing, 4) == sorted(["land_job_data", *members.DIMENSIONS])
    assert stop(landing, 10) == ["fact_job_data"]  # stopped once the first run date is published
    assert stop(landing, 10) == []
    changed = landing.withColumn("company_name", F.when(F.col("line_no") == 1, F.lit("Newco")).otherwise(F.col("company_name")))
    assert warehouse.loaded_batches(spark, path) == {"2024-10-01", "2024-10-02"}
    facts = warehouse.incremental_load(spark, path, changed, sites, gazetteer)
    assert "fact_job_data" in tables and facts.count() == len(ROWS)
    both = landing.where("source_file NOT LIKE '%2024/10/03%'").union(changed.where("source_file LIKE '%2024/10/03%'"))
    assert _facts(facts) == _facts(warehouse.incremental_load(spark, clean, both, sites, gazetteer))


def test_a_batch_that_breaks_a_key_is_not_published(spark, inputs, monkeypatch):
    landing, sites, gazetteer = inputs
    path = work_path(spark, "faulty")
    warehouse.incremental_load(spark, path, landing.where("source_file NOT LIKE 'gamma%'"), sites, gazetteer)
    before = _listed(spark, path)
    resolve = members.new_facts
    monkeypatch.setattr(members, "new_facts", lambda rows, tables: resolve(rows, tables).withColumn("company_name_id", F.lit(99).cast("long")))
    with pytest.raises(checks.IntegrityError):
        warehouse.load_batch(spark, path, star.landing_rows(landing), sites, gazetteer, "faulty")
    assert _listed(spark, path) == before


def test_first_load_writes_checks_and_refuses_to_replace(spark, inputs):
    landing, sites, gazetteer = inputs
    path = work_path(spark, "first")
    counts = {r.table_name: r.rows for r in warehouse.first_load(spark, path, landing, sites, gazetteer).collect()}
    assert counts["fact_job_data"] == len(ROWS) and counts["dim_company"] == 4
    assert {r[0] for r in spark.table("data_engineering_jobs").select("job_title").collect()} == {
        "Data Engineer", "Cloud Data Engineer"}
    tables = warehouse.stored_tables(spark, path)
    api = views.role_listings(tables, "Data Engineer")
    sql = spark.table("data_engineering_jobs")
    assert api.exceptAll(sql).count() == 0 and sql.exceptAll(api).count() == 0
    with pytest.raises(warehouse.WarehouseExists):
        warehouse.first_load(spark, path, landing, sites, gazetteer)


def test_corrected_files_take_the_place_of_faulty_ones(spark, inputs):
    landing, sites, gazetteer = inputs
    path = work_path(spark, "corrections")
    warehouse.first_load(spark, path, landing, sites, gazetteer)
    before, ids = _listed(spark, path), set(map(tuple, warehouse.stored_tables(spark, path)["dim_company"].collect()))
    faulty = "alpha/2024/10/01/f.csv"
    corrected = spark.createDataFrame([("Data Engineer", "Newco", "Leeds", None, "https://a.example/1", "desc one", "2024-10-01 09:00:00",
                                        "alpha", "alpha/2024/10/01/f_retry.csv", 1)], LANDING)
    replaced = spark.createDataFrame([(faulty, "alpha/2024/10/01/f_retry.csv")], "source_file string, corrected_by string")
    for _ in range(2):
        warehouse.replace_facts(spark, path, corrected, replaced, sites, gazetteer, "correction 1")
        after = _listed(spark, path)
        assert {k: n for k, n in before.items() if k[0] != faulty} == {k: n for k, n in after.items() if k[3] != "Newco"}
        assert [k[:2] for k in after if k[3] == "Newco"] == [("alpha/2024/10/01/f_retry.csv", 1)]
    tables = warehouse.stored_tables(spark, path)
    assert ids < set(map(tuple, tables["dim_company"].collect()))
    checks.require_integrity(tables)


def test_compaction_merges_members_and_moves_the_facts(spark, inputs):
    landing, sites, gazetteer = inputs
    path, other = work_path(spark, "compacted"), work_path(spark, "other")
    early = F.col("source_file").contains("2024/10/01")
    warehouse.first_load(spark, path, landing.where(early), sites, gazetteer)
    warehouse.write_star(spark, landing.where(~early), sites, gazetteer, other)
    warehouse.append_warehouse(spark, path, other, "second site")
    listed = _listed(spark, path)
    assert sum(listed.values()) == len(ROWS)
    assert warehouse.stored_tables(spark, path)["dim_company"].count() == 5
    first = {part for part in published.live_parts(spark, path) if "run_date=2024-10-01" in part}
    assert sum(warehouse.compact(spark, path).values()) > 0
    assert first and first <= published.live_parts(spark, path)  # its facts keep their ids and are not written again
    tables = warehouse.stored_tables(spark, path)
    assert _listed(spark, path) == listed
    checks.require_integrity(tables)
    one = work_path(spark, "at-once")
    warehouse.write_star(spark, landing, sites, gazetteer, one)
    assert _facts(tables["fact_job_data"]) == _facts(warehouse.stored_tables(spark, one)["fact_job_data"])
    assert not any(warehouse.compact(spark, path).values())
