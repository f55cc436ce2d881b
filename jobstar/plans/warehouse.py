"""Loading the warehouse: first load, incremental loads by run date, resuming, corrections and compaction.

The warehouse folder holds one folder per table and the load log (see ``sources.published``).  Parquet takes no UPDATE or DELETE, so
every load writes new folders and publishes them in one step.  Readers see a batch whole or not at all: its landing rows, the members that it
adds to the seven dimensions and its facts.  A load stopped at any point leaves the warehouse at its last published batch, and running it
again finishes it.

Stored ids and attributes never change in a load.  A batch's facts are added except those whose ``unique_id`` (lineage and occurrence)
is already stored, so replaying a batch adds nothing and a repeated file line stays its own fact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.urls import run_date
from jobstar.operators import keys
from jobstar.plans import star, views
from jobstar.plans.members import DIMENSIONS, highest_ids, prepare, read_tables, spread, stored_schema
from jobstar.schemas import FACT_JOB_DATA
from jobstar.sources import csv_landing, published
from jobstar.sources.objects import read_objects


#: Table of files whose facts were replaced: source_file, corrected_by.
CORRECTIONS = "corrections"


class WarehouseExists(RuntimeError):
    """Raised when a first load finds a warehouse already present."""


class WarehouseMissing(RuntimeError):
    """Raised when a folder that should hold a warehouse has none."""


def stored_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The nine tables as published (the fact with its lineage)."""
    return read_tables(spark, warehouse, published.live_parts(spark, warehouse))


def open_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The tables of a warehouse that earlier loads left in a folder, with the role views defined over them."""
    if not published.published_loads(spark, warehouse):
        raise WarehouseMissing(f"no warehouse in {warehouse}")
    tables = stored_tables(spark, warehouse)
    views.define_role_views(spark, tables)
    return tables


def loaded_batches(spark: SparkSession, warehouse: str) -> set[str]:
    """Names of the batches that readers see."""
    return {load.batch for load in published.published_loads(spark, warehouse)}


def landed_parts(spark: SparkSession, warehouse: str) -> list[str]:
    """Folders of the last batch's landing rows."""
    return published.parts_of(published.live_parts(spark, warehouse), "land_job_data")


def load_batch(spark: SparkSession, warehouse: str, batch: DataFrame, job_sites: DataFrame, gazetteer: DataFrame, name: str) -> None:
    """Load landing rows (markers already NULL, with lineage) as one batch."""
    added = prepare(spark, warehouse, batch, job_sites, gazetteer, lambda _: F.lit("all"))
    published.publish(spark, warehouse, name, added.get("all", set()), landed_parts(spark, warehouse))


def write_star(spark: SparkSession, landing: DataFrame, job_sites: DataFrame, gazetteer: DataFrame, warehouse: str) -> None:
    """Build all nine tables of a new warehouse from landing rows."""
    if published.published_loads(spark, warehouse):
        raise WarehouseExists(f"there is a warehouse in {warehouse}")
    load_batch(spark, warehouse, star.landing_rows(landing), job_sites, gazetteer, "first load")


def first_load(spark: SparkSession, warehouse: str, landing: DataFrame, job_sites: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Create the warehouse from all landing rows; refuse when there is one.

    The tables are published once both key checks pass, then the role views are defined.  Returns (table_name, rows).
    A first load that failed has published nothing and can simply be tried again.
    """
    write_star(spark, landing, job_sites, gazetteer, warehouse)
    return star.table_counts(spark, open_warehouse(spark, warehouse))


def load_csv_folder(spark: SparkSession, folder: str, warehouse: str, job_sites: DataFrame, gazetteer: DataFrame,
                    rejects: str) -> dict[str, DataFrame]:
    """Load every '.csv' file below ``folder`` into a new warehouse and return its tables.

    A file's path below the folder is its rows' ``source_file``.  Files whose
    records do not match their header are listed in the table ``rejects``.
    """
    parsed = csv_landing.parse_csv_objects(read_objects(spark, folder, "*.csv")).checkpoint(eager=True)
    parsed.where(F.col("file_error").isNotNull()).select("object_key", "file_error").write.parquet(rejects)
    write_star(spark, csv_landing.landing_from_parsed(parsed), job_sites, gazetteer, warehouse)
    return open_warehouse(spark, warehouse)


def day_name(source_file: Column) -> Column:
    """The batch of a landing row: its run date, or 'undated'."""
    return F.coalesce(run_date(source_file).cast("string"), F.lit("undated"))


def _content_digest(df: DataFrame) -> Column:
    """Row count and sum of row hashes: differs when rows do, whatever their order."""
    columns = [F.col(c) for c in df.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(row))


def incremental_load(spark: SparkSession, warehouse: str, landing: DataFrame, job_sites: DataFrame, gazetteer: DataFrame,
                     progress: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Load landing rows one run date at a time, skipping those already loaded; return the fact table.

    The waiting run dates are prepared and checked together, then published one by one in order.  A load that was stopped goes on
    from the tables and run dates that it had completed, if its input is still the same.  ``progress`` is called with each table
    once it is there and with the run date after each published batch.
    """
    rows = star.landing_rows(landing)
    done = loaded_batches(spark, warehouse)
    reference = [df.agg(_content_digest(df)).first()[0] for df in (job_sites, gazetteer)]
    days = {r[0]: "/".join([r[1], *reference]) for r in rows.groupBy(day_name(F.col("source_file"))).agg(_content_digest(rows)).collect()}
    waiting = sorted(set(days) - done)  # 'undated' sorts last
    if waiting:
        unfinished = published.unfinished_load(spark, warehouse, {day: days[day] for day in waiting})
        added = prepare(spark, warehouse, rows.where(day_name(F.col("source_file")).isin(waiting)), job_sites, gazetteer, day_name, progress,
                        unfinished)
        landed = landed_parts(spark, warehouse)
        for day in waiting:  # a batch's landing rows take the place of the last one's
            published.publish(spark, warehouse, day, added[day], landed)
            landed = published.parts_of(added[day], "land_job_data")
            progress(day)
    return open_warehouse(spark, warehouse)["fact_job_data"].select(*FACT_JOB_DATA.fieldNames())


def replace_facts(spark: SparkSession, warehouse: str, corrected: DataFrame, replaced: DataFrame, job_sites: DataFrame,
                  gazetteer: DataFrame, name: str) -> None:
    """Put the facts of corrected files in the place of those of the files they correct, in one step.

    ``corrected`` are landing rows, ``replaced`` lists (source_file, corrected_by).  Only run dates that hold a replaced file are
    written again.  Members and their ids stay.  A batch name that was published before is skipped.
    """
    if name in loaded_batches(spark, warehouse):
        return
    live = published.live_parts(spark, warehouse)
    added = set().union(*prepare(spark, warehouse, corrected, job_sites, gazetteer, lambda _: F.lit("all")).values())
    days = [r[0] for r in replaced.select(F.coalesce(run_date(F.col("source_file")).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
                                          ).distinct().collect()]
    old = {part for part in published.parts_of(live, "fact_job_data") if part.rsplit("run_date=", 1)[1] in days}
    if old:
        kept = read_tables(spark, warehouse, old)["fact_job_data"].join(replaced, "source_file", "left_anti")
        added |= set(published.write_parts(kept.select(*stored_schema("fact_job_data").names, F.lit("kept").alias("batch")), warehouse,
                                           "fact_job_data", published.new_load(), "batch", "run_date"))
    added |= set(published.write_parts(replaced, warehouse, CORRECTIONS, published.new_load()))
    published.publish(spark, warehouse, name, added, old | set(published.parts_of(live, "land_job_data")))


def append_warehouse(spark: SparkSession, warehouse: str, other: str, name: str) -> None:
    """Add all rows of another warehouse, its ids moved above the stored ones.

    Values that both have become repeated members until ``compact`` merges them.
    """
    tables, offsets, load = stored_tables(spark, other), highest_ids(stored_tables(spark, warehouse)), published.new_load()
    added = set()
    for table, df in tables.items():
        moved = df.withColumns({id_col: F.col(id_col) + offsets[owner] for owner, (id_col, _) in DIMENSIONS.items() if id_col in df.columns})
        days = ["run_date"] if table == "fact_job_data" else []
        added |= set(published.write_parts(moved.withColumn("batch", F.lit("all")), warehouse, table, load, "batch", *days))
    published.publish(spark, warehouse, name, added, landed_parts(spark, warehouse))


def _parts_holding(rows: DataFrame, table: str, condition: Column) -> set[str]:
    """The folders, relative to the warehouse, of a table's rows that meet a condition."""
    folders = rows.where(condition).select(F.regexp_extract(F.input_file_name(), f"({table}/load=.*)/[^/]*$", 1)).distinct()
    return {row[0] for row in folders.collect()}


def compact(spark: SparkSession, warehouse: str) -> dict[str, int]:
    """Merge repeated members of every dimension, close id gaps, and give each fact the new ids.

    The member with the lowest id of a value stays, and ids become 1..n in their old order.  Ids below the first repeat or gap stay
    as they are, so only folders with higher ids are written again; if there are none, nothing is.  Dimensions and facts change
    together.  Returns the number of changed ids by table.
    """
    live = published.live_parts(spark, warehouse)
    tables = read_tables(spark, warehouse, live)
    load, added, removed, changed, moves = published.new_load(), set(), set(), {}, {}
    for table, (id_col, value_col) in DIMENSIONS.items():
        value = "description_sha256" if table == "dim_description" else value_col
        members = tables[table].select(F.col(id_col).alias("old_id"), F.col(value).alias("value"))
        kept = keys.dedup_dimension(members, "value", "old_id")
        numbered = keys.renumber_ids(kept, "value", "old_id").select(F.col("old_id").alias("kept_id"), "new_id", F.col("value").alias("kept_value"))
        moved = (members.join(numbered, F.col("value").eqNullSafe(F.col("kept_value")))
                 .where("old_id <> new_id").select("old_id", "new_id").checkpoint(eager=True))
        changed[table], first = moved.agg(F.count("*"), F.min("old_id")).first()
        if not changed[table]:
            continue
        moves[id_col] = moved, first
        parts = _parts_holding(tables[table], table, F.col(id_col) >= first)
        rows = read_tables(spark, warehouse, parts)[table].join(
            numbered.select("kept_id", "new_id"), F.col(id_col) == F.col("kept_id")).withColumn(id_col, F.col("new_id"))
        added |= set(published.write_parts(rows.select(*stored_schema(table).names, F.lit("all").alias("batch")), warehouse, table, load, "batch"))
        removed |= parts
    if moves:
        parts = _parts_holding(tables["fact_job_data"], "fact_job_data", reduce(Column.__or__, [F.col(c) >= first for c, (_, first) in moves.items()]))
        if parts:
            facts = read_tables(spark, warehouse, parts)["fact_job_data"]
            size = facts.agg(F.count("*"), F.countDistinct("run_date")).first()
            for id_col, (moved, _) in moves.items():
                facts = facts.join(moved, F.col(id_col) == F.col("old_id"), "left").withColumn(
                    id_col, F.coalesce("new_id", id_col)).drop("old_id", "new_id")
            facts = spread(facts.withColumn("batch", F.lit("all")), size[0], size[1], "run_date", "unique_id")
            added |= set(published.write_parts(facts, warehouse, "fact_job_data", load, "batch", "run_date"))
        published.publish(spark, warehouse, f"compaction {load}", added, removed | parts)
    return changed
