"""Preparing a load: landing rows become new dimension members and facts, written but not yet published.

New members of all seven dimensions are found with one aggregation over the rows unpivoted to (dimension, key) pairs and one anti-join
against the stored keys, and are numbered in one distributed pass: their union is ordered by (dimension, first appearance) and each
dimension continues after its stored maximum.  Descriptions take part by their digests; each text is attached to its member at the end.
Attributes (calendar parts, coordinates, site URLs) are computed for new members only.

A load may hold several batches.  Ids follow first appearance, which starts with the run date, so numbering all batches in one pass gives the
ids that loading them one by one would.  Every batch has its own folders and can be published by itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from jobstar.functions import calendar as cal
from jobstar.functions.urls import run_date
from jobstar.operators import checks
from jobstar.operators import dimensions as dims
from jobstar.operators.ordering import global_positions
from jobstar.plans import star
from jobstar.schemas import LANDING, POSTING_FIELDS, WAREHOUSE_SCHEMAS
from jobstar.sources import published

# Target rows per file of new dimension members and facts.
ROWS_PER_FILE = 1_000_000

# Dimension table -> (id column, value column).
DIMENSIONS = {
    "dim_company": ("company_name_id", "company_name"),
    "dim_job_title": ("job_title_id", "job_title"),
    "dim_description": ("job_description_id", "job_description"),
    "dim_job_url": ("job_url_id", "job_url"),
    "dim_location": ("location_id", "location"),
    "dim_date": ("date_extracted_id", "date_extracted"),
    "dim_website": ("website_name_id", "website_name"),
}


def stored_schema(name: str) -> StructType:
    """A warehouse table's columns as stored: the declared ones, then lineage, run date or digest."""
    schema = StructType(list(WAREHOUSE_SCHEMAS[name].fields))
    if name == "fact_job_data":
        return schema.add(LANDING["source_file"]).add(LANDING["line_no"]).add("run_date", DateType())
    return schema.add("description_sha256", "string") if name == "dim_description" else schema


def read_tables(spark: SparkSession, warehouse: str, parts: set[str]) -> dict[str, DataFrame]:
    """The warehouse tables that these folders make up."""
    return {name: published.read_parts(spark, warehouse, name, parts, stored_schema(name)).select(*stored_schema(name).names)
            for name in WAREHOUSE_SCHEMAS}


def _member_key(table: str, value: Column) -> Column:
    """Comparison key of a dimension value: exact text, SHA-256 of descriptions, timestamp text."""
    if table == "dim_description":
        return dims.description_key(value)
    if table == "dim_date":
        return value.cast("string")
    return value


def _tagged_member(table: str, columns: list[str]) -> Column:
    value_col = DIMENSIONS[table][1]
    if table == "dim_description":
        key = F.col("description_sha256") if "description_sha256" in columns else dims.description_key(F.col(value_col))
    else:
        key = _member_key(table, cal.parse_timestamp(F.col(value_col)) if table == "dim_date" else F.col(value_col))
    return F.struct(F.lit(table).alias("_table"), key.alias("_key"))


def batch_members(rows: DataFrame) -> DataFrame:
    """(_table, _key, _first): every dimension's members, in one aggregation; the key is the value's text, or a description's digest."""
    tagged = F.array(*[_tagged_member(name, rows.columns) for name in DIMENSIONS])
    unpivoted = rows.select(F.struct(*[F.col(c) for c in dims.ORDER_KEY]).alias("_order"), F.inline(tagged))
    return unpivoted.groupBy("_table", "_key").agg(F.min("_order").alias("_first"))


def stored_keys(stored: dict[str, DataFrame]) -> DataFrame:
    """(_stored_table, _stored_key) of all stored members."""
    return reduce(DataFrame.unionByName, [
        stored[name].select(F.lit(name).alias("_stored_table"), (
            F.col("description_sha256") if name == "dim_description" else _member_key(name, F.col(value_col))).alias("_stored_key"))
        for name, (_, value_col) in DIMENSIONS.items()])


def highest_ids(stored: dict[str, DataFrame]) -> dict[str, int]:
    """The largest id of each dimension, 0 for an empty one."""
    found = reduce(DataFrame.unionByName, [stored[name].agg(F.max(id_col).alias("_max")).select(F.lit(name).alias("_table"), "_max")
                                           for name, (id_col, _) in DIMENSIONS.items()])
    return {r["_table"]: int(r["_max"] or 0) for r in found.collect()}


def _dimension_rows(table: str, numbered: DataFrame, land: DataFrame, job_sites: DataFrame, gazetteer: DataFrame) -> DataFrame:
    id_col, value_col = DIMENSIONS[table]
    if table == "dim_description":
        texts = land.groupBy(dims.description_key(F.col(value_col)).alias("_text_key")).agg(F.any_value(value_col).alias(value_col))
        return numbered.join(texts, F.col("_key") == F.col("_text_key"), "left").select(
            F.col("_id").alias(id_col), value_col, F.col("_key").alias("description_sha256"), "batch")
    base = numbered.select(F.col("_id").alias(id_col), F.col("_key").alias(value_col), "batch")
    if table == "dim_date":
        dates = base.withColumn(value_col, F.col(value_col).cast("timestamp_ntz"))
        return dims.date_attributes(dates, "batch")
    if table == "dim_location":
        return dims.geocode(base, gazetteer)
    if table == "dim_website":
        return dims.attach_website_url(base, job_sites)
    return base


def spread(df: DataFrame, rows: int, batches: int, by: str, salt: str) -> DataFrame:
    """Arrange rows of several folders so that each folder gets few, well-filled files.

    Rows of one folder go to enough tasks for about ``ROWS_PER_FILE`` rows per file.
    """
    if batches <= 1:
        return df
    return df.repartition(by, F.pmod(F.xxhash64(salt), F.lit(max(1, math.ceil(rows / batches / ROWS_PER_FILE)))))


def run_together(actions: list[Callable]) -> list:
    """Submit independent Spark jobs from several threads, so they run side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        return [future.result() for future in [pool.submit(action) for action in actions]]


def new_facts(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows resolved against the dimensions, minus those already stored.

    Rows can only repeat facts of their own run dates, and the fact is partitioned by run date, so only those days are read.
    """
    day = run_date(F.col("source_file"))
    facts = star.fact_from_resolved(star.resolve_keys(rows, tables), keep_lineage=True, large_groups=star.has_large_copy_groups(rows))
    facts = star.conform(facts.withColumn("run_date", day), "fact_job_data")
    days = [r[0] for r in rows.select(day).distinct().collect()]
    same_days = F.coalesce(F.col("run_date").isin([d for d in days if d is not None]), F.lit(None in days))
    return facts.join(tables["fact_job_data"].where(same_days).select("unique_id"), "unique_id", "left_anti")


def prepare(spark: SparkSession, warehouse: str, landing: DataFrame, job_sites: DataFrame, gazetteer: DataFrame,
            batch_of: Callable[[Column], Column], written: Callable[[str], None] = lambda table: None,
            progress: published.UnfinishedLoad | None = None) -> dict[str, set[str]]:
    """Write the landing rows' new members and facts, check their keys, and return each batch's folders.

    ``landing`` has the posting fields, markers already NULL, and lineage; ``batch_of`` names a row's batch from its
    source file.  ``written`` is called with each table's name once it is there.  Nothing is visible to readers
    until the folders are published.  Tables that ``progress`` lists as complete are taken as they are: ids depend only on the
    rows and on what is stored.  Raises ``IntegrityError`` if the new rows would break a key.
    """
    progress = progress or published.UnfinishedLoad(spark)
    load = published.new_load()
    added: dict[str, set[str]] = defaultdict(set)

    def take(table: str) -> None:
        for part in progress.done[table]:
            added[part.split("/batch=")[1].split("/")[0]].add(part)
        if progress.done[table]:
            written(table)

    def write(df: DataFrame, table: str, *partition_by: str) -> None:
        progress.complete(table, published.write_parts(df, warehouse, table, load, "batch", *partition_by))
        take(table)

    finished = [table for table in ("land_job_data", *DIMENSIONS, "fact_job_data") if table in progress.done]
    for table in finished:
        take(table)
    if "key checks" in progress.done:
        return dict(added)
    live = published.live_parts(spark, warehouse)
    if "land_job_data" not in finished:
        write(landing.withColumn("batch", batch_of(F.col("source_file"))).select(*POSTING_FIELDS, "batch"), "land_job_data")
    batches = len(added)
    if "fact_job_data" not in finished:
        rows = star.keyed_rows(landing, job_sites).checkpoint(eager=True)
        if not set(DIMENSIONS) <= set(finished):
            texts = read_tables(spark, warehouse, set(progress.done["land_job_data"]))["land_job_data"]
            _write_members(rows, read_tables(spark, warehouse, live) if live else {}, texts, job_sites, gazetteer, batch_of, batches, progress, write)
        candidate = read_tables(spark, warehouse, live.union(*added.values()))
        facts = new_facts(rows, candidate).withColumn("batch", batch_of(F.col("source_file")))
        size = rows.agg(F.sum("_copies"), F.countDistinct(run_date(F.col("source_file")))).first()
        write(spread(facts, size[0] or 0, size[1], "run_date", "unique_id"), "fact_job_data", "run_date")
    new = read_tables(spark, warehouse, set().union(*added.values()))
    checks.require_integrity(new, {**read_tables(spark, warehouse, live.union(*added.values())), "fact_job_data": new["fact_job_data"]})
    progress.complete("key checks")
    return dict(added)


def _write_members(rows: DataFrame, stored: dict[str, DataFrame], texts: DataFrame, job_sites: DataFrame, gazetteer: DataFrame,
                   batch_of: Callable[[Column], Column], batches: int, progress: published.UnfinishedLoad, write: Callable) -> None:
    """Number the members that are not stored yet and write those of each dimension that is not complete."""
    unseen = batch_members(rows)
    if stored:
        known = stored_keys(stored)
        unseen = unseen.join(known, (unseen["_table"] == known["_stored_table"]) & unseen["_key"].eqNullSafe(known["_stored_key"]), "left_anti")
    order = [F.col("_table").asc()] + [F.col(f"_first.{c}").asc() for c in dims.ORDER_KEY] + [F.col("_key").asc_nulls_first()]
    positioned = global_positions(unseen, order, "_position").withColumn("batch", batch_of(F.col("_first.source_file")))
    starts = {r["_table"]: r for r in positioned.groupBy("_table").agg(
        F.min("_position").alias("start"), F.count(F.lit(1)).alias("rows")).collect()}
    offsets = highest_ids(stored) if stored else dict.fromkeys(DIMENSIONS, 0)

    def write_members(table: str) -> None:
        start, count = starts[table]["start"], starts[table]["rows"]
        numbered = positioned.where(F.col("_table") == table).withColumn("_id", F.col("_position") + F.lit(offsets[table] + 1 - start))
        if table == "dim_description":
            members = spread(_dimension_rows(table, numbered, texts, job_sites, gazetteer), count, batches, "batch", DIMENSIONS[table][0])
        else:  # short rows: as few files as their number needs
            members = _dimension_rows(table, numbered.coalesce(max(1, math.ceil(count / ROWS_PER_FILE))), texts, job_sites, gazetteer)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in stored_schema(table)]
        write(members.select(*columns, "batch"), table)

    waiting = [table for table in DIMENSIONS if table not in progress.done]
    for table in waiting:
        if table not in starts:
            progress.complete(table)
    run_together([lambda table=table: write_members(table) for table in waiting if table in starts])
