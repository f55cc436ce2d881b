"""Landing rows to the nine warehouse tables.

Plan:

1. Landing rows get missing markers turned into NULL and are written once
   (``land_job_data``, the eight posting fields).
2. Rows are collapsed to one per lineage (``source_file``, ``line_no``) with a
   copy count, so repeated file lines are resolved once.  This is a partial
   aggregation, so a hot group of copies costs no more than other rows.
3. Seven dimensions are built from the distinct rows (see ``dimensions`` and ``members``).
4. The fact resolves the seven natural keys by null-safe joins (descriptions
   by their SHA-256), adds the parsed salary columns, and re-expands copies
   with an occurrence number.  Large copy groups are expanded in chunks that
   are spread over tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions import calendar as cal
from jobstar.functions import salary as sal
from jobstar.functions.missing import normalize_missing
from jobstar.operators import dimensions as dims
from jobstar.schemas import FACT_JOB_DATA, LINEAGE, POSTING_FIELDS, STORED_EXTRAS, WAREHOUSE_SCHEMAS

# Copy groups larger than this are expanded in chunks of this size on separate tasks.
COPY_CHUNK = 100_000

def landing_rows(landing: DataFrame) -> DataFrame:
    """Landing rows with markers converted: the eight posting fields, then lineage."""
    return normalize_missing(landing.select(*POSTING_FIELDS, *LINEAGE))


def distinct_rows(land: DataFrame, job_sites: DataFrame, fields: tuple[str, ...] = POSTING_FIELDS) -> DataFrame:
    """One row per lineage with ``_copies`` and the first-appearance order key.

    Rows with the same lineage are copies of one file line, so grouping by the
    whole row gives one row per lineage; a hash aggregation with a count.
    Only ``fields`` and the site name are read and shuffled.
    """
    kept = [c for c in POSTING_FIELDS if c in fields or c == "website_name"]
    collapsed = land.groupBy(*kept, *LINEAGE).agg(F.count(F.lit(1)).alias("_copies"))
    return dims.with_order_key(collapsed, job_sites)


def keyed_rows(land: DataFrame, job_sites: DataFrame) -> DataFrame:
    """As ``distinct_rows``, with each description replaced by its digest, so that no text is shuffled."""
    keyed = land.withColumn("description_sha256", dims.description_key(F.col("job_description"))).select(
        *[c for c in POSTING_FIELDS if c != "job_description"], "description_sha256", *LINEAGE)
    return dims.with_order_key(keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies")), job_sites)


def _lookup(rows: DataFrame, key: Column, dim: DataFrame, dim_key: Column, *take: str) -> DataFrame:
    probe = "_probe_key"
    side = dim.select(dim_key.alias("_dim_key"), *take)
    return (rows.withColumn(probe, key)
            .join(side, F.col(probe).eqNullSafe(side["_dim_key"]), "left")
            .drop(probe, "_dim_key"))


def resolve_keys(rows: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add the seven surrogate ids (and date_uuid) to rows; NULL values match the NULL member.

    Descriptions are replaced by their digest before the first join (if they are not yet), so the texts are never shuffled.
    """
    key = F.col("description_sha256") if "description_sha256" in rows.columns else dims.description_key(F.col("job_description"))
    r = rows.withColumn("_description_key", key).drop("job_description", "description_sha256")
    r = _lookup(r, F.col("job_title"), dimensions["dim_job_title"], F.col("job_title"), "job_title_id")
    r = _lookup(r, F.col("company_name"), dimensions["dim_company"], F.col("company_name"),
                "company_name_id")
    r = _lookup(r, F.col("location"), dimensions["dim_location"], F.col("location"), "location_id")
    r = _lookup(r, F.col("job_url"), dimensions["dim_job_url"], F.col("job_url"), "job_url_id")
    descriptions = dimensions["dim_description"]
    stored_key = (F.col("description_sha256") if "description_sha256" in descriptions.columns
                  else dims.description_key(F.col("job_description")))
    r = _lookup(r, F.col("_description_key"), descriptions, stored_key, "job_description_id")
    r = _lookup(r, cal.parse_timestamp(F.col("date_extracted")), dimensions["dim_date"],
                F.col("date_extracted"), "date_extracted_id", "date_uuid")
    r = _lookup(r, F.col("website_name"), dimensions["dim_website"], F.col("website_name"),
                "website_name_id")
    return r


def has_large_copy_groups(rows: DataFrame, copies_col: str = "_copies") -> bool:
    """Whether any row stands for more than ``COPY_CHUNK`` copies (one cheap probe)."""
    return bool(rows.where(F.col(copies_col) > COPY_CHUNK).limit(1).count())


def expand_copies(rows: DataFrame, copies_col: str = "_copies", occurrence_col: str = "_occurrence",
                  large_groups: bool = True) -> DataFrame:
    """Repeat each row ``copies`` times with occurrence 1..copies.

    Small groups expand in place; a group above ``COPY_CHUNK`` copies is cut
    into chunks that are shuffled to different tasks before expanding.  With
    ``large_groups`` false (known from ``has_large_copy_groups``) only the
    in-place branch is planned.
    """
    copies = F.col(copies_col)
    small = rows.where(copies <= COPY_CHUNK).withColumn(
        occurrence_col, F.explode(F.sequence(F.lit(1).cast("bigint"), copies.cast("bigint"))))
    if not large_groups:
        return small
    chunked = (rows.where(copies > COPY_CHUNK)
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          ((copies - 1) / COPY_CHUNK).cast("bigint"))))
               .repartition("_chunk", *LINEAGE))
    first = F.col("_chunk") * COPY_CHUNK + 1
    last = F.least(first + COPY_CHUNK - 1, copies.cast("bigint"))
    large = chunked.withColumn(occurrence_col, F.explode(F.sequence(first, last))).drop("_chunk")
    return small.unionByName(large)


def fact_identity(source_file: Column, line_no: Column, occurrence: Column) -> Column:
    """unique_id of a fact row: a UUID-formatted digest of its lineage and occurrence."""
    return cal.uuid_from_text(F.concat_ws("\u001f", F.lit("fact"), source_file,
                                          line_no.cast("string"), occurrence.cast("string")))


def fact_from_resolved(resolved: DataFrame, keep_lineage: bool = False, large_groups: bool = True) -> DataFrame:
    """The 15 fact columns from resolved rows (with ``_copies``); optionally keep lineage."""
    salary = F.col("salary_range")
    expanded = expand_copies(resolved, large_groups=large_groups)
    columns = [
        fact_identity(F.col("source_file"), F.col("line_no"), F.col("_occurrence")).alias("unique_id"),
        "date_uuid", "job_title_id", "company_name_id", "location_id", "job_url_id",
        "job_description_id", "date_extracted_id", "website_name_id", "salary_range",
        sal.salary_min(salary).alias("min_salary"),
        sal.salary_max(salary).alias("max_salary"),
        sal.flag_full_time(salary).alias("full_time_flag"),
        sal.flag_contract(salary).alias("contract_flag"),
        sal.flag_competitive(salary).alias("competitive_flag"),
    ]
    if keep_lineage:
        columns += ["source_file", "line_no", "_occurrence"]
    return expanded.select(*columns)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns, in declared order; stored extras pass through."""
    schema = WAREHOUSE_SCHEMAS[table]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in STORED_EXTRAS if c in df.columns and c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def table_counts(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of the warehouse tables (the counts run as concurrent jobs)."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        counts = list(pool.map(lambda item: (item[0], item[1].count()), tables.items()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
