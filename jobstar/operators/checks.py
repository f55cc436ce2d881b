"""Integrity checks that Parquet cannot enforce, expressed as queries returning violations.

A correct warehouse returns no rows from either check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences): keys that are NULL or occur more than once."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        counted = tables[table].groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counted.where(F.col("_key").isNull() | (F.col("occurrences") > 1))
        parts.append(bad.select(F.lit(table).alias("table_name"),
                                F.col("_key").cast("string").alias("key_value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(column_name, missing_id, fact_rows): non-NULL fact keys with no dimension row."""
    fact = tables["fact_job_data"]
    parts = []
    for column, (dim_table, dim_key) in FOREIGN_KEYS.items():
        used = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_id")).agg(
            F.count(F.lit(1)).alias("fact_rows"))
        known = tables[dim_table].select(F.col(dim_key).alias("_id"))
        missing = used.join(known, "_id", "left_anti")
        parts.append(missing.select(F.lit(column).alias("column_name"),
                                    F.col("_id").cast("bigint").alias("missing_id"), "fact_rows"))
    return reduce(DataFrame.unionByName, parts)


class IntegrityError(RuntimeError):
    """Raised when a warehouse fails its key checks."""


def require_integrity(tables: dict[str, DataFrame], referenced: dict[str, DataFrame] | None = None) -> None:
    """Raise ``IntegrityError`` when a key of ``tables`` repeats or is NULL, or a fact refers to no dimension row.

    ``referenced`` holds the fact and all dimensions that it may refer to, if ``tables`` has only their new rows.
    """
    pk = primary_key_violations(tables).limit(20).collect()
    fk = foreign_key_violations(referenced or tables).limit(20).collect()
    if pk or fk:
        raise IntegrityError(f"key violations: primary {pk}, foreign {fk}")
