"""Landing-row validation against the declared column types and lengths.

Lengths are counted in characters.  ``date_extracted`` must be a capture
stamp of the form YYYY-MM-DD HH:MM:SS with an optional 1-6 digit fraction
naming a real time; ``website_name`` is not limited.  Inputs have missing
markers already turned into NULL, and NULL never violates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobstar.functions.calendar import parse_timestamp
from jobstar.schemas import LANDING, LENGTH_LIMITS, LINEAGE


def _violations(rows: DataFrame) -> DataFrame:
    checks = [
        F.when(F.length(F.col(c)) > limit,
               F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"),
                        F.lit("length").alias("reason")))
        for c, limit in LENGTH_LIMITS.items()
    ]
    stamp = F.col("date_extracted")
    checks.append(F.when(stamp.isNotNull() & parse_timestamp(stamp).isNull(),
                         F.struct(F.lit("date_extracted").alias("column_name"),
                                  F.length(stamp).alias("length"), F.lit("timestamp").alias("reason"))))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return rows.select(*LINEAGE, F.explode(found).alias("v")).select(*LINEAGE, "v.*")


def conform_schema(rows: DataFrame) -> DataFrame:
    """(source_file, line_no, column_name, length) of every value that would not fit its column."""
    return _violations(rows).select(*LINEAGE, "column_name", "length").distinct()


def quarantine_reasons(rows: DataFrame) -> DataFrame:
    """(source_file, line_no, reasons): rows that cannot be stored, reasons sorted and distinct."""
    return (_violations(rows).groupBy(*LINEAGE)
            .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with their reasons)."""
    reasons = quarantine_reasons(rows)
    accepted = rows.join(reasons, list(LINEAGE), "left_anti")
    quarantined = rows.join(reasons, list(LINEAGE), "inner")
    return accepted, quarantined


class SchemaViolation(ValueError):
    """Raised when a typed write meets values that do not fit their columns."""


def write_conformed(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write landing rows under the declared types; fails while any value does not fit."""
    bad = conform_schema(rows).limit(20).collect()
    if bad:
        raise SchemaViolation(f"{len(bad)}+ values do not fit their declared columns: {bad}")
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in LANDING.fields])
    typed.write.mode(mode).parquet(path)


def write_counted(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write each table below ``root`` and count its rows on the way; the counts are returned and written as ``counts``."""
    counts = {}
    for name, df in tables.items():
        seen = Observation(name)
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/{name}")
        counts[name] = seen.get["rows"]
    spark = df.sparkSession
    spark.createDataFrame(list(counts.items()), "table_name string, rows bigint").coalesce(1).write.parquet(f"{root}/counts")
    return counts
