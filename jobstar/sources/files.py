"""File sinks: CSV landing files, site/day-partitioned landing, and table write modes."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.functions.urls import run_date, site_of_key

# A file with quoted line breaks is read by one task, so files are kept short.
ROWS_PER_CSV_FILE = 20_000

# Writer and reader options that keep every value exact through a CSV round trip:
# quotes doubled inside quoted fields, no white-space trimming, multi-line records.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "maxRecordsPerFile": str(ROWS_PER_CSV_FILE),
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# As above, but an empty text stays apart from NULL: the writer quotes it.
CSV_READ_EXACT = CSV_READ_OPTIONS | {"nullValue": "\0"}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write rows as CSV files with a header line (no index column, no trimming)."""
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` under a declared schema; empty text is NULL."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    strings = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})


def with_landing_partitions(df: DataFrame, key_col: str = "source_file") -> DataFrame:
    """Add site, year, month and day taken from the object key of each row."""
    day = run_date(F.col(key_col))
    return df.withColumns({
        "site": site_of_key(F.col(key_col)),
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
    })


def write_partitioned(df: DataFrame, path: str, partition_by=("site", "year", "month", "day"),
                      fmt: str = "parquet") -> None:
    """Write into one folder per partition value; folders present in ``df`` are replaced wholly,
    every other folder is left unchanged (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_site_days(df: DataFrame, path: str, site: Column, day: Column) -> None:
    """Write CSV files into plain folders ``site/YYYY/MM/DD`` below ``path``; rows without a day go to ``site/undated``.

    All files are written first and then moved into place folder by folder.  A folder that exists already is replaced: its old
    files move to ``_replaced`` below ``path``, which readers skip.  Other folders stay as they are.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    folder = F.concat(site, F.lit("/"), F.coalesce(F.date_format(day, "yyyy/MM/dd"), F.lit("undated")))
    incoming = f"{path}/_incoming/{run}"
    df.withColumn("_folder", folder).write.options(**CSV_WRITE_OPTIONS).partitionBy("_folder").csv(incoming)
    location = spark._jvm.org.apache.hadoop.fs.Path
    system = location(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(old: str, new: str) -> None:
        system.mkdirs(location(new).getParent())
        if not system.rename(location(old), location(new)):
            raise OSError(f"could not move {old} to {new}")

    for found in system.listStatus(location(incoming)):
        name = found.getPath().getName()
        if name.startswith("_folder="):
            target = unquote(name.removeprefix("_folder="))
            if system.exists(location(f"{path}/{target}")):
                move(f"{path}/{target}", f"{path}/_replaced/{run}/{target}")
            move(f"{incoming}/{name}", f"{path}/{target}")


def read_site_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``write_site_days`` wrote; an empty text stays apart from NULL."""
    return spark.read.options(**CSV_READ_EXACT).option("recursiveFileLookup", "true").schema(schema).csv(path)
