"""Reading and writing stored tables under their declared schemas.

Tables are Parquet folders (or single Parquet files) named after the table.
Reads apply the declared schema, so types are never inferred and a column
whose stored type differs fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.schemas import SOURCE_SCHEMAS
from jobstar.sources import published


class TableExists(RuntimeError):
    """Raised when a table that must be new is there already."""


def table_path(folder: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table of a data folder with its declared schema."""
    return read_table(spark, table_path(folder, name), SOURCE_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with a schema, only the declared columns, in declared order."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str) -> None:
    """Write a table in mode ``append``, ``replace`` or ``fail`` (fail raises if it exists).

    Readers see the new rows once all are written; until then, and if the write fails, the table stays as it was.
    """
    if mode not in ("append", "replace", "fail"):
        raise ValueError(f"unknown write mode {mode!r}; use append, replace or fail")
    spark = df.sparkSession
    if mode == "fail" and published.published_loads(spark, path):
        raise TableExists(f"there is a table in {path}")
    load = published.new_load()
    added = published.write_parts(df, path, "data", load)
    published.publish(spark, path, load, added, published.live_parts(spark, path) if mode == "replace" else ())


def read_written_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a table that ``write_table`` wrote."""
    return published.read_parts(spark, path, "data", published.live_parts(spark, path), schema)
