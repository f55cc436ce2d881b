"""Tables whose readers see whole loads only.

A load writes its data into new folders, ``<table>/load=<id>/...``, which no reader looks at.  Publishing it appends one row to the
load log: which folders now belong to the tables, and which no longer do.  That row is a single file, so it is there or not, and with
it all tables of the load change together.  Replaced folders stay on disk until someone deletes them, so queries that already run
finish on what they began with.  One load at a time may write to a folder of tables.

A load may also note each table that it has written, so that running it again after a stop goes on from there (see ``unfinished_load``).
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_published"
LOG_SCHEMA = "batch string, added array<string>, removed array<string>"

WRITTEN = "_written"
WRITTEN_SCHEMA = "plan string, basis string, batches map<string,string>, name string, parts array<string>"

# Repeated long texts are stored once per file as long as the distinct ones fit in a dictionary of this size.
DICTIONARY_BYTES = 64 << 20


def read_table_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table in a folder, or None when there is no such folder."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_loads(spark: SparkSession, root: str) -> list[Row]:
    """The load log: one row per published load."""
    log = read_table_if_present(spark, f"{root}/{LOG}", LOG_SCHEMA)
    return [] if log is None else log.collect()


def live_parts(spark: SparkSession, root: str) -> set[str]:
    """The folders, relative to ``root``, that make up its tables now."""
    loads = published_loads(spark, root)
    return {part for load in loads for part in load.added} - {part for load in loads for part in load.removed}


def parts_of(parts: Iterable[str], table: str) -> list[str]:
    """Those of the folders that belong to a table, sorted."""
    return sorted(part for part in parts if part.startswith(f"{table}/"))


def new_load() -> str:
    """An id for a load."""
    return uuid.uuid4().hex


def write_parts(df: DataFrame, root: str, table: str, load: str, *partition_by: str) -> list[str]:
    """Write rows of a load and return the folders that hold them; readers do not see them yet."""
    path = f"{table}/load={load}"
    options = {"compression": "zstd", "parquet.dictionary.page.size": str(DICTIONARY_BYTES)}
    df.write.partitionBy(*partition_by).options(**options).parquet(f"{root}/{path}")
    files = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{path}").inputFiles()
    return sorted({path + file.rsplit("/", 1)[0].split(path, 1)[1] for file in files})


def read_parts(spark: SparkSession, root: str, table: str, parts: Iterable[str], schema: StructType | None = None) -> DataFrame:
    """A table made of these folders; without any, an empty table with the given schema."""
    paths = [f"{root}/{part}" for part in parts_of(parts, table)]
    if not paths:
        return spark.createDataFrame([], schema or StructType())
    reader = spark.read.option("basePath", f"{root}/{table}")
    return (reader.schema(schema) if schema else reader).parquet(*paths).drop("load")


def publish(spark: SparkSession, root: str, batch: str, added: Iterable[str], removed: Iterable[str] = ()) -> None:
    """Make a load's folders part of the tables and take others out, in one step."""
    row = spark.range(1).select(F.lit(batch).alias("batch"), *[
        F.array(*map(F.lit, sorted(parts))).cast("array<string>").alias(name) for name, parts in (("added", added), ("removed", removed))])
    row.coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


@dataclass
class UnfinishedLoad:
    """What a load has completed so far: the folders of each step by the step's name.  Without ``root`` nothing is noted on disk."""

    spark: SparkSession
    root: str | None = None
    basis: str = ""
    batches: dict[str, str] = field(default_factory=dict)
    plan: str = field(default_factory=new_load)
    done: dict[str, list[str]] = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock)

    def complete(self, name: str, parts: Iterable[str] = ()) -> None:
        """Note that a step is complete and which folders hold its rows."""
        with self._lock:
            self.done[name] = sorted(parts)
            if self.root:
                row = self.spark.createDataFrame([(self.plan, self.basis, self.batches, name, self.done[name])], WRITTEN_SCHEMA)
                row.coalesce(1).write.mode("append").parquet(f"{self.root}/{WRITTEN}")


def _basis(batches: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(batches)).encode()).hexdigest()


def unfinished_load(spark: SparkSession, root: str, batches: dict[str, str]) -> UnfinishedLoad:
    """The stopped load that these waiting batches can go on from, or a new one.

    ``batches`` maps each batch to a digest of its input.  A stopped load is taken up again if the digests are the same and nothing was
    published since it began except batches of its own.
    """
    log = read_table_if_present(spark, f"{root}/{WRITTEN}", WRITTEN_SCHEMA)
    steps: dict[str, list[Row]] = {}
    for row in [] if log is None else log.collect():
        steps.setdefault(row.plan, []).append(row)
    loads = published_loads(spark, root)
    for plan, rows in steps.items():
        parts = {part for row in rows for part in row.parts}
        own = {load.batch for load in loads if parts.intersection(load.added)}
        others = _basis(load.batch for load in loads if load.batch not in own)
        if rows[0].basis == others and {b: digest for b, digest in rows[0].batches.items() if b not in own} == batches:
            return UnfinishedLoad(spark, root, others, rows[0].batches, plan, {row.name: row.parts for row in rows})
    return UnfinishedLoad(spark, root, _basis(load.batch for load in loads), batches)
