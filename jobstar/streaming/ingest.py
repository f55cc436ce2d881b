"""Streaming ingest: repeated-line removal, page capture, and CSV drops into the warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.operators import extract
from jobstar.plans import warehouse as wh
from jobstar.schemas import LINEAGE, POSTING_FIELDS
from jobstar.sources import csv_landing
from jobstar.sources.published import read_table_if_present

# Keeps streaming state on disk, so that it may outgrow memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The table of rejected files in a warehouse that a stream loads.
REJECTED = "_rejected_files"


def _files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files of a table as they arrive; ``x.parquet`` may be a folder of files or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    # A stream takes a single file only where the path is a pattern; this one matches just that name.
    return reader.parquet(f"{folder}/{{{name}}}" if name.endswith(".parquet") else path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_sightings(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    files_per_batch: int | None = None) -> None:
    """Drop landing rows whose (source_file, line_no) was already seen, in any earlier micro-batch.

    Late rows are kept: the state of seen lines has no event-time watermark,
    so it is kept across restarts, on the executors' disks rather than in memory.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    rows = _files(session, source, schema, files_per_batch)
    deduped = rows.dropDuplicates(list(LINEAGE))
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    _run(query)


def capture_pages(spark: SparkSession, detail_source: str, detail_schema: StructType, site_rules: DataFrame,
                  sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Extract landing records from detail captures as they arrive; each capture is appended once."""
    pages = _files(spark, detail_source, detail_schema, files_per_batch)
    records = extract.extract_records(pages, site_rules)
    query = (records.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    _run(query)


def ingest_landing(spark: SparkSession, objects_source: str, objects_schema: StructType, warehouse: str,
                   checkpoint: str, job_sites: DataFrame, gazetteer: DataFrame,
                   files_per_batch: int | None = None) -> None:
    """Load CSV drops into the warehouse as they arrive, each micro-batch as one batch load.

    Batch loads are idempotent and recorded in the load log by checkpoint and
    micro-batch id, so a micro-batch replayed after a failure loads nothing
    twice, and another stream into the same warehouse skips nothing.  Files
    whose records do not match their header are listed in ``REJECTED``.
    """
    objects = _files(spark, objects_source, objects_schema, files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"
        if name in wh.loaded_batches(batch.sparkSession, warehouse):
            return
        parsed = csv_landing.parse_csv_objects(batch).checkpoint(eager=True)
        rejected = parsed.where(F.col("file_error").isNotNull()).select("object_key", "file_error")
        listed = read_table_if_present(batch.sparkSession, f"{warehouse}/{REJECTED}")
        if listed is not None:
            rejected = rejected.join(listed, "object_key", "left_anti")
        rejected.write.mode("append").parquet(f"{warehouse}/{REJECTED}")
        rows = csv_landing.landing_from_parsed(parsed).select(*POSTING_FIELDS, *LINEAGE)
        wh.load_batch(batch.sparkSession, warehouse, rows, job_sites, gazetteer, name)

    query = (objects.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
