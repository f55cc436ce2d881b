"""Shards of nearly equal bytes, cut along the order of a key with sampled splitters.

A sample in which a record's chance grows with its size gives splitters that cut the key order into ranges of similar size.
Ranges that turn out overfull are sampled again and subdivided; one that holds a single repeated key is subdivided by
hash.  Running sizes over the ranges then place every record in its shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.llm.staging import range_number, staged

#: Ranges per shard, and sampled keys per range.
RANGES, SAMPLES = 8, 16


def splitters(records: DataFrame, limit: float, samples: int = SAMPLES, seed: int = 0) -> list:
    """Upper bounds of key ranges so that few ranges hold much more than ``limit`` of ``size``, unless a key repeats."""
    bounds: set = set()
    overfull = records
    while True:
        chance = F.col("size") * (samples / limit)
        drawn = sorted(r[0] for r in overfull.where(F.rand(seed + len(bounds)) < chance).select("key").collect())
        more = {*drawn[samples - 1::samples]} - bounds
        if not more:
            return sorted(bounds)
        bounds |= more
        ranges = records.withColumn("_range", range_number(F.col("key"), sorted(bounds)))
        full = [r[0] for r in ranges.groupBy("_range").agg(F.sum("size").alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
                .where((F.col("n") > 2 * limit) & (F.col("a") < F.col("b"))).collect()]
        if not full:
            return sorted(bounds)
        overfull = ranges.where(F.col("_range").isin(full))


def shards(documents: DataFrame, count: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``documents`` (doc_id, text).

    The law is ``bytes``: shards follow the order of doc_id and differ in size by a document at most.  ``size`` is the text's
    UTF-8 bytes plus 1, ``slot`` the place in the shard, from 0.  ``grown_shard`` is NULL, as this law moves records
    when a shard is added.  A NULL text has no bytes; NULL ids come first.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = staged(documents.select(F.col("doc_id").alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                      F.crc32(text.cast("binary")).alias("crc")), "record-sizes")
    total = records.agg(F.sum("size")).first()[0] or 0
    limit = max(1.0, total / (count * RANGES))
    bounds = splitters(records.where("key is not null"), limit)
    ranged = staged(records.withColumns({"range": range_number(F.col("key"), bounds), "row": F.monotonically_increasing_id()}),
                    "record-ranges")
    pieces = ranged.groupBy("range").agg(F.ceil(F.sum("size") / (2 * limit)).alias("pieces"))
    dealt = ranged.join(pieces, "range").withColumn("piece", F.pmod(F.xxhash64("row"), "pieces"))
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", "piece", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    inside = Window.partitionBy("range", "piece").orderBy("key", "row")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = staged(dealt.join(offsets, ["range", "piece"]).select(
        F.col("key").alias("doc_id"), "size", F.col("crc").alias("text_crc32"),
        F.floor(middle * count / max(total, 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place")), "placed-records")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("place") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
