"""Surrogate-key maintenance between a stored dimension and a new batch.

All matching of members is null-safe and exact.  Stored ids never change;
new members continue densely after the stored maximum, in the batch's
first-appearance order.  No operator here needs a window over a whole
dimension: "lowest id per value" is a partial aggregation, and dense
renumbering uses the distributed positions of ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.operators.dimensions import ORDER_KEY
from jobstar.operators.ordering import global_positions


def stored_max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty dimension (a single number on the driver)."""
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def offset_ids(batch: DataFrame, id_col: str, offset: int) -> DataFrame:
    """Shift a batch's ids above the stored maximum ``offset``."""
    return batch.withColumn(id_col, F.col(id_col) + F.lit(offset).cast("bigint"))


def unseen_members(batch: DataFrame, stored: DataFrame, value_col: str,
                   key=None) -> DataFrame:
    """Batch rows whose value is not a stored member (NULL matches NULL).

    ``key`` maps a value column to its comparison key (for example a digest of long texts).
    """
    stored_keys = stored.select((key(F.col(value_col)) if key else F.col(value_col)).alias("_stored_value"))
    probe = key(batch[value_col]) if key else batch[value_col]
    return batch.join(stored_keys, probe.eqNullSafe(stored_keys["_stored_value"]), "left_anti")


def new_dimension_members(batch_dim: DataFrame, stored: DataFrame, value_col: str, id_col: str,
                          offset: int | None = None, key=None) -> DataFrame:
    """Batch members not yet stored, with their batch ids shifted by the stored maximum."""
    offset = stored_max_id(stored, id_col) if offset is None else offset
    return unseen_members(offset_ids(batch_dim, id_col, offset), stored, value_col, key)


def upsert_members(stored: DataFrame, batch_members: DataFrame, value_col: str, id_col: str,
                   key=None, tie: Column | None = None) -> DataFrame:
    """New members numbered after the stored maximum in first-appearance order.

    ``batch_members`` carries ``_first`` (the first-appearance order key); the
    result has ``id_col``, ``value_col`` and the other member columns.  Append
    it to ``stored`` to complete the upsert.
    """
    offset = stored_max_id(stored, id_col)
    unseen = unseen_members(batch_members, stored, value_col, key)
    tie = F.col(value_col).asc_nulls_first() if tie is None else tie
    order = [F.col(f"_first.{c}").asc() for c in ORDER_KEY] + [tie]
    numbered = global_positions(unseen, order, "_new_position")
    return numbered.withColumn(id_col, F.col("_new_position") + F.lit(offset).cast("bigint")).drop(
        "_new_position")


def union_keep_first(stored: DataFrame, shifted_batch: DataFrame, value_col: str,
                     id_col: str) -> DataFrame:
    """One row per value over stored and batch rows; the stored row wins (``origin`` says which)."""
    both = (stored.select(id_col, value_col, F.lit(0).alias("_priority"))
            .unionByName(shifted_batch.select(id_col, value_col, F.lit(1).alias("_priority"))))
    best = both.groupBy(value_col).agg(F.min(F.struct("_priority", id_col)).alias("_best"))
    return best.select(
        F.col(f"_best.{id_col}").alias(id_col), value_col,
        F.when(F.col("_best._priority") == 0, "stored").otherwise("batch").alias("origin"))


def dedup_dimension(appended: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Keep the lowest id per value (NULL is one value); ids may keep gaps."""
    return appended.groupBy(value_col).agg(F.min(id_col).alias(id_col)).select(id_col, value_col)


def renumber_ids(dim: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """(old_id, new_id, value): ids closed to 1..n in ascending old id, with the old-to-new map."""
    positioned = global_positions(dim.select(F.col(id_col).alias("old_id"), value_col),
                                  [F.col("old_id").asc()], "new_id")
    return positioned.select("old_id", "new_id", value_col)
