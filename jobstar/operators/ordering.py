"""Global ordering without a single-partition window.

``row_number()`` over an unpartitioned window funnels every row through one
task, and ``monotonically_increasing_id`` leaves gaps.  Here rows are
range-partitioned on the full sort key (so a hot value of a leading column
still spreads over many partitions), sorted within each partition, and
checkpointed so the range boundaries cannot change between evaluations.  Row
counts per partition form a table with one row per partition; its running sum,
broadcast back, turns local positions into global ones.  The broadcast side is
bounded by the partition count, never by the data.

On top of global positions, numbering within groups and "previous row"
lookups are skew-safe: a group spread over many partitions is still handled
by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.session import ensure_checkpoint_dir

_PART = "_jobstar_part"
_SEQ = "_jobstar_seq"


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str) -> DataFrame:
    """Add ``position_col`` = 1..n following ``order`` (which should be unique per row).

    The result is checkpointed, so it is safe to reuse and cheap to re-read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(_SEQ).alias("_first_seq"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, "_first_seq", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(position_col, F.col("_offset") + F.col(_SEQ) - F.col("_first_seq") + 1)
        .drop(_PART, _SEQ, "_offset", "_first_seq")
    )


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                         number_col: str) -> DataFrame:
    """``row_number()`` within each group, without putting a whole group in one task."""
    pos = "_jobstar_pos"
    positioned = global_positions(df, [F.col(c).asc_nulls_first() for c in group_cols] + list(order), pos)
    starts = (positioned.groupBy(*group_cols).agg(F.min(pos).alias("_group_start"))
              .withColumnsRenamed({c: f"_g_{c}" for c in group_cols}))
    cond = [positioned[c].eqNullSafe(starts[f"_g_{c}"]) for c in group_cols]
    return (
        positioned.join(starts, cond, "left")
        .withColumn(number_col, F.col(pos) - F.col("_group_start") + 1)
        .drop(pos, "_group_start", *[f"_g_{c}" for c in group_cols])
    )


def with_previous(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  value_cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``value_cols`` within each group (NULL for a group's first row).

    The previous row is found by an equi-join on position - 1, so a hot group
    costs no more than any other rows.
    """
    pos = "_jobstar_pos"
    positioned = global_positions(df, [F.col(c).asc_nulls_first() for c in group_cols] + list(order), pos)
    prev = positioned.select(
        (F.col(pos) + 1).alias("_next_pos"),
        *[F.col(c).alias(f"_pg_{c}") for c in group_cols],
        *[F.col(c).alias(f"{prefix}{c}") for c in value_cols],
        F.lit(True).alias("_has_prev"),
    )
    joined = positioned.join(prev, positioned[pos] == prev["_next_pos"], "left")
    same_group = F.lit(True)
    for c in group_cols:
        same_group = same_group & joined[c].eqNullSafe(F.col(f"_pg_{c}"))
    same_group = F.coalesce(F.col("_has_prev") & same_group, F.lit(False))
    out = joined.withColumns({f"{prefix}{c}": F.when(same_group, F.col(f"{prefix}{c}"))
                              for c in value_cols})
    out = out.withColumn("_is_first", ~same_group)
    return out.drop("_next_pos", "_has_prev", *[f"_pg_{c}" for c in group_cols]).withColumnRenamed(
        pos, "_position")
