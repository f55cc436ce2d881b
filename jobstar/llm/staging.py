"""Tables staged in the shared work folder, sorted ranges and running totals.

``staged`` writes a table and reads it back, so that a lost executor costs a re-read and not a
recomputation.  ``range_number`` and ``running_total`` give order-based results without sending a table
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_number(value: Column, upper_bounds: Sequence) -> Column:
    """How many of the sorted bounds lie below ``value``: range i holds values up to and including bound i.

    A binary search inside the row.  NULL belongs to range 0.
    """
    if len(upper_bounds) < 2:
        return F.lit(0)
    bounds = F.array(*[F.lit(b) for b in upper_bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(upper_bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(bounds, below + step - 1) < value, below + step).otherwise(below))


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``group`` must not be NULL and ``order`` should tell rows apart.  Rows are range-partitioned by group
    and order, so a group with most of the rows still spreads over many tasks; only one sum per group
    and range is combined across ranges.
    """
    ranged = staged(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier_rows = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
               .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_offset")))
    return (ranged.withColumn(name, F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
            .join(offsets, [group, "_range"])
            .withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_range", "_offset"))
