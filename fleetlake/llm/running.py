"""Running totals within groups of any size.

A window over a whole group would bring all its rows to one task.  Here the
rows are ordered by a uniform hash whose top bits cut each group into slices;
the slices are summed first, and only each slice is ordered by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 10


def running_total(rows: DataFrame, group: str, order: Column, tie: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one.

    ``order`` is a uniform 64-bit hash; equal hashes are ordered by ``tie``.
    ``group`` must not be null, and ``rows`` is read twice.
    """
    rows = rows.withColumns({"_order": order, "_value": value})
    rows = rows.withColumn("_slice", F.shiftright("_order", 64 - SLICE_BITS))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum"))
    offsets = sums.select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_slice").orderBy("_order", tie).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_before") + F.sum("_value").over(inside)
    return rows.join(offsets, [group, "_slice"]).withColumn(name, total).drop("_order", "_value", "_slice", "_before")
