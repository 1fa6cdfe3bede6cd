"""Positions over a total order and shares of a grand total, without single-task windows.

A window with no partition key moves every row into one task. Here the rows are instead
range-partitioned and sorted by the order, checkpointed so that partition boundaries and
in-partition order are fixed, and each row's position is its partition's offset (a prefix
sum over at most one row per partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum
from gridlake.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def add_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add 1-based consecutive positions over `order`, which must be a total order."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    row_id = F.monotonically_increasing_id()
    positioned = ordered.withColumn("_pos_id", row_id).withColumns(
        {
            "_pos_part": F.shiftright(F.col("_pos_id"), _LOCAL_BITS),
            "_pos_local": F.col("_pos_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = positioned.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the checkpoint: bounded by the partition count, so broadcast.
    offsets = sizes.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset"))
    return (
        positioned.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, F.col("_pos_offset") + F.col("_pos_local") + 1)
        .drop("_pos_id", "_pos_part", "_pos_local", "_pos_offset")
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Scalar subquery holding the exact sum of a short-decimal column over all rows of df."""
    return df.select(as_double(exact_sum(F.col(column)))).scalar()
