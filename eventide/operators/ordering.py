"""Total orders over whole tables without a single-task stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_sequence(df: DataFrame, order: Sequence[Column], out: str = "seq") -> DataFrame:
    """Number all rows 1..N in ``order``.

    A range-partitioned sort spreads the rows over many tasks. Each sorted
    partition is counted (one small row per partition), the counts are turned
    into offsets, and each row's number is its partition offset plus its
    position inside the partition. The sorted data is persisted so that the
    count and the numbering see the same partitions.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    # One row per partition of the sort: its size is bounded by the partition count.
    numbered = sorted_df.join(F.broadcast(offsets), "__pid").withColumn(
        out,
        (F.coalesce(F.col("__off"), F.lit(0)) + (F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)) + 1).cast("long"),
    )
    return numbered.drop("__pid", "__mid", "__off")
