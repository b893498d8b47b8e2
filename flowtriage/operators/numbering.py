"""Gap-free row numbers in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the full sort key (Spark's range
partitioner splits even a heavily repeated leading key by the tie-breaker),
sorted within partitions, written once to the shared working folder
so both passes see the same partitions, and numbered as
``offset(partition) + position within partition``.  Only one count per
partition reaches a small broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtriage.session import stored


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be a total order)."""
    n = num_partitions or _num_partitions(df)
    # The range partitioner samples its input before it deals it out: write the input once.
    # Partition ids and positions are then stored with the rows and stay fixed.
    ranged = stored(
        stored(df, "unnumbered").repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    ranged = ranged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition: the offsets table is as small as the partition count.
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long")
    )
    return out.drop("_pid", "_mid", "_pos", "_off")


def running_totals(df: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add running sums over each group's rows in ``order``, the row itself included.

    The rows are range-partitioned on group and order, so a group of any size spreads over
    many tasks; each task sums its own range and starts where the ranges before it end.
    Group columns must not be null.
    """
    ranged = stored(stored(df, "unsorted").repartitionByRange(_num_partitions(df), *group, *order)
                    .withColumn("_part", F.spark_partition_id()), "ranges")
    so_far = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range that it spans.
    starts = ranged.groupBy(*group, "_part").agg(*[F.sum(c).alias(name) for name, c in totals.items()]).select(
        *group, "_part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals])
    return ranged.join(starts, [*group, "_part"]).select(
        *df.columns, *[(F.sum(c).over(so_far) + F.col(f"_before_{name}")).alias(name) for name, c in totals.items()])
