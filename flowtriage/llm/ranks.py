"""Gap-free numbers within groups of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group's rows are dealt to before they are numbered.
PARTS = 256


def part_of_task():
    """The part of a row: by the task that read it, so that equal rows spread too."""
    return F.pmod(F.spark_partition_id(), F.lit(PARTS)).cast("int")


def rank_within(rows: DataFrame, group: str, part: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... within ``group``, gap-free.

    ``part`` must be a stored column (see ``part_of_task``). Each part of a group is
    numbered by itself and starts where the parts before it end, so no task needs a
    whole group. There are at most groups x PARTS starts.
    """
    starts = (
        rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("_size"))
        .select(group, part, (F.sum("_size").over(Window.partitionBy(group).orderBy(part)) - F.col("_size"))
                .alias("_start"))
    )
    local = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return (rows.withColumn("_local", local).join(starts, [group, part])
            .withColumn(name, F.col("_start") + F.col("_local")).drop("_start", "_local"))
