"""Deal documents to shards with a consistent-hash ring and bounded loads.

Every shard owns many virtual nodes on a ring. A document's key hashes to a ring
position and goes to the next virtual node clockwise. Once a shard is full, further
documents pass it by and continue clockwise to the next shard with room, so no shard
exceeds its load while most documents stay at the shard their key names.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.llm.ranks import part_of_task, rank_within
from flowtriage.session import stored
from flowtriage.sources.tables import read_table

#: Positions on the ring; the per-position counts that reach the driver are as many at most.
POSITIONS = 1 << 14
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise. A shard's nodes don't depend on the others."""
    return sorted(
        (zlib.crc32(f"shard {shard} node {node}".encode()) * 2654435761 % 2**32 * POSITIONS >> 32, shard)
        for shard in range(shards) for node in range(virtual_nodes)
    )


def capacities(total: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take. Without slack they sum to ``total`` and differ by one at most."""
    if slack:
        return [ceil((1 + slack) * total / shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def place(counts: dict[int, int], shards: int, slack: float = 0.0,
          virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Deal the counted rows of each ring position to shards.

    Returns (position, first rank, end rank, shard, first slot): the rows ranked from
    first to before end at that position go to the shard, at slots from first slot.
    """
    nodes = ring(shards, virtual_nodes)
    places = [position for position, _ in nodes]
    room, used = capacities(sum(counts.values()), shards, slack), [0] * shards
    after = list(range(len(nodes)))  # the next node whose shard may have room; only ever moves on

    def open_node(i: int) -> int:
        path = []
        while used[nodes[i][1]] >= room[nodes[i][1]]:
            path.append(i)
            i = after[i] if after[i] != i else (i + 1) % len(nodes)
        for j in path:
            after[j] = i
        return i

    out = []
    for position in sorted(counts):
        rank, end = 0, counts[position]
        node = bisect_left(places, position) % len(nodes)
        while rank < end:
            node = open_node(node)
            shard = nodes[node][1]
            n = min(end - rank, room[shard] - used[shard])
            out.append((position, rank, rank + n, shard, used[shard]))
            used[shard] += n
            rank += n
    return out


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gap-free from 0 within its shard) to every row.

    ``slack`` 0 makes the row counts of shards differ by one at most. With more, a shard
    holds up to (1 + slack) times the mean, and fewer rows move when shards are added.
    Null keys share one ring position; repeated rows and keys each count and are placed
    one by one; an empty table gives an empty result. Columns that ``rows`` has already
    are kept, whatever their names.
    """
    spark = rows.sparkSession
    table = stored(rows.select(
        F.struct("*").alias("row"), part_of_task().alias("part"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(POSITIONS)).cast("int").alias("position")), "shards")
    counts = {r["position"]: r["n"] for r in table.groupBy("position").agg(F.count(F.lit(1)).alias("n")).collect()}
    spans = spark.createDataFrame(
        place(counts, shards, slack), "at int, first_rank long, end_rank long, shard int, first_slot long")
    ranked = rank_within(table, "position", "part", [f"row.{key}"], "rank")
    # At most one span for each ring position and shard that fills up there.
    found = ranked.join(F.broadcast(spans), (F.col("position") == F.col("at"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return found.select(F.col("row"), "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))


def shard_documents(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with row counts of shards one apart at most.

    A null text counts as no bytes. ``size`` is the text's UTF-8 bytes plus 8.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sizes, "doc_id", shards).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
