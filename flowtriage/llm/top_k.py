"""Exact top-k search by inner product with the threshold algorithm.

Vectors are held in blocks. In each block, every dimension has a list of the vectors
sorted by their value there. A query reads the lists from the end that suits its sign,
scores what it meets in full, and stops once no unseen vector can reach its k-th best.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtriage.session import stored
from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 8192
#: Queries that are broadcast at a time; more of them take more passes over the vectors, one after the other.
QUERY_ROWS = 20_000
ANSWERED_AT_ONCE = 1000
SCALE = 1024


class SortedLists:
    """A block of integer vectors with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # positions then rank equal scores
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def top(self, own: int, query: np.ndarray, k: int, floor: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the ``k`` best vectors for ``query`` other than ``own``, ties to smaller ids.

        Vectors scoring below ``floor`` may be left out.
        """
        n = len(self.ids)
        dims = np.flatnonzero(query)
        weights, up = query[dims], query[dims] > 0
        seen = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, 4 * k
        while depth < n:
            end = min(n, depth + step) if len(dims) else n
            if len(dims):
                rows = np.where(up, n - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
                met = np.unique(self.lists[rows, dims])
            else:
                met = np.arange(n)
            met = met[~seen[met]]
            seen[met] = True
            met = met[self.ids[met] != own]
            best, scores = np.concatenate([best, met]), np.concatenate([scores, self.vectors[met] @ query])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            if end == n:
                break
            bound = int(weights @ self.values[np.where(up, n - 1 - end, end), dims])  # no unseen vector scores more
            if len(best) == k and bound < scores[-1] or floor is not None and bound < floor:
                break
            depth, step = end, 2 * step
        return self.ids[best], scores


def as_integers(vector: Column) -> Column:
    """floor(1024 x) of every component x; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector`` (array<bigint>, one length). A query doesn't
    find rows with its own id. Rows with null ids or vectors take no part. Repeated rows
    are each found; repeated queries are answered once. Fewer vectors than ``k`` give
    fewer results, empty tables none.
    """
    vectors, queries = (t.filter("vec_id is not null and vector is not null") for t in (vectors, queries))
    queries = queries.select("vec_id", "vector").distinct()
    spark = vectors.sparkSession
    chunks = queries.count() // QUERY_ROWS + 1
    parts, asked_before = [], 0
    for chunk in range(chunks):
        own = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toPandas()
        numbers = np.arange(asked_before, asked_before + len(own))  # an id may come with several vectors
        asked_before += len(own)
        asked = spark.sparkContext.broadcast((numbers, own["vec_id"].to_numpy(np.int64), own["vector"].map(np.asarray).tolist()))
        found = vectors.select("vec_id", "vector").mapInPandas(finder(asked, k), "query long, query_id long, vec_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        parts.append(stored(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                            .select("query_id", "rank", "vec_id", "score"), "nearest"))
        asked.destroy()  # the results are stored, so the driver holds one chunk of queries at a time
    return reduce(DataFrame.unionByName, parts)


def finder(asked: Broadcast, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that finds the ``k`` best of a task's vectors for each query of ``asked``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, ids, sought = asked.value
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [nothing] * len(ids)
        for block in blocks(batches):
            lists = SortedLists(block["vec_id"].to_numpy(np.int64), np.stack(block["vector"].tolist()).astype(np.int64))
            for i, (own, query) in enumerate(zip(ids, sought, strict=True)):
                held, scores = best[i]
                found, new = lists.top(own, query, k, scores[-1] if len(held) == k else None)
                found, new = np.concatenate([held, found]), np.concatenate([scores, new])
                order = np.lexsort((found, -new))[:k]
                best[i] = found[order], new[order]
        for i in range(0, len(ids), ANSWERED_AT_ONCE):
            part = slice(i, i + ANSWERED_AT_ONCE)
            n = [len(held) for held, _ in best[part]]
            yield pd.DataFrame({"query": np.repeat(numbers[part], n), "query_id": np.repeat(ids[part], n),
                                "vec_id": np.concatenate([held for held, _ in best[part]]),
                                "score": np.concatenate([scores for _, scores in best[part]])})

    return find


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about BLOCK_ROWS."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held)
            held = []
    if held and any(map(len, held)):
        yield pd.concat(held)


def nearest_embeddings(spark: SparkSession, base: str, every: int = 100) -> DataFrame:
    """The ten best matches of each embedding whose id is divisible by ``every``, among all others."""
    table = read_table(spark, base, "embeddings").select("vec_id", as_integers(F.col("embedding")).alias("vector"))
    vectors = stored(table.filter("vector is not null"), "integer-vectors")
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
