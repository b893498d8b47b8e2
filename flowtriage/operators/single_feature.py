"""The lowest threat score that an attacker could reach by changing one feature alone.

With all other features fixed, each tree's answer depends on which of its leaves stay
within reach, and each such leaf holds for one range of the free feature.  Adding every
leaf's value from the start of its range and taking it away behind the end gives the
forest's score in all ranges between thresholds at once; the least of these is the answer
over all real numbers, not only over values that some flow has.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from flowtriage.functions import round_half_even
from flowtriage.operators.scoring import predicted_label
from flowtriage.operators.shap import CELL_BUDGET, LeafPaths, _inside
from flowtriage.sources.models import Forest

# The search uses only NumPy; ship it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def free_ranges(forest: Forest) -> dict:
    """The forest's leaf paths and, per feature it splits on, the range in which each leaf holds.

    A range is given by the numbers of its first interval between thresholds and of the one
    behind its last.
    """
    paths = LeafPaths(forest)
    ranges = {}
    for feature in np.unique(paths.feat[paths.real]):
        leaf, slot = np.nonzero(paths.real & (paths.feat == feature))
        lo, hi = paths.lo[leaf, slot], paths.hi[leaf, slot]
        holds = lo < hi  # a path that asks for x > 5 and x <= 3 never ends
        leaf, slot, lo, hi = leaf[holds], slot[holds], lo[holds], hi[holds]
        cuts = np.unique(np.concatenate([lo, hi]))
        cuts = cuts[np.isfinite(cuts)]
        start = np.where(np.isneginf(lo), 0, np.searchsorted(cuts, lo) + 1)
        end = np.where(np.isposinf(hi), len(cuts) + 1, np.searchsorted(cuts, hi) + 1)
        ranges[int(feature)] = (leaf, slot, start, end, len(cuts) + 1)
    return {"n_trees": paths.n_trees, "n_features": paths.n_features, "ranges": ranges,
            **{k: getattr(paths, k) for k in ("value", "feat", "lo", "hi")}}


def lowest_scores(p: dict, X: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Per row and feature, the least score over all values of that feature; ``score`` is the row's own."""
    lowest = np.repeat(score[:, None], p["n_features"], axis=1)
    step = max(1, CELL_BUDGET // p["feat"].size)
    for a in range(0, len(X), step):
        inside = _inside(p, X[a:a + step], 0, len(p["value"]))
        broken = (~inside).sum(axis=2)
        reached = (broken == 0) @ p["value"]
        n = len(inside)
        for feature, (leaf, slot, start, end, width) in p["ranges"].items():
            own = inside[:, leaf, slot]
            fixed = reached - ((broken[:, leaf] == 0) @ p["value"][leaf])
            row, k = np.nonzero(broken[:, leaf] == ~own)
            value, at = p["value"][leaf[k]], row * (width + 1)
            change = np.bincount(at + start[k], value, n * (width + 1)) - np.bincount(at + end[k], value, n * (width + 1))
            total = fixed + change.reshape(n, -1)[:, :width].cumsum(axis=1).min(axis=1)
            lowest[a:a + step, feature] = np.minimum(lowest[a:a + step, feature], total / p["n_trees"])
    return lowest


def lowest_scores_column(df: DataFrame, forest: Forest) -> Column:
    """``array<double>``: per feature of the forest, the lowest score of the row when only it changes."""
    ranges = df.sparkSession.sparkContext.broadcast(free_ranges(forest))

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def lowest(score: pd.Series, *features: pd.Series) -> pd.Series:
        X = np.column_stack([s.to_numpy(dtype="float64", na_value=np.nan) for s in features])
        return pd.Series(list(lowest_scores(ranges.value, X, score.to_numpy(dtype="float64"))), dtype=object)

    return lowest("threat_score", *[F.col(c).cast("double") for c in forest.columns])


def single_feature_evasion(caught: DataFrame, forest: Forest) -> DataFrame:
    """Per feature: how many of the ``caught`` flows evade the forest when only this feature changes.

    ``caught`` has the features and ``threat_score``.  Without caught flows the rates are null.
    """
    found = caught.select(F.posexplode(lowest_scores_column(caught, forest)).alias("position", "lowest"))
    totals = found.groupBy("position").agg(
        F.count("*").alias("n_caught"), F.count_if(predicted_label("lowest") == 0).alias("n_evadable"), F.avg("lowest").alias("average"))
    names = caught.sparkSession.createDataFrame(list(enumerate(forest.features)), "position int, feature string")
    return names.join(totals, "position", "left").select(
        "feature", F.coalesce("n_caught", F.lit(0)).alias("n_caught"), F.coalesce("n_evadable", F.lit(0)).alias("n_evadable"),
        round_half_even(F.col("n_evadable") / F.col("n_caught"), 3).alias("evasion_rate"),
        round_half_even("average", 3).alias("avg_lowest_score"))
