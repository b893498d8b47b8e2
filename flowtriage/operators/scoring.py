"""Scoring flows with a stored forest.

A small forest compiles to one Catalyst expression -- a nested ``CASE WHEN
x <= threshold`` per tree, averaged -- so scoring is a narrow, code-generated
projection with no Python and no shuffle.  Whole-stage code generation puts
such an expression into a single Java method, and the JVM caps methods at
64 KB, so above a small node budget the same walk runs vectorised in NumPy
over Arrow batches instead, with the forest shipped once per executor as a
broadcast variable.  Both paths send a row
left when ``value <= threshold`` (null and NaN go right) and sum the trees in
tree order, so they agree to the bit.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

from flowtriage.sources.models import Forest, Tree

# The vectorised walk uses only NumPy; ship it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Forests with more nodes than this are scored by the vectorised NumPy walk.
EXPRESSION_NODE_BUDGET = 400


def _tree_expression(tree: Tree, cols: list[str], node: int = 0) -> Column:
    f = int(tree.feature[node])
    if f < 0:
        return F.lit(float(tree.value[node]))
    return F.when(
        F.col(cols[f]) <= F.lit(float(tree.threshold[node])),
        _tree_expression(tree, cols, int(tree.left[node])),
    ).otherwise(_tree_expression(tree, cols, int(tree.right[node])))


def score_expression(forest: Forest, cols: list[str] | None = None) -> Column:
    """Mean leaf value over the trees, as one column expression."""
    cols = cols or forest.columns
    total = None
    for t in forest.trees:
        e = _tree_expression(t, cols)
        total = e if total is None else total + e
    return total / F.lit(float(len(forest.trees)))


def _stack(forest: Forest):
    n = max(len(t.value) for t in forest.trees)
    T = len(forest.trees)
    feat = np.full((T, n), -1, dtype=np.int32)
    thr = np.zeros((T, n))
    left = np.zeros((T, n), dtype=np.int32)
    right = np.zeros((T, n), dtype=np.int32)
    val = np.zeros((T, n))
    for i, t in enumerate(forest.trees):
        k = len(t.value)
        feat[i, :k], thr[i, :k], val[i, :k] = t.feature, t.threshold, t.value
        left[i, :k], right[i, :k] = np.maximum(t.left, 0), np.maximum(t.right, 0)
    return feat, thr, left, right, val, forest.max_depth


#: Rows that walk a tree together: their features and nodes stay in the processor's cache.
WALK_BLOCK = 8192


def walk_scores(packed, X: np.ndarray) -> np.ndarray:
    """Vectorised forest walk over a (rows x features) matrix; NaN goes right."""
    feat, thr, left, right, val, depth = packed
    own = np.arange(feat.shape[1])
    leaf = feat < 0
    # children[tree, 2 * node + (x <= threshold)]: leaves lead to themselves.
    children = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=2).reshape(len(feat), -1).astype(np.int64)
    total = np.zeros(len(X))
    for a in range(0, len(X), WALK_BLOCK):
        x = np.ascontiguousarray(X[a:a + WALK_BLOCK].T)
        n = x.shape[1]
        values, row = x.reshape(-1), np.arange(n)
        for start, bound, child, value in zip(np.maximum(feat, 0).astype(np.int64) * n, thr, children, val):
            node = np.zeros(n, np.int64)
            for _ in range(depth):
                go_left = values.take(start.take(node) + row) <= bound.take(node)
                node = child.take(2 * node + go_left)
            total[a:a + n] += value.take(node)
    return total / float(len(feat))


def _score_udf(spark, forest: Forest):
    bc = spark.sparkContext.broadcast(_stack(forest))

    @arrow_udf("double")
    def forest_score(*cols: pa.Array) -> pa.Array:
        return pa.array(walk_scores(bc.value, np.column_stack([c.to_numpy(zero_copy_only=False) for c in cols])))

    return forest_score


def score_column(df: DataFrame, forest: Forest, cols: list[str] | None = None,
                 force_vectorised: bool = False) -> Column:
    """The threat score column for ``forest`` over the feature columns ``cols``."""
    cols = cols or forest.columns
    if not force_vectorised and forest.n_nodes <= EXPRESSION_NODE_BUDGET:
        return score_expression(forest, cols)
    return _score_udf(df.sparkSession, forest)(*[F.col(c).cast("double") for c in cols])


def predicted_label(score: Column | str) -> Column:
    """1 when the score is above 0.5; exactly 0.5 gives 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(0.5), 1).otherwise(0).cast("int")


def score(df: DataFrame, forest: Forest, label_col: str | None = "label",
          cols: list[str] | None = None) -> DataFrame:
    """Adds threat_score and predicted_label (and true_label from ``label_col``)."""
    out = df.withColumn("threat_score", score_column(df, forest, cols))
    out = out.withColumn("predicted_label", predicted_label("threat_score"))
    if label_col is not None:
        out = out.withColumn("true_label", F.col(label_col).cast("int"))
    return out


def score_all_models(clean: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """One row per (model_version, flow): every model scores in the same scan.

    Each model adds one score column in a single projection; a ``stack``
    turns them into rows, so the flows are read and cleaned once.
    """
    versions = sorted(forests)
    wide = clean.select(
        "flow_id", "label",
        *[score_column(clean, forests[v]).alias(f"_s{i}") for i, v in enumerate(versions)],
    )
    pairs = F.array(*[F.struct(F.lit(v).alias("model_version"), F.col(f"_s{i}").alias("threat_score"))
                      for i, v in enumerate(versions)])
    long = wide.select("flow_id", "label", F.inline(pairs))
    return long.select(
        "model_version", "flow_id", "threat_score",
        predicted_label("threat_score").alias("predicted_label"),
        F.col("label").cast("int").alias("true_label"),
    )
