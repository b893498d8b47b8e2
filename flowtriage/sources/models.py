"""Stored forests: the registry, node tables, validation and loading.

A model is a node table (``tree_id, node_id, feature, threshold, left_child,
right_child, value, cover, gain``) plus the ordered feature list of the
registry.  Node tables are small -- at most trees x 2^(depth+1) rows -- so a
validated model may be collected into a :class:`Forest`; everything that
touches flow rows stays a Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtriage.schema import column_name

# The per-tree check runs on executors; ship it by value so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Tree:
    feature: np.ndarray  # int32 feature index, -1 at leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


@dataclass
class Forest:
    model_version: str
    features: list[str]  # display names, model order
    trees: list[Tree] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [column_name(f) for f in self.features]

    @property
    def n_nodes(self) -> int:
        return int(sum(len(t.value) for t in self.trees))

    @property
    def max_depth(self) -> int:
        best = 0
        for t in self.trees:
            stack = [(0, 0)]
            while stack:
                n, d = stack.pop()
                if t.feature[n] < 0:
                    best = max(best, d)
                else:
                    stack.append((int(t.left[n]), d + 1))
                    stack.append((int(t.right[n]), d + 1))
        return best


TREE_CHECK_SCHEMA = (
    "model_version string, tree_id int, n_nodes long, n_leaves long, depth int, tree_valid boolean"
)


def tree_shape(nodes: dict[int, tuple]) -> tuple[bool, int | None]:
    """Whether the nodes form a valid binary tree, and the depth of its deepest leaf.

    ``nodes`` has (feature, threshold, left_child, right_child) by node id, with None for
    missing values.  Valid: inner nodes have a threshold and two existing children, leaves
    have no split fields, the root (node 0) is nobody's child, every other node is one
    node's child, and all are reached from the root.
    """
    children = [c for feature, _, *both in nodes.values() if feature is not None for c in both]
    valid = sorted(children, key=lambda c: -1 if c is None else c) == sorted(nodes.keys() - {0}) and all(
        split == [None] * 3 if feature is None else None not in split for feature, *split in nodes.values())
    reached, level, depth, deepest = {0}, [0] if 0 in nodes else [], 0, None
    while level:
        if any(nodes[n][0] is None for n in level):
            deepest = depth
        below = {c for n in level if nodes[n][0] is not None for c in nodes[n][2:] if c in nodes} - reached
        reached, level, depth = reached | below, list(below), depth + 1
    return valid and 0 in nodes and len(reached) == len(nodes), deepest


def check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Counts, depth and validity of one tree, from its node rows."""
    def given(value):
        return None if pd.isna(value) else int(value)

    nodes = {int(r.node_id): (r.feature if isinstance(r.feature, str) else None, None if pd.isna(r.threshold) else r.threshold,
                              given(r.left_child), given(r.right_child)) for r in pdf.itertuples(index=False)}
    valid, depth = tree_shape(nodes)
    first = pdf.iloc[0]
    return pd.DataFrame([{
        "model_version": first["model_version"], "tree_id": int(first["tree_id"]), "n_nodes": len(pdf),
        "n_leaves": sum(feature is None for feature, *_ in nodes.values()), "depth": depth, "tree_valid": valid and len(nodes) == len(pdf),
    }])


def validate_model_nodes(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry model: tree, node and leaf counts, depth, invalid trees and a validity flag.

    Each tree is checked as one group, so trees are validated in parallel and no model is
    gathered in one place.
    """
    cols = ["model_version", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child"]
    per_tree = nodes.select(*cols).groupBy("model_version", "tree_id").applyInPandas(check_tree, TREE_CHECK_SCHEMA)
    per_model = per_tree.groupBy("model_version").agg(
        F.count("*").cast("int").alias("n_trees"),
        F.sum("n_nodes").cast("long").alias("n_nodes"),
        F.sum("n_leaves").cast("long").alias("n_leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(~F.col("tree_valid")).cast("int").alias("n_invalid_trees"),
    )
    reg = registry.select("model_version", F.col("n_trees").alias("expected_trees"))
    return reg.join(per_model, "model_version", "left").select(
        "model_version",
        F.coalesce("n_trees", F.lit(0)).cast("int").alias("n_trees"),
        F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        F.col("max_depth").cast("int").alias("max_depth"),
        F.coalesce("n_invalid_trees", F.lit(0)).cast("int").alias("n_invalid_trees"),
        ((F.coalesce("n_invalid_trees", F.lit(0)) == 0)
         & (F.coalesce("n_trees", F.lit(0)) == F.col("expected_trees"))).alias("valid"),
    )


def load_forests(nodes: DataFrame, registry: DataFrame, versions: list[str] | None = None) -> dict[str, Forest]:
    """Forests by model_version: those named in ``versions``, or all of the registry.

    A model without node rows has no forest and is left out.  A forest whose trees aren't
    valid (see :func:`tree_shape`) or aren't as many as the registry says is refused.
    """
    if versions is not None:
        registry, nodes = (t.where(F.col("model_version").isin(versions)) for t in (registry, nodes))
    models = {r["model_version"]: r for r in registry.select("model_version", "features", "n_trees").collect()}
    rows = [r for r in nodes.select("model_version", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                                    "value", "cover").distinct().collect() if r["model_version"] in models]
    stored = {r["model_version"] for r in rows}
    bad = invalid_models(rows, {v: models[v]["n_trees"] for v in stored})
    if bad:
        raise ValueError(f"refusing to load invalid forest(s): {', '.join(sorted(bad))}")
    return forests_from_rows(rows, {v: list(models[v]["features"]) for v in models if v in stored})


def invalid_models(rows, expected_trees: dict[str, int]) -> set[str]:
    """Models whose collected node rows (each once) do not form the expected number of valid binary trees."""
    trees: dict[str, dict[int, list]] = {version: {} for version in expected_trees}
    for r in rows:
        trees.setdefault(r["model_version"], {}).setdefault(r["tree_id"], []).append(r)
    bad = {version for version, n in expected_trees.items() if len(trees[version]) != n}
    for version, held in trees.items():
        for tree in held.values():
            nodes = {r["node_id"]: (r["feature"], r["threshold"], r["left_child"], r["right_child"]) for r in tree}
            if len(nodes) != len(tree) or not tree_shape(nodes)[0]:
                bad.add(version)
    return bad


def forests_from_rows(rows, features_by_model: dict[str, list[str]]) -> dict[str, Forest]:
    by_tree: dict[tuple[str, int], list] = {}
    for r in rows:
        by_tree.setdefault((r["model_version"], r["tree_id"]), []).append(r)
    out = {mv: Forest(mv, feats) for mv, feats in features_by_model.items()}
    for (mv, tid), nodes in sorted(by_tree.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        if mv not in out:
            continue
        index = {f: i for i, f in enumerate(out[mv].features)}
        size = max(r["node_id"] for r in nodes) + 1
        feat = np.full(size, -1, dtype=np.int32)
        thr = np.zeros(size)
        left = np.full(size, -1, dtype=np.int32)
        right = np.full(size, -1, dtype=np.int32)
        val = np.zeros(size)
        cov = np.zeros(size)
        for r in nodes:
            i = r["node_id"]
            if r["feature"] is not None:
                if r["feature"] not in index:
                    raise ValueError(f"model {mv} splits on {r['feature']!r}, not in its feature list")
                feat[i] = index[r["feature"]]
                thr[i] = r["threshold"]
                left[i] = r["left_child"]
                right[i] = r["right_child"]
            val[i] = r["value"]
            cov[i] = r["cover"]
        out[mv].trees.append(Tree(feat, thr, left, right, val, cov))
    return out


def active_version(registry: DataFrame) -> str:
    """The one model with status 'active'."""
    rows = registry.where(F.col("status") == "active").select("model_version").collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one active model, found {len(rows)}")
    return rows[0]["model_version"]


def previous_version(registry: DataFrame) -> str:
    """The model trained most recently before the active one."""
    act = registry.where(F.col("status") == "active").select(F.col("trained_at").alias("act_at"))
    rows = (
        registry.crossJoin(act).where(F.col("trained_at") < F.col("act_at"))
        .orderBy(F.col("trained_at").desc(), F.col("model_version").desc()).limit(1)
        .select("model_version").collect()
    )
    if not rows:
        raise ValueError("no model was trained before the active one")
    return rows[0]["model_version"]
