"""What a stored forest relies on, and which exact forest it is.

Both work directly on node tables (small, fixed-size per model) with
DataFrame aggregates; no model object is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtriage.functions import safe_ratio


def registry_features(registry: DataFrame) -> DataFrame:
    """(model_version, position, feature): each model's ordered feature list, 0-based."""
    return registry.select("model_version", F.posexplode("features").alias("position", "feature"))


def feature_importances(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Impurity importance per (model, feature), summing to 1 per model, with rank.

    Within a tree, a feature's raw importance is the sum of gain x cover over
    its splits, divided by the tree's total; trees without a split are
    skipped.  The model's value is the mean over its trees, renormalised.
    """
    inner = nodes.where(F.col("feature").isNotNull())
    raw = inner.groupBy("model_version", "tree_id", "feature").agg(
        F.sum(F.coalesce(F.col("gain"), F.lit(0.0)) * F.col("cover")).alias("raw")
    )
    tree_total = F.sum("raw").over(Window.partitionBy("model_version", "tree_id"))
    norm = raw.withColumn("norm", safe_ratio(F.col("raw"), tree_total))
    n_trees = inner.groupBy("model_version").agg(F.countDistinct("tree_id").alias("n_split_trees"))
    mean = (
        norm.groupBy("model_version", "feature").agg(F.sum("norm").alias("s"))
        .join(n_trees, "model_version")
        .withColumn("mean", F.col("s") / F.col("n_split_trees"))
    )
    total = F.sum("mean").over(Window.partitionBy("model_version"))
    imp = mean.select("model_version", "feature", safe_ratio(F.col("mean"), total).alias("importance"))
    full = registry_features(registry).join(imp, ["model_version", "feature"], "left").select(
        "model_version", "feature", "position", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
    rank = F.row_number().over(
        Window.partitionBy("model_version").orderBy(F.col("importance").desc(), F.col("position"))
    )
    return full.withColumn("rank", rank.cast("int"))


def top_features(importances: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most important features per model, in rank order."""
    return importances.where(F.col("rank") <= n).select("model_version", "rank", "feature", "importance")


def model_fingerprint(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """16 hex digits of a SHA-256 over the ordered node rows and the feature list.

    Each tree is digested from its node rows in node order; the model digest
    covers the feature list and the tree digests in tree order.  Row order,
    partitioning and storage do not matter.
    """
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("\\N"))

    row = F.concat_ws("|", *[txt(c) for c in ("node_id", "feature", "threshold", "left_child", "right_child",
                                              "value", "cover", "gain")])
    per_tree = nodes.groupBy("model_version", "tree_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("node_id"), row.alias("r")))).alias("rows")
    ).select(
        "model_version", "tree_id",
        F.sha2(F.array_join(F.transform("rows", lambda x: x["r"]), "\n"), 256).alias("digest"),
    )
    per_model = per_tree.groupBy("model_version").agg(
        F.sort_array(F.collect_list(F.struct("tree_id", "digest"))).alias("trees")
    )
    return registry.select("model_version", "features").join(per_model, "model_version", "left").select(
        "model_version",
        F.substring(
            F.sha2(
                F.concat_ws(
                    "\n",
                    F.array_join("features", "\u001f"),
                    F.array_join(F.transform(F.coalesce("trees", F.array()), lambda x: F.concat_ws(
                        ":", x["tree_id"].cast("string"), x["digest"])), "\n"),
                ),
                256,
            ),
            1, 16,
        ).alias("fingerprint"),
    )
