"""Turning Shapley contributions into reasons an analyst can read.

All steps are built-in array functions over the per-row ``shap`` array, so
they run inside the JVM next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtriage.functions import format_one_decimal, route


def _ranked_reasons(shap_col: str, value_cols: list[str], names: list[str]) -> Column:
    """Array of (k, idx, shap, value, name) sorted by |shap| desc, then feature order."""
    names_arr = F.array(*[F.lit(n) for n in names])
    values_arr = F.array(*[F.col(c).cast("double") for c in value_cols])
    idx = F.sequence(F.lit(0), F.lit(len(names) - 1))
    items = F.transform(
        idx,
        lambda i: F.struct(
            (-F.abs(F.element_at(F.col(shap_col), i + 1))).alias("k"),
            i.alias("idx"),
            F.element_at(F.col(shap_col), i + 1).alias("shap"),
            F.element_at(values_arr, i + 1).alias("value"),
            F.element_at(names_arr, i + 1).alias("name"),
        ),
    )
    return F.array_sort(items)


def top_reasons(explained: DataFrame, names: list[str], value_cols: list[str], n: int = 3,
                shap_col: str = "shap", keys: list[str] | None = None) -> DataFrame:
    """One row per (flow, reason_rank): the n largest absolute contributions."""
    keys = keys or ["flow_id"]
    top = F.slice(_ranked_reasons(shap_col, value_cols, names), 1, n)
    return explained.select(*keys, F.posexplode(top).alias("pos", "r")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("reason_rank"),
        F.col("r.name").alias("feature"),
        F.col("r.value").alias("feature_value"),
        F.col("r.shap").alias("shap"),
    )


def reason_text(name: Column, value: Column, shap: Column) -> Column:
    """``NAME=VALUE increased|decreased risk`` with underscores in NAME shown as spaces."""
    direction = F.when(shap > 0, F.lit("increased")).otherwise(F.lit("decreased"))
    return F.concat(F.regexp_replace(name, "_", " "), F.lit("="), format_one_decimal(value),
                    F.lit(" "), direction, F.lit(" risk"))


def explanation_column(names: list[str], value_cols: list[str], n: int = 3, shap_col: str = "shap") -> Column:
    """The top-n reasons of a row joined with `` | ``, built without leaving the row."""
    top = F.slice(_ranked_reasons(shap_col, value_cols, names), 1, n)
    return F.when(
        F.col(shap_col).isNotNull(),
        F.array_join(F.transform(top, lambda r: reason_text(r["name"], r["value"], r["shap"])), " | "),
    )


def explanation_from_reasons(reasons: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Explanation lines from long-form reasons (flow_id, reason_rank, feature, feature_value, shap)."""
    keys = keys or ["flow_id"]
    return reasons.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("reason_rank", "feature", "feature_value", "shap"))).alias("rs")
    ).select(
        *keys,
        F.array_join(F.transform("rs", lambda r: reason_text(r["feature"], r["feature_value"], r["shap"])),
                     " | ").alias("explanation"),
    )


def top_alerts(scored_explained: DataFrame, k: int = 3) -> DataFrame:
    """The k highest scores (ties by flow_id) with label name and explanation."""
    top = scored_explained.orderBy(F.col("threat_score").desc_nulls_last(), F.col("flow_id")).limit(k)
    w = Window.orderBy(F.col("threat_score").desc_nulls_last(), F.col("flow_id"))
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(w).cast("int").alias("alert_rank"),
        "flow_id", "threat_score",
        F.when(F.col("true_label") == 1, "malicious").otherwise("benign").alias("label_name"),
        "explanation",
    )


def shap_global_importance(shap_rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean absolute and mean signed contribution of every feature, ranked."""
    n = len(names)
    agg = shap_rows.agg(
        F.count("*").alias("_n"),
        *[F.avg(F.abs(F.element_at("shap", i + 1))).alias(f"a{i}") for i in range(n)],
        *[F.avg(F.element_at("shap", i + 1)).alias(f"m{i}") for i in range(n)],
    )
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(names[i]).alias("feature"), F.lit(i).alias("position"),
                 F.coalesce(F.col(f"a{i}"), F.lit(0.0)).alias("mean_abs_shap"),
                 F.coalesce(F.col(f"m{i}"), F.lit(0.0)).alias("mean_shap"))
        for i in range(n)
    ])))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("position"))
    # 19 rows: one per feature.
    return long.select("feature", "mean_abs_shap", "mean_shap", F.row_number().over(w).cast("int").alias("rank"))


def reason_frequency(reasons: DataFrame) -> DataFrame:
    """Per (route, feature): flows with it among their top reasons, how many pushed risk up, share.

    ``reasons`` has each flow's reasons with its ``threat_score``.
    """
    counts = reasons.groupBy(route("threat_score").alias("routing_decision"), "feature").agg(
        F.count("*").alias("n_flows"),
        F.count_if(F.col("shap") > 0).alias("n_increased"),
        F.count_if(F.col("reason_rank") == 1).alias("led"),
    )
    # Every flow has one first reason.
    route_flows = F.sum("led").over(Window.partitionBy("routing_decision"))
    return counts.select("routing_decision", "feature", "n_flows", "n_increased", (F.col("n_flows") / route_flows).alias("share"))
