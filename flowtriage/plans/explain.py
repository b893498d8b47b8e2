"""Jobs that explain the active model's scores with Shapley contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.operators import explain, scoring, shap
from flowtriage.plans.context import Inputs
from flowtriage.session import work_dir


def _explained(inp: Inputs) -> DataFrame:
    """Clean flows with score, prediction, true label and the shap array of the active model."""
    forest = inp.active
    clean = inp.clean()
    scored = scoring.score(clean, forest)
    return scored.withColumn("shap", shap.shap_column(scored, forest))


def shap_values(spark: SparkSession, base: str) -> DataFrame:
    """Per-flow Shapley contributions of the 19 features to the active model's score."""
    inp = Inputs(spark, base)
    return shap.shap_values(inp.clean(), inp.active)


def _reasons(inp: Inputs, n: int = 3) -> DataFrame:
    forest = inp.active
    clean = inp.clean()
    with_shap = clean.withColumn("shap", shap.shap_column(clean, forest))
    return explain.top_reasons(with_shap, forest.features, forest.columns, n)


def top_reasons(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The n features that moved each flow's score most, with value and contribution."""
    return _reasons(Inputs(spark, base), n)


def explanation_text(spark: SparkSession, base: str) -> DataFrame:
    """One plain-language explanation line per flow from its top three reasons."""
    inp = Inputs(spark, base)
    forest = inp.active
    clean = inp.clean()
    with_shap = clean.withColumn("shap", shap.shap_column(clean, forest))
    return with_shap.select("flow_id", explain.explanation_column(forest.features, forest.columns).alias(
        "explanation"))


def explained_flows(inp: Inputs) -> DataFrame:
    """flow_id, threat_score, predicted_label, true_label, explanation for the active model."""
    forest = inp.active
    e = _explained(inp)
    return e.select("flow_id", "threat_score", "predicted_label", "true_label",
                    explain.explanation_column(forest.features, forest.columns).alias("explanation"))


def top_alerts(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k highest-scored flows with label name and explanation."""
    inp = Inputs(spark, base)
    forest = inp.active
    scored = scoring.score(inp.clean(), forest)
    # Only the top k rows are explained: the ranking needs the score alone.
    top = scored.orderBy(F.col("threat_score").desc_nulls_last(), F.col("flow_id")).limit(k)
    top = top.withColumn("shap", shap.shap_column(top, forest)).withColumn(
        "explanation", explain.explanation_column(forest.features, forest.columns))
    return explain.top_alerts(top, k)


def shap_global_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute and signed contribution per feature over all clean flows."""
    inp = Inputs(spark, base)
    sv = shap.shap_values(inp.clean(), inp.active)
    return explain.shap_global_importance(sv, inp.active.features)


def reason_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How often each feature is a top-3 reason, per route of the flow's score."""
    inp = Inputs(spark, base)
    forest = inp.active
    e = _explained(inp)
    return explain.reason_frequency(explain.top_reasons(e, forest.features, forest.columns, 3, keys=["flow_id", "threat_score"]))


def explain_predictions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage three: score all clean flows with the active model and attach explanations.

    The explained table and the three highest-scored alerts are written to
    ``out`` (a fresh folder in the shared checkpoint location by default).
    """
    return store_explained(Inputs(spark, base), out or work_dir(spark, "explain"))


def store_explained(inp: Inputs, out: str) -> DataFrame:
    """Explain the flows of ``inp`` and write the table and its top alerts to ``out``."""
    spark = inp.spark
    explained_flows(inp).write.mode("overwrite").parquet(f"{out}/explained")
    df = spark.read.parquet(f"{out}/explained")
    explain.top_alerts(df, 3).write.mode("overwrite").json(f"{out}/top_alerts")
    return df
