"""Jobs over the stored forests: scores, quality, importance, identity and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even, route
from flowtriage.operators import importance, metrics, scoring
from flowtriage.plans.context import Inputs
from flowtriage.session import stored
from flowtriage.sources import models as model_source


def scores(inp: Inputs) -> DataFrame:
    """(model_version, flow_id, threat_score, predicted_label, true_label) for every stored model."""
    return scoring.score_all_models(inp.clean(), inp.forests)


def active_scores(inp: Inputs, extra: list[str] | None = None) -> DataFrame:
    """Clean flows scored by the active model, keeping the features (and ``extra``)."""
    return scoring.score(inp.clean(extra), inp.active)


def score_flows(spark: SparkSession, base: str) -> DataFrame:
    """Every clean flow scored by every stored forest."""
    return scores(Inputs(spark, base))


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and malicious-class metrics per stored model on all clean flows."""
    return metrics.binary_metrics(scores(Inputs(spark, base)), ["model_version"])


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC per stored model."""
    return metrics.roc_auc(scores(Inputs(spark, base)), ["model_version"])


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Binned ROC AUC per stored model: one aggregate into a bounded table."""
    return metrics.approx_roc_auc(scores(Inputs(spark, base)), ["model_version"])


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Four (true, predicted) cells per stored model, empty cells as 0."""
    inp = Inputs(spark, base)
    models = spark.createDataFrame([(v,) for v in inp.forests], "model_version string")
    return metrics.confusion_matrix(scores(inp), models)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support for the active model."""
    inp = Inputs(spark, base)
    return metrics.classification_report(active_scores(inp))


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of the 19 features per stored forest, ranked."""
    return Inputs(spark, base).importances.select("model_version", "feature", "importance", "rank")


def top_features(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n most important features of each stored model."""
    return importance.top_features(Inputs(spark, base).importances, n)


def model_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """A 16-hex-digit content hash per stored forest."""
    inp = Inputs(spark, base)
    return importance.model_fingerprint(inp.nodes, inp.registry)


def validate_model_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Structure checks of every stored forest's node table."""
    inp = Inputs(spark, base)
    return model_source.validate_model_nodes(inp.nodes, inp.registry)


def model_version_comparison(spark: SparkSession, base: str) -> DataFrame:
    """All stored models on the same clean flows: quality, AUC and the review share they cause."""
    inp = Inputs(spark, base)
    s = stored(scores(inp), "scores")
    m = metrics.binary_metrics(s, ["model_version"])
    auc = metrics.roc_auc(s, ["model_version"])
    review = s.groupBy("model_version").agg(
        round_half_even(100.0 * F.count_if(route("threat_score") == "human_review") / F.count("*"), 1)
        .alias("pct_human_review")
    )
    reg = inp.registry.select("model_version", "status", "trained_at")
    return (
        reg.join(m, "model_version", "left").join(auc, "model_version", "left").join(review, "model_version", "left")
        .select(
            "model_version", "status", "trained_at",
            *[round_half_even(F.col(c), 3).alias(c) for c in
              ("accuracy", "precision_malicious", "recall_malicious", "f1_malicious", "auc")],
            "pct_human_review",
        )
    )
