"""Jobs over the production score feed: routing, queues, summaries, feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import binary_label, route
from flowtriage.operators import explain, metrics, prep, routing, shap
from flowtriage.operators.scoring import predicted_label, score_column
from flowtriage.plans.context import Inputs
from flowtriage.schema import FEATURE_DISPLAY_NAMES, FEATURES
from flowtriage.session import stored, work_dir
from flowtriage.sources.models import load_forests
from flowtriage.streaming.common import path_exists


def routed_feed(inp: Inputs) -> DataFrame:
    return routing.route_scores(routing.latest_scores(inp.alerts))


def labelled_feed(inp: Inputs) -> DataFrame:
    labels = prep.binarize_label(inp.records).select("flow_id", "label")
    return routing.with_true_label(routed_feed(inp), labels)


def route_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each alert's latest score routed to escalation, closure or human review."""
    return routed_feed(Inputs(spark, base)).select(
        "alert_id", "flow_id", "model_version", "scored_at", "threat_score", "routing_decision")


def review_queue(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Alerts for human review numbered by descending score."""
    return routing.review_queue(routed_feed(Inputs(spark, base)), limit)


def routing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Totals per route, review percentage, thresholds and automatic-decision accuracy."""
    return routing.routing_summary(labelled_feed(Inputs(spark, base)))


def auto_decision_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of escalations that were malicious and of closures that were benign."""
    return routing.auto_decision_accuracy(labelled_feed(Inputs(spark, base)))


def routing_summary_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The routing summary per UTC day of scoring time."""
    return routing.routing_summary_by_day(labelled_feed(Inputs(spark, base)))


def routing_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """The routing summary per sensor that saw the flow (null for alerts whose flow is absent).

    Shows which sensors' traffic the model handles badly: a sensor whose
    automatic decisions are often wrong, or whose alerts mostly need review.
    """
    inp = Inputs(spark, base)
    f = prep.flows(inp.records, ["sensor_id", "raw_label"]).select(
        "flow_id", "sensor_id", binary_label("raw_label").alias("true_label"))
    labelled = routed_feed(inp).join(f, "flow_id", "left")
    return routing.routing_summary_by(labelled, ["sensor_id"])


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the latest scores per model."""
    return routing.approx_score_quantiles(routing.latest_scores(Inputs(spark, base).alerts))


def feed_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the feed's latest scores per model version against flow labels."""
    inp = Inputs(spark, base)
    labels = prep.binarize_label(inp.records).select("flow_id", F.col("label").alias("true_label"))
    s = F.col("threat_score")
    scored = (
        routing.latest_scores(inp.alerts)
        .where(s.isNotNull() & ~F.isnan(s))
        .join(labels, "flow_id")
        .withColumn("predicted_label", predicted_label("threat_score"))
    )
    m = metrics.binary_metrics(scored, ["model_version"])
    auc = metrics.roc_auc(scored, ["model_version"])
    return m.join(auc, "model_version", "left")


def explain_alert_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each current alert explained with the model version that scored it.

    The forests that scored current alerts travel in one broadcast; each row is explained by
    the forest its alert names, so the feed is joined to the flows once.  An alert whose
    model has no node rows gets a null explanation.
    """
    inp = Inputs(spark, base)
    latest = stored(routing.latest_scores(inp.alerts).select("alert_id", "flow_id", "model_version", "threat_score"), "latest")
    versions = [r["model_version"] for r in latest.select("model_version").distinct().collect()]
    forests = load_forests(inp.nodes, inp.registry, versions)
    joined = latest.join(inp.clean(), "flow_id")
    with_shap = joined.withColumn("shap", shap.multi_model_shap_column(joined, forests, "model_version", FEATURES))
    return with_shap.select(
        "alert_id", "flow_id", "model_version", "threat_score",
        explain.explanation_column(FEATURE_DISPLAY_NAMES, FEATURES).alias("explanation"),
    )


BACKFILL = "flow_id long, captured_at timestamp, model_version string, threat_score double, explanation string, routing_decision string"


def backfill_unscored_flows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score, explain and route with the active model every flow that has no usable score in the feed.

    A null or NaN score isn't usable.  The rows are added to the table in ``out``, and flows
    that it has from this model are skipped, so a run that stopped half-way or is repeated adds
    only what is missing.  Returned are the table's rows of flows that are still unscored.
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "backfill")
    s = F.col("threat_score")
    scored = inp.alerts.where(s.isNotNull() & ~F.isnan(s)).select("flow_id").distinct()
    missed = inp.clean(["captured_at"]).join(scored, "flow_id", "left_anti")
    if path_exists(spark, out):
        done = spark.read.schema(BACKFILL).parquet(out).where(F.col("model_version") == inp.active_version)
        missed = missed.join(done.select("flow_id"), "flow_id", "left_anti")
    forest = inp.active
    missed = missed.withColumn("threat_score", score_column(missed, forest)).withColumn("shap", shap.shap_column(missed, forest))
    missed.select("flow_id", "captured_at", F.lit(inp.active_version).alias("model_version"), "threat_score",
                  explain.explanation_column(forest.features, forest.columns).alias("explanation"),
                  route("threat_score").alias("routing_decision")).write.mode("append").parquet(out)
    table = spark.read.schema(BACKFILL).parquet(out).where(F.col("model_version") == inp.active_version)
    return table.join(scored, "flow_id", "left_anti")
