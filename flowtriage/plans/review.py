"""Jobs about analysts and the alerts they see: outcomes, accuracy, waits, load, thresholds and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.operators import calibration, metrics, prep, review, scoring
from flowtriage.plans.context import Inputs
from flowtriage.plans.feed import explain_alert_feed, labelled_feed, routed_feed
from flowtriage.plans.robustness import FOREST_PARAMS, fit_to_node_table
from flowtriage.schema import FEATURE_DISPLAY_NAMES
from flowtriage.session import stored, work_dir
from flowtriage.sources.tables import table_path


def alert_dispositions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every alert settled by its latest verdict, else by the automatic decision, or still open.

    The table is written to ``out``, replacing an earlier one as a whole (a fresh folder in
    the shared checkpoint location by default).
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "dispositions")
    review.dispositions(routed_feed(inp), inp.verdicts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def alert_case_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One case file per alert: outcome, the model's reasons, and every score, route and verdict in order.

    The table is written to ``out``, replacing an earlier one as a whole (a fresh folder in
    the shared checkpoint location by default).  Alerts on unknown flows have no explanation.
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "case-files")
    settled = review.dispositions(routed_feed(inp), inp.verdicts).select("alert_id", "flow_id", "outcome")
    reasons = explain_alert_feed(spark, base).select("alert_id", "explanation")
    cases = settled.join(reasons, "alert_id", "left").join(review.alert_histories(inp.alerts, inp.verdicts), "alert_id")
    cases.select("alert_id", "flow_id", "outcome", "explanation", "history").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


RETRAINED = "retrained"
RETRAINING = ("n_train long, n_wrong_labels long, n_test long, active_accuracy double, active_recall double, active_precision double, "
              "retrained_accuracy double, retrained_recall double, retrained_precision double")


def retrain_from_dispositions(spark: SparkSession, base: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Train on the outcomes that production knows and compare with the active model on flows without alerts.

    The new model is saved below ``out`` as the tables ``model_nodes`` and ``model_registry``,
    where it is a candidate, so every job can load it from there.  Without both classes among
    the outcomes nothing is trained.
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "retrained")
    outcomes = review.known_outcomes(review.dispositions(routed_feed(inp), inp.verdicts))
    clean = inp.clean()
    train = stored(clean.join(outcomes, "flow_id").withColumnRenamed("label", "true_label").withColumnRenamed("known_label", "label"), "known")
    test = stored(clean.join(inp.alerts.select("flow_id").distinct(), "flow_id", "left_anti"), "without-alerts")
    n_train, n_wrong, classes = train.agg(
        F.count("*"), F.count_if(F.col("label") != F.col("true_label")), F.count_distinct("label")).first()
    forests = [inp.active]
    if classes > 1:
        forests.append(save_candidate(train, out, params))
    quality = [metrics.binary_metrics(scoring.score(test, f), rounded=3).first() for f in forests]
    figures = [q[c] for q in quality for c in ("accuracy", "recall_malicious", "precision_malicious")]
    return spark.createDataFrame([(n_train, n_wrong, quality[0]["n"], *figures, *[None] * (6 - len(figures)))], RETRAINING)


def save_candidate(train: DataFrame, out: str, params: dict | None = None):
    """Fit a forest on ``train`` and save it below ``out`` in the layout of a deployment's model tables."""
    spark, params = train.sparkSession, {**FOREST_PARAMS, **(params or {})}
    nodes = fit_to_node_table(spark, prep.balanced_weights(train), f"{out}/model", params)
    nodes.withColumn("model_version", F.lit(RETRAINED)).write.mode("overwrite").parquet(table_path(out, "model_nodes"))
    entry = spark.createDataFrame([(RETRAINED, "candidate", params["trees"], params["depth"], FEATURE_DISPLAY_NAMES)],
                                  "model_version string, status string, n_trees int, max_depth int, features array<string>")
    entry.withColumn("trained_at", F.current_timestamp()).write.mode("overwrite").parquet(table_path(out, "model_registry"))
    return Inputs(spark, out).forest(RETRAINED)


def human_review_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per model, whether analysts judge reviewed alerts better than the model's own guess."""
    inp = Inputs(spark, base)
    return review.human_review_accuracy(labelled_feed(inp), inp.verdicts)


def review_queue_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how long alerts wait for an analyst and how many still wait at midnight."""
    inp = Inputs(spark, base)
    return review.queue_latency(inp.alerts, inp.verdicts)


def review_queue_capacity(spark: SparkSession, base: str, capacity: int = 20) -> DataFrame:
    """Per day, the review load against ``capacity`` reviews and the thresholds that would have met it."""
    return review.queue_capacity(routed_feed(Inputs(spark, base)), capacity)


def risk_limited_thresholds(spark: SparkSession, base: str, min_accuracy: float = 0.99) -> DataFrame:
    """Per model, the thresholds that automate most alerts while ``min_accuracy`` of each side is right."""
    labelled = labelled_feed(Inputs(spark, base)).where(F.col("true_label").isNotNull())
    return review.risk_limited_thresholds(stored(labelled.select("model_version", "threat_score", "true_label"), "labelled"), min_accuracy)


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Per model, the true probability of an attack at each level of its scores."""
    return calibration.calibration_steps(labelled_feed(Inputs(spark, base)).where(F.col("true_label").isNotNull()))


def escalation_incidents(spark: SparkSession, base: str, gap_minutes: int = 60) -> DataFrame:
    """Escalated alerts grouped into incidents per attacked host."""
    inp = Inputs(spark, base)
    escalated = routed_feed(inp).where(F.col("routing_decision") == "auto_escalate").select("flow_id", "threat_score")
    hosts = prep.flows(inp.records, ["dst_ip", "src_ip", "captured_at"])
    return review.incidents(stored(escalated.join(hosts, "flow_id"), "escalated"), gap_minutes)
