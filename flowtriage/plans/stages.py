"""The seven triage stages run as one job, with stage outputs kept for restarts.

Stage order follows the data: ingest -> train -> explain -> route -> audit,
with the robustness and drift stages after training.  Each stage reads what
earlier ones stored, writes its outputs below ``<out>/<stage>`` and marks
completion with Spark's ``_SUCCESS`` file; a resumed run skips the stages
up to the first one without a marker.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even
from flowtriage.operators import importance, metrics, prep, scoring
from flowtriage.plans import audit, drift, explain, preparation, robustness
from flowtriage.plans.context import Inputs
from flowtriage.plans.robustness import write_json
from flowtriage.schema import FEATURE_DISPLAY_NAMES, FEATURES, ROUTES
from flowtriage.session import checkpoint_dir, work_dir
from flowtriage.sources import csv_lines
from flowtriage.streaming.common import path_exists


def ingest_flow_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed flow rows from raw CSV export lines; bad lines quarantined with a reason.

    The typed table, the quarantine and per-file line counts are written to ``out``
    (a fresh folder in the shared checkpoint location by default).
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "flow-csv")
    classified = csv_lines.classify_lines(inp.csv_lines)
    classified.write.mode("overwrite").parquet(f"{out}/classified")
    c = spark.read.parquet(f"{out}/classified")
    good = c.where(F.col("status") == "good").select("file_name", F.col("line_no").cast("int"),
                                                     *[x for x in c.columns if x not in (
                                                         "file_name", "line_no", "line", "status", "reason")])
    good.write.mode("overwrite").parquet(f"{out}/flows")
    csv_lines.quarantine(c).write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_lines.file_counts(c).write.mode("overwrite").parquet(f"{out}/file_counts")
    return spark.read.parquet(f"{out}/flows")


def train_threat_model(spark: SparkSession, base: str, out: str | None = None,
                       params: dict | None = None) -> DataFrame:
    """Stage two: split the processed flows, fit the weighted forest, score the test rows.

    Saves the model's node table, the scored test table with
    features, and reports (metrics, AUC, confusion matrix, classification
    report, feature importances) below ``out``.
    """
    out = out or work_dir(spark, "train")
    return train_on(preparation.ingest_flows(spark, base, out=f"{out}/ingest"), out, params)


def train_on(processed: DataFrame, out: str, params: dict | None = None) -> DataFrame:
    """Stage two over a stored table of processed flows."""
    spark = processed.sparkSession
    prep.stratified_split(processed).write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    nodes = robustness.fit_to_node_table(spark, prep.balanced_weights(split.where(~F.col("is_test"))), f"{out}/model", params)
    forest = robustness.forest_of(nodes)
    scoring.score(split.where(F.col("is_test")).drop("is_test"), forest).write.mode("overwrite").parquet(f"{out}/scored_test")
    scored = spark.read.parquet(f"{out}/scored_test")
    for name, report in {
        "metrics": metrics.binary_metrics(scored), "auc": metrics.roc_auc(scored),
        "confusion_matrix": metrics.confusion_matrix(scored), "classification_report": metrics.classification_report(scored),
        "feature_importances": importance.feature_importances(nodes.withColumn("model_version", F.lit(RUN_MODEL)),
                                                              run_registry(spark, len(forest.trees))),
    }.items():
        write_json(report, f"{out}/reports/{name}")
    return scored.select("flow_id", "true_label", "predicted_label", "threat_score")


#: Name of the one model of a run.
RUN_MODEL = "trained"


def run_registry(spark: SparkSession, n_trees: int) -> DataFrame:
    """The registry of a run: the model it trained, in use."""
    return spark.createDataFrame([(RUN_MODEL, "active", FEATURE_DISPLAY_NAMES, n_trees)],
                                 "model_version string, status string, features array<string>, n_trees int")


class RunInputs(Inputs):
    """What the stages of one run stored, in place of a deployment's tables.

    The model is the one the run trained, the flows are its held-out rows, and the reports
    are its own, so a stage that works on these can't mix in another run's results.
    """

    @cached_property
    def nodes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/train/model/node_table").withColumn("model_version", F.lit(RUN_MODEL))

    @cached_property
    def registry(self) -> DataFrame:
        return run_registry(self.spark, self.nodes.select("tree_id").distinct().count())

    @cached_property
    def reports(self) -> DataFrame:
        bodies = [self.spark.read.text(f"{self.base}/{kind}/{kind}_report", wholetext=True).select(
            F.lit(i).cast("long").alias("report_id"), F.lit(kind).alias("kind"), F.lit(RUN_MODEL).alias("model_version"),
            F.current_timestamp().alias("generated_at"), F.col("value").alias("body")) for i, kind in enumerate(("robustness", "drift"))]
        return bodies[0].unionByName(bodies[1])

    def clean(self, extra: list[str] | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/train/scored_test").select("flow_id", "label", *FEATURES, *(extra or []))

    def split(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/train/split")


STAGES = ("ingest", "train", "explain", "route", "robustness", "drift", "audit")


def _run_stage(spark: SparkSession, base: str, stage: str, run: str, params: dict | None = None) -> None:
    """One stage over what earlier stages stored below ``run``."""
    folder, inp = f"{run}/{stage}", RunInputs(spark, run)
    if stage == "ingest":
        preparation.ingest_flows(spark, base, out=folder)
    elif stage == "train":
        train_on(spark.read.parquet(f"{run}/ingest/processed"), folder, params)
    elif stage == "explain":
        explain.store_explained(inp, folder)
    elif stage == "route":
        audit.store_routed(spark.read.parquet(f"{run}/explain/explained"), folder)
    elif stage == "robustness":
        robustness.store_report(inp, inp.split(), folder, params, clean_forest=inp.active)
    elif stage == "drift":
        drift.store_monitoring(inp, folder)
    elif stage == "audit":
        audit.store_audit(inp, spark.read.parquet(f"{run}/route/routed"), folder)
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").json(f"{folder}/_done")


def run_triage(spark: SparkSession, base: str, out: str, resume: bool = False, params: dict | None = None) -> DataFrame:
    """Run the stages in order below ``out``; with ``resume``, completed stages are reused.

    Each stage reads what earlier ones stored.  A failing stage stops the run; the returned
    table lists every stage with its status and seconds taken.  ``params`` are those of
    the forests (see :func:`flowtriage.operators.training.fit_forest`).
    """
    rows = []
    failed = False
    for stage in STAGES:
        folder = f"{out}/{stage}"
        if failed:
            rows.append((stage, "not run", None, folder))
            continue
        if resume and path_exists(spark, f"{folder}/_done/_SUCCESS"):
            rows.append((stage, "reused", 0.0, folder))
            continue
        resume = False  # a stage that runs anew makes the outputs behind it stale
        t0 = time.time()
        try:
            _run_stage(spark, base, stage, out, params)
            rows.append((stage, "done", round(time.time() - t0, 3), folder))
        except Exception as exc:
            rows.append((stage, f"failed: {type(exc).__name__}: {exc}", round(time.time() - t0, 3), folder))
            failed = True
    return spark.createDataFrame(rows, "stage string, status string, seconds double, output string")


def audit_current_run(spark: SparkSession, base: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Run all stages and compare each figure of the governance record with this run's own outputs.

    Per figure: the value in the written record, the same value taken anew from the routed
    rows or the reports, and whether they agree.  A failing stage is raised by name.
    """
    out = out or work_dir(spark, "audited-run")
    for r in run_triage(spark, base, out, params=params).collect():
        if r["status"].startswith("failed"):
            raise RuntimeError(f"stage {r['stage']} {r['status']}")
    return compare_record(spark, out)


def compare_record(spark: SparkSession, run: str) -> DataFrame:
    """The figures of a run's governance record beside the same figures from its stored outputs."""
    entries = "array<struct<{}:double,{}:double>>"
    record = spark.read.schema(
        "total_decisions_logged long, routing_breakdown map<string,long>, human_review_rate_pct double, "
        "adversarial_robustness_summary struct<evasion_rate_at_full_intensity:double,recall_at_10pct_poisoning:double>, "
        "drift_status struct<latest_recall:double>").json(f"{run}/audit/governance_record")
    routes = F.col("routing_breakdown")
    recorded = {
        "total_decisions_logged": F.col("total_decisions_logged"),
        **{r: F.coalesce(F.try_element_at(routes, F.lit(r)), F.lit(0)) for r in ROUTES},
        "human_review_rate_pct": F.col("human_review_rate_pct"),
        "evasion_rate_at_full_intensity": F.col("adversarial_robustness_summary.evasion_rate_at_full_intensity"),
        "recall_at_10pct_poisoning": F.col("adversarial_robustness_summary.recall_at_10pct_poisoning"),
        "latest_recall": F.col("drift_status.latest_recall"),
    }
    routed = spark.read.parquet(f"{run}/route/routed").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("routing_decision") == r).alias(r) for r in ROUTES])
    attacks = spark.read.schema(
        f"evasion_attack_by_intensity {entries.format('intensity', 'evasion_rate')}, "
        f"poisoning_attack {entries.format('poison_fraction', 'recall_malicious')}").json(f"{run}/robustness/robustness_report")
    periods = spark.read.parquet(f"{run}/drift/period_metrics").agg(F.max_by("recall_malicious", "position").alias("latest_recall"))

    def of_entry(entries: str, key: str, at: float, value: str):
        return F.try_element_at(F.filter(entries, lambda e: e[key] == at), F.lit(1))[value]

    recomputed = {
        "total_decisions_logged": F.col("n"), **{r: F.col(r) for r in ROUTES},
        "human_review_rate_pct": round_half_even(F.try_divide(100.0 * F.col("human_review"), F.col("n")), 1),
        "evasion_rate_at_full_intensity": of_entry("evasion_attack_by_intensity", "intensity", 1.0, "evasion_rate"),
        "recall_at_10pct_poisoning": of_entry("poisoning_attack", "poison_fraction", 0.1, "recall_malicious"),
        "latest_recall": F.col("latest_recall"),
    }

    def figures(df: DataFrame, columns: dict, name: str) -> DataFrame:
        pairs = [F.struct(F.lit(figure).alias("figure"), c.cast("double").alias(name)) for figure, c in columns.items()]
        return df.select(F.inline(F.array(*pairs)))

    # One row each: the record, the counts, the report and the last period.
    anew = figures(routed.crossJoin(attacks).crossJoin(periods), recomputed, "recomputed")
    return figures(record, recorded, "recorded").join(anew, "figure").withColumn(
        "agrees", F.col("recorded").eqNullSafe(F.col("recomputed")))


def _runs_folder(spark: SparkSession, base: str) -> str:
    key = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/flowtriage/triage-runs/{key}"


def _record_run(spark: SparkSession, base: str, out: str) -> None:
    """Leave a pointer to this run's folder, one record per run, so a later resume can find it."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    spark.createDataFrame([(stamp, out)], "started string, output string").coalesce(1).write.json(
        f"{_runs_folder(spark, base)}/run={stamp}-{uuid.uuid4().hex[:8]}")


def _latest_run(spark: SparkSession, base: str) -> str | None:
    folder = _runs_folder(spark, base)
    if not path_exists(spark, folder):
        return None
    row = spark.read.json(folder).orderBy(F.col("started").desc(), F.col("run").desc()).select("output").first()
    return None if row is None else row["output"]


def triage_end_to_end(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All seven stages from raw flows to the audit record, stopping at the first failure."""
    out = out or work_dir(spark, "triage")
    _record_run(spark, base, out)
    return run_triage(spark, base, out)


def resume_triage_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Restart a triage run from its first stage without outputs, reusing the rest.

    Without ``out`` the most recent run over the same tables is resumed (a new
    run is started when there is none).
    """
    out = out or _latest_run(spark, base)
    if out is None:
        return triage_end_to_end(spark, base)
    return run_triage(spark, base, out, resume=True)
