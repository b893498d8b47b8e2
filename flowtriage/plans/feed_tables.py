"""Durable tables fed from the score feed batch by batch, resumable after a stop.

The feed is cut into batches by ``received_at`` (one week by default).  A
batch's output goes to its own folder and is only trusted once its commit
record exists.  A restart skips committed batches but for the newest: more
rows may have been received in its period since, so it is merged again.

* The current-alert table keeps each alert's latest score.  Each batch adds
  only its own reduced rows; the keyed table takes, per alert, the row with
  the greatest ``scored_at`` over all committed batches.  A late row with an
  older score therefore never wins, whatever the arrival order.
* The decision log numbers decisions 1..n in (received_at, alert_id,
  scored_at) order within each append.  An append continues from the last
  committed id and drops decisions that are already logged, so ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import route
from flowtriage.operators.numbering import number_rows
from flowtriage.operators.seals import SEALS, first_altered_date, seal_days
from flowtriage.plans.context import Inputs
from flowtriage.session import work_dir
from flowtriage.streaming.common import path_exists

ROW = ["flow_id", "model_version", "scored_at", "received_at", "threat_score"]


def batch_key(days: int = 1):
    return F.floor(F.unix_seconds(F.col("received_at")) / F.lit(86400 * days)).cast("long") * F.lit(days)


def _in_batch(k: int, days: int):
    """Rows of batch ``k``, as a range that reaches the scan."""
    start, end = (F.timestamp_seconds(F.lit(d * 86400)) for d in (k, k + days))
    return (F.col("received_at") >= start) & (F.col("received_at") < end)


def feed_batches(alerts: DataFrame, days: int = 1) -> list[int]:
    """Batch keys present in the feed, in delivery order (one per batch: a small list)."""
    return sorted(r["k"] for r in alerts.select(batch_key(days).alias("k")).distinct().collect())


COMMIT = "batch long, start_day long, last_id long"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """One record per committed batch: a small table."""
    if not path_exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], COMMIT)
    return spark.read.schema(COMMIT).json(f"{root}/commits")


def _commit(spark: SparkSession, root: str, batch: int, start_day: int, last_id: int = 0) -> None:
    spark.createDataFrame([(batch, start_day, last_id)], COMMIT).coalesce(1).write.mode(
        "overwrite").json(f"{root}/commits/batch={batch}")


def _open_batches(alerts: DataFrame, root: str, days: int) -> list[int]:
    """Batches from the newest committed one on, which may have grown."""
    newest = _commits(alerts.sparkSession, root).agg(F.max("start_day")).first()[0]
    if newest is not None:
        alerts = alerts.where(F.col("received_at") >= F.timestamp_seconds(F.lit(newest * 86400)))
    return feed_batches(alerts, days)


def upsert_batch(alerts: DataFrame, root: str, k: int, days: int = 1) -> None:
    """Merge one batch: its latest row per alert, written to the batch's own folder."""
    spark = alerts.sparkSession
    rows = alerts.where(_in_batch(k, days))
    reduced = rows.groupBy("alert_id").agg(F.max_by(F.struct(*ROW), "scored_at").alias("r")).select(
        "alert_id", *[F.col("r")[c].alias(c) for c in ROW])
    reduced.write.mode("overwrite").parquet(f"{root}/data/batch={k}")
    _commit(spark, root, k, k)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table: per alert, the row with the greatest scored_at over committed batches."""
    commits = _commits(spark, root).select("batch")
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data").join(
        F.broadcast(commits), "batch", "left_semi")
    latest = data.groupBy("alert_id").agg(F.max_by(F.struct(*ROW), "scored_at").alias("r"))
    return latest.select("alert_id", *[F.col("r")[c].alias(c) for c in ROW])


def upsert_alert_scores(spark: SparkSession, base: str, out: str | None = None, days: int = 7) -> DataFrame:
    """Merge the feed batch by batch into the current-alert table and return it."""
    inp = Inputs(spark, base)
    root = out or work_dir(spark, "current-alerts")
    for k in _open_batches(inp.alerts, root, days):
        upsert_batch(inp.alerts, root, k, days)
    return current_alerts(spark, root)


LOG = ("decision_id long, alert_id long, scored_at timestamp, received_at timestamp, model_version string, "
       "threat_score double, routing_decision string")


def append_batch(alerts: DataFrame, root: str, k: int, days: int = 1) -> None:
    """Append the decisions of one batch that aren't logged yet, with ids continuing from the last commit."""
    spark = alerts.sparkSession
    rows = alerts.where(_in_batch(k, days))
    decisions = rows.groupBy("alert_id", "scored_at").agg(
        F.min_by(F.struct("received_at", "model_version", "threat_score"), "received_at").alias("r")
    ).select("alert_id", "scored_at", "r.received_at", "r.model_version", "r.threat_score")
    last = _commits(spark, root).agg(F.max("batch").alias("batch"), F.max("last_id").alias("id")).first()
    batch, start = (0, 1) if last["batch"] is None else (last["batch"] + 1, last["id"] + 1)
    if batch:
        lo = decisions.agg(F.min("scored_at")).first()[0]
        logged = decision_log_table(spark, root).where(F.col("scored_at") >= F.lit(lo)).select("alert_id", "scored_at")
        decisions = decisions.join(logged, ["alert_id", "scored_at"], "left_anti")
    numbered = number_rows(decisions, [F.col("received_at"), F.col("alert_id"), F.col("scored_at")],
                           "decision_id", start=start)
    out = numbered.select("decision_id", "alert_id", "scored_at", "received_at", "model_version", "threat_score",
                          route("threat_score").alias("routing_decision"))
    out.write.mode("overwrite").parquet(f"{root}/data/batch={batch}")
    newest = spark.read.schema(LOG).parquet(f"{root}/data/batch={batch}").agg(F.max("decision_id")).first()[0]
    if newest is not None:  # without new decisions, the next append reuses the folder
        _commit(spark, root, batch, k, newest)


def decision_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Every committed decision."""
    commits = _commits(spark, root).select("batch")
    data = spark.read.schema(f"{LOG}, batch long").option("basePath", f"{root}/data").parquet(f"{root}/data")
    return data.join(F.broadcast(commits), "batch", "left_semi").select(
        "decision_id", "alert_id", "scored_at", "received_at", "model_version", "threat_score", "routing_decision")


def append_decision_log(spark: SparkSession, base: str, out: str | None = None, days: int = 7) -> DataFrame:
    """Append every decision of the feed to the durable log and return the whole log."""
    inp = Inputs(spark, base)
    root = out or work_dir(spark, "decision-log")
    for k in _open_batches(inp.alerts, root, days):
        append_batch(inp.alerts, root, k, days)
    return decision_log_table(spark, root)


def stored_seals(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest seals of the log below ``root``, or None; earlier ones stay beside them as evidence."""
    if not path_exists(spark, f"{root}/seals"):
        return None
    kept = spark.read.schema(f"{SEALS}, sealed_to long").parquet(f"{root}/seals")
    newest = kept.agg(F.max("sealed_to")).first()[0]
    return None if newest is None else kept.where(F.col("sealed_to") == newest).drop("sealed_to")


def seal_decision_log(spark: SparkSession, base: str, out: str | None = None, days: int = 7) -> DataFrame:
    """Append the feed's decisions to the log below ``out`` and seal it day by day with chained digests.

    A log sealed before is checked first: if a decision was changed, added or removed since,
    the job stops and names the first date that differs.
    """
    root = out or work_dir(spark, "sealed-log")
    before = stored_seals(spark, root)
    altered = None if before is None else first_altered_date(decision_log_table(spark, f"{root}/log"), before)
    if altered is not None:
        raise ValueError(f"the decision log was altered: {altered} is the first date that differs from its seal")
    log = append_decision_log(spark, base, f"{root}/log", days)
    last = log.agg(F.max("decision_id")).first()[0] or 0
    seal_days(log).coalesce(1).write.mode("overwrite").parquet(f"{root}/seals/sealed_to={last}")
    return stored_seals(spark, root)
