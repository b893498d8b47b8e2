"""Jobs that replay drift of malicious flows and monitor the model over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.operators import drift, metrics, prep, robustness, scoring
from flowtriage.plans.context import Inputs
from flowtriage.plans.robustness import fit_to_node_table, forest_of, write_json
from flowtriage.schema import FEATURES, RETRAIN_RECALL_THRESHOLD
from flowtriage.session import stored, work_dir

# Column order of the per-period and per-day quality tables.
QUALITY_COLUMNS = ["accuracy", "recall_malicious", "precision_malicious", "f1_malicious"]


def drift_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Per period and target feature, the staggered drift intensity."""
    inp = Inputs(spark, base)
    return drift.drift_schedule(spark, inp.targets())


def _drifted(inp: Inputs, clean: DataFrame, moving: DataFrame) -> DataFrame:
    """Copies of ``moving`` per period, drifted toward the benign means of ``clean``."""
    targets = inp.targets()
    centroid = robustness.centroid_values(robustness.class_centroid(clean, targets), targets)
    schedule = drift.drift_schedule(inp.spark, targets)
    return drift.apply_drift(moving, schedule, centroid, targets, FEATURES)


def apply_drift(spark: SparkSession, base: str) -> DataFrame:
    """Drifted copies of the clean flows, one per period."""
    inp = Inputs(spark, base)
    clean = inp.clean()
    return _drifted(inp, clean, clean).select("period", "flow_id", "label", *FEATURES)


def _period_metrics(inp: Inputs) -> DataFrame:
    """Quality per period.  Benign flows don't drift, so they are scored once for all periods."""
    by, clean = ["period", "position", "drift_level"], inp.clean()
    benign = metrics.confusion_counts(scoring.score(clean.where(F.col("label") == 0), inp.active))
    replayed = _drifted(inp, clean, clean.where(F.col("label") == 1))
    malicious = metrics.confusion_counts(scoring.score(replayed, inp.active), by)
    # The periods are a short parameter list, the benign counts one row.
    counts = malicious.unionByName(drift.period_table(inp.spark).crossJoin(benign))
    counts = counts.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("n", "tp", "fp", "tn", "fn")])
    return metrics.metrics_of(counts, by, rounded=3).select(*by, *QUALITY_COLUMNS)


def period_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, recall, precision and F1 of the active model per drift period."""
    return _period_metrics(Inputs(spark, base))


def retrain_triggers(spark: SparkSession, base: str, threshold: float = RETRAIN_RECALL_THRESHOLD) -> DataFrame:
    """Periods whose rounded recall fell strictly below the threshold."""
    return drift.retrain_triggers(_period_metrics(Inputs(spark, base)), threshold)


def drift_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The nested drift report in period order, also written as JSON to ``out``."""
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "drift-report")
    report = drift.drift_report(inp.targets(), _period_metrics(inp))
    write_json(report, f"{out}/drift_report")
    return spark.read.schema(report.schema).json(f"{out}/drift_report")


def drift_series(spark: SparkSession, base: str) -> DataFrame:
    """Long-form recall, precision and accuracy per period (the chart's data)."""
    return drift.drift_series(_period_metrics(Inputs(spark, base)))


def metrics_by_capture_day(spark: SparkSession, base: str,
                           threshold: float = RETRAIN_RECALL_THRESHOLD) -> DataFrame:
    """The active model's quality per UTC capture day, with a retraining flag per day."""
    inp = Inputs(spark, base)
    scored = scoring.score(inp.clean(["captured_at"]), inp.active).withColumn(
        "capture_date", F.to_date("captured_at"))
    m = metrics.binary_metrics(scored, ["capture_date"], rounded=3)
    return m.select(
        "capture_date", F.col("n").alias("n_flows"), (F.col("tp") + F.col("fn")).cast("long").alias("n_malicious"),
        *QUALITY_COLUMNS, (F.col("recall_malicious") < threshold).alias("retrain_flag"),
    )


def drift_monitoring(spark: SparkSession, base: str, out: str | None = None,
                     threshold: float = RETRAIN_RECALL_THRESHOLD) -> DataFrame:
    """Stage six: per-period metrics with the retraining flag; writes the drift report and series."""
    return store_monitoring(Inputs(spark, base), out or work_dir(spark, "drift"), threshold)


def store_monitoring(inp: Inputs, out: str, threshold: float = RETRAIN_RECALL_THRESHOLD) -> DataFrame:
    """Replay drift over the flows of ``inp`` and write metrics, report, series and triggers to ``out``."""
    spark = inp.spark
    pm = _period_metrics(inp)
    pm.write.mode("overwrite").parquet(f"{out}/period_metrics")
    pm = spark.read.parquet(f"{out}/period_metrics")
    write_json(drift.drift_report(inp.targets(), pm), f"{out}/drift_report")
    drift.drift_series(pm).write.mode("overwrite").parquet(f"{out}/drift_series")
    drift.retrain_triggers(pm, threshold).write.mode("overwrite").json(f"{out}/retrain_triggers")
    return pm.withColumn("retrain", F.col("recall_malicious") < threshold)


def score_drift_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Daily shift of each model's feed scores against its own first week (population stability index)."""
    return drift.score_drift(Inputs(spark, base).alerts)


def observed_drift_intensity(spark: SparkSession, base: str) -> DataFrame:
    """How far real attacks have moved toward benign averages, per week and important feature."""
    inp = Inputs(spark, base)
    return drift.observed_intensity(inp.clean(["captured_at"]), inp.targets())


BACKTEST = ("week_start date, n_train long, n_test long, active_accuracy double, active_recall double, "
            "retrained_accuracy double, retrained_recall double")


def retraining_backtest(spark: SparkSession, base: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Per week after the first: the active model beside one trained on all earlier flows only.

    Missing values of both are filled with the earlier flows' medians, so nothing of the week
    reaches its model.  Without both classes there is no retrained model.  The fitted
    forests are saved below ``out``; ``params`` are those of their training.
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "backtest")
    flows = stored(prep.labelled_features(inp.records, ["captured_at"]), "flows")
    first_day = flows.agg(F.to_date(F.min("captured_at"))).first()[0]
    week = drift.week_of(F.lit(first_day))
    rows = []
    for w, start, n_test in flows.where(week > 0).groupBy(week.alias("w")).agg(F.count("*").alias("n")).select(
            "w", F.date_add(F.lit(first_day), F.col("w") * 7), "n").orderBy("w").collect():  # a row per calendar week
        earlier = flows.where(week < w)
        medians = prep.median_fill_values(earlier)
        train, test = (prep.fill_missing(part, medians) for part in (earlier, flows.where(week == w)))
        sizes = [r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()]
        forests = [inp.active]
        if len(sizes) > 1:
            forests.append(forest_of(fit_to_node_table(spark, prep.balanced_weights(train), f"{out}/{start}", params)))
        quality = [metrics.binary_metrics(scoring.score(test, f), rounded=3).select("accuracy", "recall_malicious").first() for f in forests]
        rows.append((start, sum(sizes), n_test, *quality[0], *(quality[1] if len(quality) > 1 else (None, None))))
    return spark.createDataFrame(rows, BACKTEST)
