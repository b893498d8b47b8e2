"""Drift replay: malicious flows slide toward the benign centroid period by period.

Each period starts from the original flows.  All periods are produced by one
broadcast cross join with the (tiny) period table, so the flows are scanned
and scored once for every period together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtriage.schema import DRIFT_PERIODS, RETRAIN_RECALL_THRESHOLD


def period_table(spark: SparkSession, periods=DRIFT_PERIODS) -> DataFrame:
    return spark.createDataFrame([(name, i, float(lv)) for i, (name, lv) in enumerate(periods)],
                                 "period string, position int, drift_level double")


def drift_schedule(spark: SparkSession, targets: list[tuple[str, str, int]], periods=DRIFT_PERIODS) -> DataFrame:
    """Intensity min(max(level x N - i, 0), 1) of the feature of 0-based rank i among N targets."""
    n = len(targets)
    feats = spark.createDataFrame([(name, int(rank)) for name, _, rank in targets], "feature string, feature_rank int")
    p = period_table(spark, periods)
    return p.crossJoin(feats).select(
        "period", "position", "drift_level", "feature", "feature_rank",
        F.least(F.greatest(F.col("drift_level") * F.lit(float(n)) - (F.col("feature_rank") - 1), F.lit(0.0)),
                F.lit(1.0)).alias("intensity"),
    )


def apply_drift(clean: DataFrame, schedule: DataFrame, centroid: dict[str, float | None],
                targets: list[tuple[str, str, int]], features: list[str]) -> DataFrame:
    """One row per (period, flow): label-1 rows blended toward the centroid by each feature's intensity."""
    spark = clean.sparkSession
    name_to_col = {name: col for name, col, _ in targets}
    # The schedule has periods x targets rows; pivoting it gives one small row per period.
    rows = schedule.select("period", "position", "drift_level", "feature", "intensity").collect()
    per: dict[tuple, dict] = {}
    for r in rows:
        per.setdefault((r["period"], r["position"], r["drift_level"]), {})[name_to_col[r["feature"]]] = r["intensity"]
    cols = sorted(name_to_col.values())
    data = [(p, pos, lv, *[float(d.get(c, 0.0)) for c in cols]) for (p, pos, lv), d in per.items()]
    schema = "period string, position int, drift_level double, " + ", ".join(f"`s_{c}` double" for c in cols)
    ptab = spark.createDataFrame(data, schema)
    crossed = clean.crossJoin(F.broadcast(ptab))
    mal = F.col("label") == 1
    out = []
    for c in features:
        if c in name_to_col.values():
            s = F.col(f"s_{c}")
            blended = F.col(c) * (F.lit(1.0) - s) + F.lit(centroid.get(c)).cast("double") * s
            out.append(F.when(mal, blended).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    keep = [c for c in clean.columns if c not in features]
    return crossed.select("period", "position", "drift_level", *keep, *out)


def retrain_triggers(metrics: DataFrame, threshold: float = RETRAIN_RECALL_THRESHOLD) -> DataFrame:
    return metrics.where(F.col("recall_malicious") < threshold).select("period", "position", "recall_malicious")


def drift_report(targets: list[tuple[str, str, int]], metrics: DataFrame) -> DataFrame:
    fields = ["period", "drift_level", "accuracy", "recall_malicious", "precision_malicious", "f1_malicious"]
    agg = metrics.agg(F.sort_array(F.collect_list(F.struct("position", *fields))).alias("ps"))
    return agg.select(
        F.array(*[F.lit(n) for n, _, _ in targets]).alias("target_features"),
        F.transform("ps", lambda p: F.struct(*[p[f].alias(f) for f in fields])).alias("periods"),
    )


def drift_series(metrics: DataFrame) -> DataFrame:
    names = ["recall_malicious", "precision_malicious", "accuracy"]
    return metrics.select(
        "period", "position", "drift_level",
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])),
    ).select("period", "metric", "position", "drift_level", "value")


#: Score bins of the stability index, and the share that stands for an empty bin.
SCORE_BINS = 10
EMPTY_SHARE = 0.0001


def score_drift(alerts: DataFrame) -> DataFrame:
    """Per model and day: scores, and their population stability index against the model's first seven days.

    Each delivered scoring counts once; those without a usable score don't count.
    """
    score = F.col("threat_score")
    # The latest model_version in text order where copies of a scoring disagree.
    scorings = alerts.groupBy("alert_id", "scored_at").agg(F.max(F.struct("model_version", "threat_score")).alias("r")).select(
        "scored_at", "r.*").where(score.isNotNull() & ~F.isnan(score))
    place = sum(F.when(score >= i / SCORE_BINS, 1).otherwise(0) for i in range(1, SCORE_BINS))
    # One row per model and day from here on.
    days = scorings.groupBy("model_version", F.to_date("scored_at").alias("scored_date")).agg(
        F.count("*").alias("n_scores"), *[F.count_if(place == i).alias(f"bin{i}") for i in range(SCORE_BINS)])
    model = Window.partitionBy("model_version")
    days = days.withColumn("first_week", F.date_diff("scored_date", F.min("scored_date").over(model)) < 7)

    def share(part, whole):
        return F.when(part > 0, part / whole).otherwise(EMPTY_SHARE)

    def reference(c):
        return F.sum(F.when(F.col("first_week"), F.col(c))).over(model)

    days = days.select("*", reference("n_scores").alias("all"), *[reference(f"bin{i}").alias(f"ref{i}") for i in range(SCORE_BINS)])
    terms = [(share(F.col(f"bin{i}"), F.col("n_scores")), share(F.col(f"ref{i}"), F.col("all"))) for i in range(SCORE_BINS)]
    return days.select("model_version", "scored_date", "n_scores", sum((p - q) * F.ln(p / q) for p, q in terms).alias("psi"))


def week_of(first_day, time_col: str = "captured_at"):
    """Number of the seven-day period, counted from ``first_day``, that a time falls in."""
    return F.floor(F.date_diff(F.to_date(time_col), first_day) / 7).cast("int")


def observed_intensity(clean: DataFrame, targets: list[tuple[str, str, int]]) -> DataFrame:
    """Per week and feature, how far malicious flows have moved from their first week's mean to the benign mean.

    ``clean`` has clean flows with captured_at; ``targets`` are (display name, column, rank).
    """
    first_day = clean.agg(F.to_date(F.min("captured_at"))).first()[0]
    malicious = F.col("label") == 1
    columns = [c for _, c, _ in targets]
    # One row per week from here on.
    weeks = clean.groupBy(week_of(F.lit(first_day)).alias("week")).agg(
        F.count_if(malicious).alias("n_malicious"), *[F.avg(F.when(malicious, F.col(c))).alias(f"mean_{c}") for c in columns],
        *[f(F.when(~malicious, F.col(c))).alias(f"{name}_{c}") for c in columns for name, f in (("sum", F.sum), ("count", F.count))])
    weeks = weeks.select("week", "n_malicious", F.inline(F.array(*[F.struct(
        F.lit(name).alias("feature"), F.col(f"mean_{c}").alias("malicious_mean"), F.col(f"sum_{c}").alias("total"),
        F.col(f"count_{c}").alias("n")) for name, c, _ in targets])))
    feature = Window.partitionBy("feature")
    weeks = weeks.select("*", F.try_divide(F.sum("total").over(feature), F.sum("n").over(feature)).alias("benign_mean"), F.min_by(
        "malicious_mean", F.when(F.col("n_malicious") > 0, F.col("week"))).over(feature).alias("start"))
    moved = F.try_divide(F.col("start") - F.col("malicious_mean"), F.col("start") - F.col("benign_mean"))
    return weeks.where(F.col("n_malicious") > 0).select(
        F.date_add(F.lit(first_day), F.col("week") * 7).alias("week_start"), "feature", "n_malicious", "malicious_mean", "benign_mean",
        (moved + 0.0).alias("observed_intensity"))
