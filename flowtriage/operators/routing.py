"""Routing alerts by confidence band, and what the routes add up to.

An alert feed is reduced to each alert's latest score, routed with one
``CASE`` expression, and summarised with single-pass aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even, route
from flowtriage.operators.numbering import number_rows
from flowtriage.schema import HIGH_THRESHOLD, LOW_THRESHOLD

ALERT_COLUMNS = ["flow_id", "model_version", "scored_at", "received_at", "threat_score"]


def latest_scores(alerts: DataFrame) -> DataFrame:
    """One row per alert_id: the row with the greatest scored_at (copies count once).

    One shuffle keyed by alert_id; the first-row limit runs on the map side too.
    """
    from pyspark.sql import Window

    latest = F.row_number().over(Window.partitionBy("alert_id").orderBy(F.col("scored_at").desc()))
    return (alerts.select("alert_id", *ALERT_COLUMNS).withColumn("_rn", latest)
            .where(F.col("_rn") == 1).select("alert_id", *ALERT_COLUMNS))


def route_scores(alerts_latest: DataFrame, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD) -> DataFrame:
    return alerts_latest.withColumn("routing_decision", route("threat_score", high, low))


def _score_desc_nan_last():
    s = F.col("threat_score")
    return F.when(~F.isnan(s), s).desc_nulls_last()


def review_queue(routed: DataFrame, limit: int | None = None) -> DataFrame:
    """Human-review alerts numbered from 1 by score (highest first, null/NaN last), then alert_id."""
    queue = routed.where(F.col("routing_decision") == "human_review")
    order = [_score_desc_nan_last(), F.col("alert_id").asc()]
    if limit is not None:
        top = queue.orderBy(*order).limit(limit)
        numbered = number_rows(top, order, "queue_position", num_partitions=1)
    else:
        numbered = number_rows(queue, order, "queue_position")
    return numbered.select("queue_position", "alert_id", "flow_id", "model_version", "threat_score")


def with_true_label(routed: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds true_label from (flow_id, label); alerts whose flow is absent get null."""
    return routed.join(labels.select("flow_id", F.col("label").alias("true_label")), "flow_id", "left")


def _summary_aggs(high: float, low: float):
    r, y = F.col("routing_decision"), F.col("true_label")
    esc, clo, rev = r == "auto_escalate", r == "auto_close", r == "human_review"
    return [
        F.count("*").alias("total_alerts"),
        F.count_if(esc).alias("auto_escalated"),
        F.count_if(clo).alias("auto_closed"),
        F.count_if(rev).alias("sent_to_human_review"),
        F.count_if(esc & y.isNotNull()).alias("_esc_known"),
        F.count_if(esc & (y == 1)).alias("_esc_ok"),
        F.count_if(clo & y.isNotNull()).alias("_clo_known"),
        F.count_if(clo & (y == 0)).alias("_clo_ok"),
    ]


def _summary_select(by: list[str], high: float, low: float, with_thresholds: bool = True):
    cols = [
        *by,
        F.col("total_alerts").cast("long"),
        F.col("auto_escalated").cast("long"),
        F.col("auto_closed").cast("long"),
        F.col("sent_to_human_review").cast("long"),
        round_half_even(F.try_divide(100.0 * F.col("sent_to_human_review"), F.col("total_alerts")), 1)
        .alias("pct_requiring_human_review"),
    ]
    if with_thresholds:
        cols += [F.lit(high).alias("threshold_high"), F.lit(low).alias("threshold_low")]
    cols += [
        round_half_even(F.try_divide(F.col("_esc_ok").cast("double"), F.col("_esc_known")), 3)
        .alias("auto_escalate_accuracy"),
        round_half_even(F.try_divide(F.col("_clo_ok").cast("double"), F.col("_clo_known")), 3)
        .alias("auto_close_accuracy"),
    ]
    return cols


def routing_summary(labelled: DataFrame, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD) -> DataFrame:
    """One row: totals per route, review percentage, thresholds, accuracy of automatic decisions."""
    return labelled.agg(*_summary_aggs(high, low)).select(*_summary_select([], high, low))


def routing_summary_by(labelled: DataFrame, by: list[str], high: float = HIGH_THRESHOLD,
                       low: float = LOW_THRESHOLD) -> DataFrame:
    """The routing summary per group.  Partial aggregation collapses each group on the map
    side first, so a group that holds most alerts (a busy sensor, a busy day) costs one row
    per task in the shuffle."""
    return labelled.groupBy(*by).agg(*_summary_aggs(high, low)).select(
        *_summary_select(by, high, low, with_thresholds=False))


def routing_summary_by_day(labelled: DataFrame, time_col: str = "scored_at", high: float = HIGH_THRESHOLD,
                           low: float = LOW_THRESHOLD) -> DataFrame:
    by_day = labelled.withColumn("scored_date", F.to_date(F.col(time_col)))
    return routing_summary_by(by_day, ["scored_date"], high, low)


def auto_decision_accuracy(labelled: DataFrame) -> DataFrame:
    """For each automatic band: alerts with a known label, correct ones, rounded accuracy."""
    known = labelled.where(F.col("true_label").isNotNull())
    r, y = F.col("routing_decision"), F.col("true_label")
    agg = known.agg(
        F.count_if(r == "auto_escalate").alias("e_n"), F.count_if((r == "auto_escalate") & (y == 1)).alias("e_ok"),
        F.count_if(r == "auto_close").alias("c_n"), F.count_if((r == "auto_close") & (y == 0)).alias("c_ok"),
    )
    pairs = F.array(
        F.struct(F.lit("auto_escalate").alias("routing_decision"), F.col("e_n").alias("n_alerts"),
                 F.col("e_ok").alias("n_correct")),
        F.struct(F.lit("auto_close").alias("routing_decision"), F.col("c_n").alias("n_alerts"),
                 F.col("c_ok").alias("n_correct")),
    )
    return agg.select(F.inline(pairs)).select(
        "routing_decision", F.col("n_alerts").cast("long"), F.col("n_correct").cast("long"),
        round_half_even(F.try_divide(F.col("n_correct").cast("double"), F.col("n_alerts")), 3).alias("accuracy"),
    )


QUANTILE_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_score_quantiles(latest: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per model (rank error at most m / accuracy)."""
    s = F.col("threat_score")
    valid = latest.where(s.isNotNull() & ~F.isnan(s))
    agg = valid.groupBy("model_version").agg(
        F.count("*").alias("n_scores"),
        F.percentile_approx("threat_score", list(probs), accuracy).alias("q"),
    )
    return agg.select(
        "model_version", F.posexplode("q").alias("i", "score"), "n_scores"
    ).select(
        "model_version",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("n_scores").cast("long"),
        F.col("score"),
    )


def routing_breakdown(routed: DataFrame) -> DataFrame:
    """Decision total, route -> count map (routes present only), review rate in percent."""
    counts = routed.groupBy("routing_decision").agg(F.count("*").alias("n"))
    return counts.agg(
        F.sum("n").cast("long").alias("total_decisions_logged"),
        F.map_from_entries(F.collect_list(F.struct("routing_decision", F.col("n").cast("long")))).alias(
            "routing_breakdown"),
        F.sum(F.when(F.col("routing_decision") == "human_review", F.col("n")).otherwise(0)).alias("_rev"),
    ).select(
        F.coalesce("total_decisions_logged", F.lit(0)).cast("long").alias("total_decisions_logged"),
        F.col("routing_breakdown"),
        round_half_even(F.try_divide(100.0 * F.col("_rev"), F.col("total_decisions_logged")), 1)
        .alias("human_review_rate_pct"),
    )
