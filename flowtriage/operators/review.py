"""The human side of triage: verdicts, the review queue's load and waits, and thresholds that fit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even, route
from flowtriage.operators.numbering import running_totals
from flowtriage.operators.scoring import predicted_label
from flowtriage.schema import HIGH_THRESHOLD, LOW_THRESHOLD

#: The score at which a model is undecided.
DECISION_POINT = 0.5
MICROS_PER_MINUTE = 60_000_000


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """(alert_id, verdict, decided_at): each alert's latest verdict that decides.

    ``malicious`` and ``benign`` decide, whatever their case and surrounding spaces.
    """
    word = F.lower(F.trim("verdict"))
    return (verdicts.where(word.isin("malicious", "benign")).groupBy("alert_id")
            .agg(F.max(F.struct("decided_at", word.alias("verdict"))).alias("last"))
            .select("alert_id", "last.verdict", "last.decided_at"))


def dispositions(routed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each routed alert's outcome: the analyst's verdict, else the automatic decision, else open.

    ``overruled`` marks automatic decisions that a verdict contradicts.
    """
    decision = F.col("routing_decision")
    automatic = F.when(decision == "auto_escalate", "malicious").when(decision == "auto_close", "benign")
    judged = F.col("verdict").isNotNull()
    return routed.join(latest_verdicts(verdicts), "alert_id", "left").select(
        "alert_id", "flow_id", "model_version", "routing_decision",
        F.coalesce("verdict", automatic, F.lit("open")).alias("outcome"),
        F.when(judged, "analyst").when(automatic.isNotNull(), "model").alias("settled_by"),
        F.when(judged, F.col("decided_at")).when(automatic.isNotNull(), F.col("scored_at")).alias("settled_at"),
        F.coalesce(F.col("verdict") != automatic, F.lit(False)).alias("overruled"))


def alert_histories(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(alert_id, history): every score with its route and every verdict as given, in order of time.

    Repeated rows count once.  A score stands before a verdict of the same time.
    """
    scores = alerts.dropDuplicates(["alert_id", "scored_at"]).select(
        "alert_id", F.struct(F.col("scored_at").alias("at"), F.lit(0).alias("kind"), "model_version", "threat_score",
                             route("threat_score").alias("decision")).alias("entry"))
    given = verdicts.dropDuplicates(["alert_id", "decided_at"]).select(
        "alert_id", F.struct(F.col("decided_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("model_version"),
                             F.lit(None).cast("double").alias("threat_score"), F.col("verdict").alias("decision")).alias("entry"))
    return scores.unionByName(given).groupBy("alert_id").agg(F.array_sort(F.collect_list("entry")).alias("entries")).select(
        "alert_id", F.transform("entries", lambda e: e.dropFields("kind")).alias("history"))


def known_outcomes(settled: DataFrame) -> DataFrame:
    """(flow_id, known_label): what production knows about each flow, from its latest settled alert."""
    decided = settled.where(F.col("outcome").isin("malicious", "benign") & F.col("flow_id").isNotNull())
    last = F.max(F.struct("settled_at", "alert_id", "outcome"))
    return decided.groupBy("flow_id").agg(last.alias("last")).select(
        "flow_id", (F.col("last.outcome") == "malicious").cast("int").alias("known_label"))


def human_review_accuracy(labelled: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per model: how often analysts, and the model's own guess, were right about reviewed alerts.

    ``labelled`` has routed alerts with ``true_label``.
    """
    reviewed = labelled.where((F.col("routing_decision") == "human_review") & F.col("true_label").isNotNull())
    judged = F.when(F.col("verdict") == "malicious", 1).when(F.col("verdict") == "benign", 0)
    score, truth = F.col("threat_score"), F.col("true_label")
    guess = F.when(judged.isNotNull() & score.isNotNull() & ~F.isnan(score), predicted_label(score))
    return reviewed.join(latest_verdicts(verdicts), "alert_id", "left").groupBy("model_version").agg(
        F.count("*").alias("n_review"), F.count(judged).alias("n_judged"),
        F.count_if((judged == 0) & (truth == 1)).alias("missed_attacks"),
        F.count_if((judged == 1) & (truth == 0)).alias("false_alarms"),
        round_half_even(F.avg((judged == truth).cast("double")), 3).alias("analyst_accuracy"),
        round_half_even(F.avg((guess == truth).cast("double")), 3).alias("model_accuracy"))


def queue_latency(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per day on which alerts entered the review queue: waits for a verdict, and the queue left at midnight.

    An alert enters with its first delivered score that needs review and leaves with its
    first verdict from then on.  Waits are ranked over ranges of (day, wait), so one busy
    day spreads over many tasks.
    """
    entered = alerts.where(route("threat_score") == "human_review").groupBy("alert_id").agg(F.min("received_at").alias("entered_at"))
    left = F.min(F.when(F.col("decided_at") >= F.col("entered_at"), F.col("decided_at"))).alias("left_at")
    stays = entered.join(verdicts.select("alert_id", "decided_at"), "alert_id", "left").groupBy("alert_id", "entered_at").agg(left).select(
        F.to_date("entered_at").alias("entered_date"), F.to_date("left_at").alias("left_date"),
        ((F.unix_micros("left_at") - F.unix_micros("entered_at")) / MICROS_PER_MINUTE).alias("wait"))
    ranked = running_totals(stays, ["entered_date"], ["wait"], {"answered": F.col("wait").isNotNull().cast("long")})
    days = ranked.groupBy("entered_date").agg(F.count("*").alias("n_entered"), F.count("wait").alias("n_answered"))
    place, n = F.col("answered"), F.col("n_answered")
    middle = (place == F.floor((n + 1) / 2)) | (place == F.floor(n / 2) + 1)
    waits = ranked.where(F.col("wait").isNotNull()).join(days.select("entered_date", "n_answered"), "entered_date").groupBy("entered_date").agg(
        F.avg(F.when(middle, F.col("wait"))).alias("median_wait_minutes"),
        F.max(F.when(place == F.ceil(9 * n / 10), F.col("wait"))).alias("p90_wait_minutes"))
    # One row per calendar day from here on.
    moves = ranked.select(F.inline(F.array(F.struct(F.col("entered_date").alias("day"), F.lit(1).alias("change")),
                                           F.struct(F.col("left_date").alias("day"), F.lit(-1).alias("change")))))
    waiting = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = moves.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("change").alias("change")).select(
        F.col("day").alias("entered_date"), waiting.alias("waiting_at_day_end"))
    return days.join(waits, "entered_date", "left").join(balance, "entered_date").select(
        "entered_date", "n_entered", "n_answered", "median_wait_minutes", "p90_wait_minutes", "waiting_at_day_end")


def queue_capacity(routed: DataFrame, capacity: int = 20, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD) -> DataFrame:
    """Per day of scoring: the review load, its share of ``capacity``, and thresholds that would have met it.

    The thresholds close in on the decision point until at most ``capacity`` alerts lie
    between them: they stop at the nearest alert that would be one too many.  Alerts
    without a score always need review; if they alone exceed the capacity there are no
    such thresholds.
    """
    score = F.col("threat_score")
    day, unscored = F.to_date("scored_at").alias("scored_date"), score.isNull() | F.isnan(score)
    load = routed.groupBy(day).agg(
        F.count("*").alias("total_alerts"), F.count_if(F.col("routing_decision") == "human_review").alias("sent_to_human_review"),
        F.count_if(unscored).alias("unscored"))
    nearest = Window.partitionBy("scored_date").orderBy("distance")
    # At most capacity + 1 rows a day pass the rank, before the shuffle already.
    kept = (routed.where((F.col("routing_decision") == "human_review") & ~unscored)
            .select(day, F.abs(score - DECISION_POINT).alias("distance"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= capacity + 1))
    reach = load.join(kept, "scored_date", "left").groupBy("scored_date").agg(
        F.min(F.when(F.col("rank") == capacity + 1 - F.col("unscored"), F.col("distance"))).alias("reach"))
    met = F.col("unscored") <= capacity
    return load.join(reach, "scored_date").select(
        "scored_date", "total_alerts", "sent_to_human_review",
        round_half_even(100.0 * F.col("sent_to_human_review") / F.col("total_alerts"), 1).alias("pct_requiring_human_review"),
        round_half_even(F.try_divide(100.0 * F.col("sent_to_human_review"), F.lit(capacity)), 1).alias("pct_of_capacity"),
        F.when(met, F.least(F.lit(high), DECISION_POINT + F.col("reach"))).alias("threshold_high"),
        F.when(met, F.greatest(F.lit(low), DECISION_POINT - F.col("reach"))).alias("threshold_low"))


def risk_limited_thresholds(labelled: DataFrame, min_accuracy: float = 0.99) -> DataFrame:
    """Per model, the routing thresholds that decide most alerts automatically at ``min_accuracy``.

    Of all alerts scored at or above ``threshold_high`` at least that share is malicious, of
    those at or below ``threshold_low`` benign; a threshold is null where no score qualifies.
    ``labelled`` has alerts with their ``true_label``, never null.
    """
    score = F.col("threat_score")
    usable = score.isNotNull() & ~F.isnan(score)
    total = labelled.groupBy("model_version").agg(F.count("*").alias("total"), F.count_if(usable).alias("scored"), F.count_if(
        usable & (F.col("true_label") == 1)).alias("malicious"))
    per_score = labelled.where(usable).groupBy("model_version", "threat_score").agg(
        F.count("*").alias("n"), F.count_if(F.col("true_label") == 1).alias("pos"))
    ranked = running_totals(per_score, ["model_version"], ["threat_score"], {"upto": F.col("n"), "pos_upto": F.col("pos")})
    above, pos_above = F.col("scored") - F.col("upto") + F.col("n"), F.col("malicious") - F.col("pos_upto") + F.col("pos")
    closes = (score <= DECISION_POINT) & ((F.col("upto") - F.col("pos_upto")) / F.col("upto") >= min_accuracy)
    found = ranked.join(total, "model_version").groupBy("model_version").agg(
        F.min(F.when((score > DECISION_POINT) & (pos_above / above >= min_accuracy), F.struct(score.alias("at"), above.alias("n")))).alias("high"),
        F.max(F.when(closes, F.struct(score.alias("at"), F.col("upto").alias("n")))).alias("low"))
    escalated, closed = F.coalesce("high.n", F.lit(0)), F.coalesce("low.n", F.lit(0))
    return total.join(found, "model_version", "left").select(
        "model_version", F.col("high.at").alias("threshold_high"), F.col("low.at").alias("threshold_low"), escalated.alias("auto_escalated"),
        closed.alias("auto_closed"), (F.col("total") - escalated - closed).alias("sent_to_human_review"))


def incidents(alerts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Alerts on one host that follow each other within ``gap_minutes``, as one incident each.

    ``alerts`` has dst_ip, src_ip, captured_at and threat_score.  Alerts of one host in the
    same slot of ``gap_minutes`` always belong together, so they are added up first: what is
    put in order grows with the time a host was attacked, not with the attack's size.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    slot = F.floor(F.unix_micros("captured_at") / gap).alias("slot")
    slots = alerts.groupBy("dst_ip", slot).agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"),
                                               F.count("*").alias("n"), F.max("threat_score").alias("score"))
    in_order = Window.partitionBy("dst_ip").orderBy("slot")
    apart = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap, F.lit(True))
    slots = slots.withColumn("begins", F.when(apart, F.col("first"))).withColumn("started_at", F.max("begins").over(in_order))
    found = slots.groupBy("dst_ip", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_alerts"),
                                                      F.max("score").alias("max_threat_score"))
    seen = alerts.where(F.col("src_ip").isNotNull()).select("dst_ip", slot, "src_ip").distinct()
    sources = seen.join(slots.select("dst_ip", "slot", "started_at"), ["dst_ip", "slot"]).groupBy("dst_ip", "started_at").agg(
        F.countDistinct("src_ip").alias("n_sources"))
    return found.join(sources, ["dst_ip", "started_at"], "left").select(
        "dst_ip", "started_at", "ended_at", "n_alerts", F.coalesce("n_sources", F.lit(0)).alias("n_sources"), "max_threat_score")
