"""Analyst, threshold, incident and drift operators on small invented alerts with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flowtriage.operators import calibration, drift, numbering, review, routing

DAY = dt.datetime(2026, 3, 2)


def at(minutes: float, day: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, minutes=minutes)


def routed(spark, rows):
    """Alerts (id, score, scored_at) of model m, with their routes."""
    return routing.route_scores(spark.createDataFrame(
        [(i, 10 * i, "m", when, score) for i, score, when in rows],
        "alert_id long, flow_id long, model_version string, scored_at timestamp, threat_score double"))


def verdicts(spark, rows):
    return spark.createDataFrame(rows, "alert_id long, verdict string, decided_at timestamp")


def test_dispositions(spark):
    alerts = routed(spark, [(1, 0.9, at(0)), (2, 0.9, at(1)), (3, 0.1, at(2)), (4, 0.5, at(3)), (5, None, at(4)), (6, 0.1, at(5)), (7, 0.6, at(6))])
    said = verdicts(spark, [(2, "benign ", at(9)), (2, "benign ", at(9)), (3, "MALICIOUS", at(8)), (3, "inconclusive", at(20)),
                            (5, " Benign", at(7)), (6, "malicious", at(6)), (6, "benign", at(10)), (7, None, at(9)), (99, "benign", at(1))])
    got = {r.alert_id: tuple(r)[4:] for r in review.dispositions(alerts, said).collect()}
    assert got == {
        1: ("malicious", "model", at(0), False), 2: ("benign", "analyst", at(9), True), 3: ("malicious", "analyst", at(8), True),
        4: ("open", None, None, False), 5: ("benign", "analyst", at(7), False), 6: ("benign", "analyst", at(10), False),
        7: ("open", None, None, False)}


def test_human_review_accuracy(spark):
    alerts = routed(spark, [(i, s, at(i)) for i, s in enumerate([0.6, 0.4, 0.6, float("nan"), 0.3, 0.9, 0.5])])
    truth = spark.createDataFrame(list(enumerate([1, 1, 0, 0, 0, 1, None])), "alert_id long, true_label int")
    said = verdicts(spark, [(0, "malicious", at(9)), (1, "benign", at(9)), (2, "malicious", at(9)), (3, "benign", at(9)), (5, "benign", at(9)),
                            (6, "benign", at(9))])
    row = review.human_review_accuracy(alerts.join(truth, "alert_id"), said).first()
    # Alerts 0 to 4 are reviewed; the model guesses on 0, 1 and 2 and is right on 0 only.
    assert tuple(row) == ("m", 5, 4, 1, 1, 0.5, 0.333)
    assert review.human_review_accuracy(alerts.join(truth, "alert_id"), said.limit(0)).first()[-2:] == (None, None)


def test_queue_latency(spark):
    feed = spark.createDataFrame([
        (1, at(0), 0.5), (1, at(30), 0.9), (1, at(60), 0.4),  # enters once, at 0
        (2, at(10), 0.9), (2, at(20), None),  # enters with its second score
        (3, at(100), float("nan")), (4, at(200), 0.2), (5, at(300), 0.1), (6, at(5, day=1), 0.7)],
        "alert_id long, received_at timestamp, threat_score double")
    said = verdicts(spark, [(1, "benign", at(-5)), (1, None, at(40)), (1, "benign", at(90)), (2, "odd", at(20)), (3, "benign", at(1, day=1)),
                            (5, "benign", at(301))])
    got = {r.entered_date: tuple(r)[1:] for r in review.queue_latency(feed, said).collect()}
    # Waits on the first day: 0, 40 and 1341 minutes. Alert 4 never leaves, alert 3 does after midnight.
    assert got == {DAY.date(): (4, 3, 40.0, 1341.0, 2), at(0, day=1).date(): (1, 0, None, None, 2)}


def test_queue_capacity(spark):
    near = [0.5, 0.52, 0.45, 0.6, 0.3]
    rows = [(i, s, at(i)) for i, s in enumerate([*near, 0.75, 0.15, 0.99])] + [(50 + i, None, at(i, day=1)) for i in range(4)]
    rows += [(60, float("nan"), at(0, day=2)), (61, None, at(0, day=2)), (62, 0.7, at(0, day=2)), (63, 0.4, at(0, day=2))]
    got = {r.scored_date.day: tuple(r)[1:] for r in review.queue_capacity(routed(spark, rows), capacity=3).collect()}
    assert got[2] == (8, 5, 62.5, 166.7, pytest.approx(0.6), pytest.approx(0.4))  # 0.6 is the first too many
    assert got[3] == (4, 4, 100.0, 133.3, None, None)
    assert got[4] == (4, 4, 100.0, 133.3, 0.7, pytest.approx(0.3))
    assert {tuple(r)[-2:] for r in review.queue_capacity(routed(spark, rows), capacity=9).collect()} == {(0.75, 0.15)}


def test_risk_limited_thresholds(spark):
    rows = [("a", s, y) for s, y in [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.55, 1), (0.4, 0), (0.3, 1), (0.2, 0), (None, 1), (float("nan"), 1)]]
    rows += [("b", 0.6, 0), ("b", 0.4, 1)]
    alerts = spark.createDataFrame(rows, "model_version string, threat_score double, true_label int")
    got = {r.model_version: tuple(r)[1:] for r in review.risk_limited_thresholds(alerts, min_accuracy=0.8).collect()}
    # Down to 0.55, 4 of 5 are malicious, though at 0.7 and 0.6 fewer are.
    assert got == {"a": (0.55, 0.2, 5, 1, 4), "b": (None, None, 0, 0, 2)}


def test_calibration(spark):
    """A hand-worked case, and many scores against the max-min formula of isotonic regression."""
    pick = random.Random(1)
    rows = [("few", s, y) for s, y in [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1), (float("nan"), 0)]]
    rows += [("many", s / 60, int(pick.random() < s / 60)) for s in (pick.randrange(60) for _ in range(400))]
    alerts = spark.createDataFrame(rows, "model_version string, threat_score double, true_label int").repartition(5)
    steps = sorted(tuple(r) for r in calibration.calibration_steps(alerts).collect())
    assert steps[:3] == [("few", 0.1, 0.1, 1, 0, 0.0), ("few", 0.2, 0.3, 2, 1, 0.5), ("few", 0.4, 0.4, 1, 1, 1.0)]
    labels = {}
    for _, s, y in rows[6:]:
        labels.setdefault(s, []).append(y)
    levels = [labels[s] for s in sorted(labels)]
    many = steps[3:]
    for i, s in enumerate(sorted(labels)):
        rates = [[sum(map(sum, part)) / sum(map(len, part)) for k in range(i, len(levels)) if (part := levels[j:k + 1])] for j in range(i + 1)]
        assert [p for _, a, b, _, _, p in many if a <= s <= b] == [pytest.approx(max(map(min, rates)))]
    assert all(a[5] < b[5] for a, b in zip(many, many[1:])) and sum(r[3] for r in many) == 400


def test_incidents(spark):
    rows = [("h", "s1", at(0), 0.8), ("h", "s1", at(59), 0.9), ("h", None, at(119), 0.8), ("h", "s2", at(179), 0.76),  # 60 minutes apart
            ("h", None, at(239.5), 0.8), ("h", "s1", at(1430), 0.8), ("h", "s3", at(10, day=1), 0.95), ("other", "s1", at(60), 0.8)]
    alerts = spark.createDataFrame(rows, "dst_ip string, src_ip string, captured_at timestamp, threat_score double").repartition(3)
    got = sorted(tuple(r) for r in review.incidents(alerts).collect())
    assert got == [("h", at(0), at(179), 4, 2, 0.9), ("h", at(239.5), at(239.5), 1, 0, 0.8), ("h", at(1430), at(10, day=1), 2, 2, 0.95),
                   ("other", at(60), at(60), 1, 1, 0.8)]


def test_score_drift(spark):
    first = [(i, at(i), "m", s) for i, s in enumerate([0.05, 0.05, 0.1, 0.95])]
    later = [(10, at(0, day=7), "m", 0.05), (11, at(0, day=7), "m", 0.3), (11, at(0, day=7), "m", 0.3), (12, at(0, day=7), "m", None)]
    alerts = spark.createDataFrame(first + later, "alert_id long, scored_at timestamp, model_version string, threat_score double")
    got = {r.scored_date.day: (r.n_scores, r.psi) for r in drift.score_drift(alerts).collect()}
    tiny = 0.0001
    terms = [(tiny, 0.25), (tiny, 0.25), (0.5, tiny)]  # both halves have half their scores below 0.1
    assert got == {2: (4, 0.0), 9: (2, pytest.approx(sum((p - q) * math.log(p / q) for p, q in terms)))}


def test_observed_intensity(spark):
    rows = [(0, at(0), 10.0, 5.0), (0, at(0, day=8), 30.0, 5.0), (1, at(1, day=1), 100.0, 5.0), (1, at(1, day=7), 60.0, 7.0), (1, at(1, day=13), 60.0, 7.0),
            (0, at(0, day=20), 20.0, 5.0)]
    clean = spark.createDataFrame(rows, "label int, captured_at timestamp, x double, y double")
    got = {(r.week_start.day, r.feature): tuple(r)[2:] for r in drift.observed_intensity(clean, [("X", "x", 1), ("Y", "y", 2)]).collect()}
    assert got == {(2, "X"): (1, 100.0, 20.0, 0.0), (9, "X"): (2, 60.0, 20.0, 0.5), (2, "Y"): (1, 5.0, 5.0, None), (9, "Y"): (2, 7.0, 5.0, None)}


def test_running_totals_cross_ranges(spark):
    rows = [("hot", i % 700, i % 3) for i in range(3000)] + [("small", 1, 5)]
    got = numbering.running_totals(spark.createDataFrame(rows, "g string, x int, n long"), ["g"], ["x"], {"upto": F.col("n")}).collect()
    for g in ("hot", "small"):
        held = sorted((r.x, r.upto, r.n) for r in got if r.g == g)
        assert max(u for _, u, _ in held) == sum(n for _, _, n in held)
        for x in {x for x, _, _ in held}:
            assert max(u for y, u, _ in held if y == x) == sum(n for y, _, n in held if y <= x)
