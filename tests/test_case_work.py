"""Case files, backfill, sealed logs and single-feature evasion, on small invented rows and whole small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtriage.operators import review, seals
from flowtriage.plans import explain, feed, feed_tables
from flowtriage.plans import review as review_jobs
from flowtriage.plans import robustness as robustness_jobs
from flowtriage.plans.context import Inputs

DAY = dt.datetime(2026, 3, 2)
SMALL = dict(trees=10, depth=5)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def test_histories_keep_everything_in_order(spark):
    alerts = spark.createDataFrame(
        [(1, "b", at(9), 0.9), (1, "a", at(2), None), (1, "a", at(2), None), (1, "a", at(5), 0.1), (2, "a", at(1), float("nan"))],
        "alert_id long, model_version string, scored_at timestamp, threat_score double")
    verdicts = spark.createDataFrame([(1, " Odd ", at(5)), (1, None, at(1)), (1, None, at(1)), (3, "benign", at(1))],
                                     "alert_id long, verdict string, decided_at timestamp")
    got = {r.alert_id: [tuple(e) for e in r.history] for r in review.alert_histories(alerts, verdicts).collect()}
    assert got[1] == [(at(1), None, None, None), (at(2), "a", None, "human_review"), (at(5), "a", 0.1, "auto_close"),
                      (at(5), None, None, " Odd "), (at(9), "b", 0.9, "auto_escalate")]
    assert [e[3] for e in got[2]] == ["human_review"]


def test_the_latest_settled_alert_labels_a_flow(spark):
    settled = spark.createDataFrame(
        [(1, 10, "malicious", at(1)), (2, 10, "benign", at(3)), (3, 10, "malicious", at(2)), (4, 10, "open", None),
         (5, 20, "benign", at(1)), (6, 20, "malicious", at(1)), (7, None, "benign", at(1)), (8, 30, "open", None)],
        "alert_id long, flow_id long, outcome string, settled_at timestamp")
    assert sorted(tuple(r) for r in review.known_outcomes(settled).collect()) == [(10, 0), (20, 1)]


def test_case_files_cover_every_alert(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    cases = {r.alert_id: r for r in review_jobs.alert_case_files(spark, base, str(tmp_path / "cases")).collect()}
    alerts = spark.read.parquet(f"{base}/alert_scores.parquet").select("alert_id", "scored_at").distinct().collect()
    verdicts = spark.read.parquet(f"{base}/analyst_verdicts.parquet").select("alert_id", "decided_at").distinct().collect()
    assert set(cases) == {r.alert_id for r in alerts}
    assert sum(len(c.history) for c in cases.values()) == len(alerts) + sum(v.alert_id in cases for v in verdicts)
    reasons = {r.alert_id: r.explanation for r in feed.explain_alert_feed(spark, base).collect()}
    assert all(c.explanation == reasons.get(a) for a, c in cases.items())


def test_backfill_adds_each_missed_flow_once(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "backfill")
    rows = {r.flow_id: r for r in feed.backfill_unscored_flows(spark, base, out).collect()}
    scored = spark.read.parquet(f"{base}/alert_scores.parquet").where("threat_score is not null and not isnan(threat_score)")
    everything = {r.flow_id: r for r in explain.explained_flows(Inputs(spark, base)).collect()}
    assert set(rows) == set(everything) - {r.flow_id for r in scored.select("flow_id").collect()}
    assert all((r.threat_score, r.explanation) == (everything[f].threat_score, everything[f].explanation) for f, r in rows.items())
    feed.backfill_unscored_flows(spark, base, out)
    assert spark.read.parquet(out).count() == len(rows)


LOG = [(i, 100 + i, at(700 * i), at(700 * i + 1), ["m", "", None][i % 3], [0.5, None, float("nan"), -0.0][i % 4], "auto_close") for i in range(1, 13)]


def log_of(spark, rows):
    return spark.createDataFrame(rows, feed_tables.LOG)


def sealed(spark, rows) -> dict:
    return {r.received_date: r.seal for r in seals.seal_days(log_of(spark, rows)).collect()}


def test_seals_show_any_change(spark, monkeypatch):
    monkeypatch.setattr(seals, "RUN", 2)  # several levels even for few decisions
    whole = sealed(spark, LOG)
    dates = sorted(whole)
    assert len(dates) == 6 and sealed(spark, random.Random(1).sample(LOG, len(LOG))) == whole
    assert sealed(spark, LOG[:-3]).items() >= {(d, whole[d]) for d in dates[:4]}
    stored = seals.seal_days(log_of(spark, LOG))
    assert seals.first_altered_date(log_of(spark, LOG), stored) is None
    later = (13, 1, at(9000), at(9000), "m", 0.5, "auto_close")
    assert seals.first_altered_date(log_of(spark, [*LOG, later]), stored) is None  # not sealed yet
    row = LOG[5]
    day = row[3].date()
    changes = [(*row[:4], value, *row[5:]) for value in ("", "m", "-") if value != row[4]]
    changes += [(*row[:5], value, row[6]) for value in (0.5, None, 0.0, -0.0)] + [(*row[:6], None)]
    for changed in changes:
        now = sealed(spark, [changed if r == row else r for r in LOG])
        assert [now[d] == whole[d] for d in dates] == [d < day for d in dates], changed
    assert seals.first_altered_date(log_of(spark, [r for r in LOG if r != row]), stored) == day
    assert seals.first_altered_date(log_of(spark, [*LOG, (*row[:1], 999, *row[2:])]), stored) == day


def test_an_altered_log_is_not_sealed_again(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "log")
    first = feed_tables.seal_decision_log(spark, base, out, days=30).orderBy("received_date").collect()
    assert [b.first_decision_id - a.last_decision_id for a, b in itertools.pairwise(first)] == [1] * (len(first) - 1)
    assert feed_tables.seal_decision_log(spark, base, out, days=30).orderBy("received_date").collect() == first
    part = f"{out}/log/data/batch=0"
    victim = first[3].first_decision_id
    forged = spark.createDataFrame(spark.read.parquet(part).collect(), feed_tables.LOG).withColumn(
        "routing_decision", F.when(F.col("decision_id") == victim, "forged").otherwise(F.col("routing_decision")))
    forged.write.mode("overwrite").parquet(part)
    with pytest.raises(ValueError, match=str(first[3].received_date)):
        feed_tables.seal_decision_log(spark, base, out, days=30)


def test_retraining_from_outcomes_saves_a_model(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "model")
    r = review_jobs.retrain_from_dispositions(spark, base, out, SMALL).first()
    flows = {x.flow_id for x in spark.read.parquet(f"{base}/flow_records.parquet").select("flow_id").collect()}
    alerted = {x.flow_id for x in spark.read.parquet(f"{base}/alert_scores.parquet").select("flow_id").collect()}
    known = {x.flow_id for x in review_jobs.alert_dispositions(spark, base).where("outcome != 'open'").collect()}
    assert (r.n_train, r.n_test) == (len(flows & known), len(flows - alerted))
    assert 0 < r.n_wrong_labels < 0.1 * r.n_train and r.retrained_accuracy >= 0.85
    assert len(Inputs(spark, out).forest(review_jobs.RETRAINED).trees) == SMALL["trees"]


def test_the_defence_finds_poisoned_labels(spark, data_dir, tmp_path):
    rows = robustness_jobs.poisoning_defence(spark, str(data_dir / "sf0.001"), (0.0, 0.1), str(tmp_path), SMALL).collect()
    assert [r.n_labels_flipped for r in rows] == [0, rows[0].n_train // 10]
    for r in rows:
        assert r.n_flipped_removed >= 0.7 * r.n_labels_flipped and r.accuracy >= 0.85
        assert r.n_removed - r.n_flipped_removed <= 0.15 * (r.n_train - r.n_labels_flipped)
    assert spark.read.parquet(str(tmp_path / "relabel")).count() == rows[0].n_removed
