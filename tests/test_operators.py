"""Edge cases of the row-level operators on small tables built here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtriage.functions import format_one_decimal, round_half_even, route
from flowtriage.operators import drift, metrics, numbering, prep, robustness, selection
from flowtriage.plans.context import Inputs


def test_binary_label_is_exact(spark):
    df = spark.createDataFrame([("BENIGN",), ("benign",), ("DDoS",), (None,), ("BENIGN ",), ("WebAttack – SQLi",)],
                               "raw_label string")
    from flowtriage.functions import binary_label

    assert [r[0] for r in df.select(binary_label("raw_label")).collect()] == [0, 1, 1, 1, 1, 1]


def test_non_finite_values_become_null(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (1.5,), (-1.0,), (0.0,)],
                               "x double")
    out = [r[0] for r in prep.nullify_non_finite(df, ["x"]).collect()]
    assert out == [None, None, None, None, 1.5, -1.0, 0.0]


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("inf"),)], "x double")
    out = [r[0] for r in prep.impute_median(df, ["x"]).collect()]
    assert out == [1.0, 2.0, 3.0, 4.0, 2.5, 2.5]


def test_all_missing_feature_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "x double, y double")
    out = prep.impute_median(df, ["x", "y"]).collect()
    assert [r["x"] for r in out] == [None, None]


@pytest.mark.parametrize("band", [10, 1000])
def test_exact_medians_match_numpy(spark, monkeypatch, band):
    """Forcing a tiny band makes the range-narrowing passes run."""
    monkeypatch.setattr(selection, "SMALL_BAND", band)
    rng = np.random.default_rng(1)
    cols = {
        "a": rng.lognormal(3, 4, 3001),
        "b": np.concatenate([np.full(2000, 7.0), rng.normal(size=1000)]),  # one value holds two thirds
        "c": rng.integers(-5, 5, 3000).astype(float),
    }
    rows = list(zip(*[np.resize(v, 3001).tolist() for v in cols.values()]))
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    got = selection.exact_medians(df, list(cols))
    for k, v in cols.items():
        assert got[k] == float(np.median(np.resize(v, 3001)))


def _md5_rank(tag, ids):
    h = {i: int(hashlib.md5(f"42:{tag}:{i}".encode()).hexdigest()[:15], 16) for i in ids}
    return sorted(ids, key=lambda i: (h[i], i))


def test_cap_per_class_exact_and_repeatable(spark):
    rows = [(i, 0) for i in range(10)] + [(100 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "flow_id long, label int")
    a = prep.cap_per_class(df, cap=5).collect()
    b = prep.cap_per_class(df.repartition(4), cap=5).collect()
    assert sorted(r.flow_id for r in a) == sorted(r.flow_id for r in b)
    assert sum(r.label == 0 for r in a) == 5 and sum(r.label == 1 for r in a) == 3
    want = set(_md5_rank("cap", list(range(10)))[:5]) | {100, 101, 102}
    assert {r.flow_id for r in a} == want


def test_cap_on_single_class(spark):
    df = spark.createDataFrame([(i, 1) for i in range(7)], "flow_id long, label int")
    out = prep.cap_per_class(df, cap=4).collect()
    assert len(out) == 4 and {r.label for r in out} == {1}


def test_seeded_draw_refines_when_bands_are_large(spark, monkeypatch):
    monkeypatch.setattr(selection, "SMALL_BAND", 50)
    ids = list(range(5000))
    df = spark.createDataFrame([(i, i % 2) for i in ids], "flow_id long, label int")
    out = prep.cap_per_class(df, cap=1234).collect()
    for lab in (0, 1):
        want = set(_md5_rank("cap", [i for i in ids if i % 2 == lab])[:1234])
        assert {r.flow_id for r in out if r.label == lab} == want


def test_split_quotas():
    assert prep.test_quotas({0: 8, 1: 3}) == {0: 2, 1: 1}
    q = prep.test_quotas({0: 5561 + 1390, 1: 2039 + 510})
    assert sum(q.values()) == math.ceil(0.2 * 9500)


def test_stratified_split(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(10 + i, 1) for i in range(3)], "flow_id long, label int")
    out = prep.stratified_split(df).collect()
    assert len(out) == 11
    assert sum(r.is_test and r.label == 0 for r in out) == 2 and sum(r.is_test and r.label == 1 for r in out) == 1


def test_balanced_weights(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(10 + i, 1) for i in range(2)], "flow_id long, label int")
    w = {r.label: r.weight for r in prep.balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_drop_duplicates_keeps_smallest_id(spark):
    df = spark.createDataFrame([(5, 0, 1.0), (3, 0, 1.0), (4, 1, 1.0), (6, 0, None), (7, 0, None)],
                               "flow_id long, label int, x double")
    out = sorted(tuple(r) for r in prep.drop_duplicate_rows(df, ["x"]).collect())
    assert out == [(3, 0, 1.0), (4, 1, 1.0), (6, 0, None)]


def test_dedup_keeps_first_delivery(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    df = spark.createDataFrame(
        [(1, t0 + dt.timedelta(hours=5), "DDoS"), (1, t0, "DDoS"), (2, t0, "BENIGN"), (3, t0, "BENIGN")],
        "flow_id long, ingested_at timestamp, raw_label string")
    out = sorted(tuple(r) for r in prep.flows(df, ["ingested_at", "raw_label"]).collect())
    assert out == [(1, t0, "DDoS"), (2, t0, "BENIGN"), (3, t0, "BENIGN")]


def test_predicted_label_and_metrics(spark):
    from flowtriage.operators.scoring import predicted_label

    df = spark.createDataFrame([(0, 0.5), (1, 0.2), (0, 0.1)], "true_label int, s double")
    scored = df.withColumn("predicted_label", predicted_label("s"))
    assert [r.predicted_label for r in scored.collect()] == [0, 0, 0]
    m = metrics.binary_metrics(scored).first()
    assert m.precision_malicious == 0.0 and m.f1_malicious == 0.0 and m.recall_malicious == 0.0
    assert m.accuracy == pytest.approx(2 / 3)


def test_confusion_matrix_has_four_cells(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 1)], "model_version string, true_label int, predicted_label int")
    models = spark.createDataFrame([("m",), ("idle",)], "model_version string")
    cells = {tuple(r) for r in metrics.confusion_matrix(df, models).collect()}
    assert cells == {(m, t, p, 2 if (m, t, p) == ("m", 1, 1) else 0) for m in ("m", "idle") for t in (0, 1) for p in (0, 1)}


def _auc_pairs(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_roc_auc_exact(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "true_label int, threat_score double")
    assert metrics.roc_auc(df).first().auc == 0.875
    random.seed(3)
    rows = [(random.randint(0, 1), random.choice([0.0, 0.25, 0.5, 0.75, 1.0, random.random()])) for _ in range(400)]
    df = spark.createDataFrame(rows, "true_label int, threat_score double")
    want = _auc_pairs(*zip(*rows))
    assert metrics.roc_auc(df).first().auc == pytest.approx(want, rel=1e-12)
    assert metrics.approx_roc_auc(df).first().auc == pytest.approx(want, rel=0.005)
    one_class = spark.createDataFrame([(1, 0.3)], "true_label int, threat_score double")
    assert metrics.roc_auc(one_class).first().auc is None


def test_one_decimal_format(spark):
    vals = [-0.04, 0.25, 0.35, 1234567.25, None, 29200.0, 0.05]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = [r[0] for r in df.select(format_one_decimal("v")).collect()]
    assert out == ["-0.0", "0.2", "0.3", "1234567.2", "nan", "29200.0", "0.1"]
    assert out[6] == format(0.05, ".1f")


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.1235,), (2.5,)], "v double")
    assert [r[0] for r in df.select(round_half_even("v", 3)).collect()] == [0.062, np.rint(0.1235 * 1000) / 1000, 2.5]


def test_route_bands(spark):
    vals = [0.15, 0.1501, 0.7499, 0.75, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    assert [r[0] for r in df.select(route("s")).collect()] == [
        "auto_close", "human_review", "human_review", "auto_escalate", "human_review", "human_review"]


def test_blend_keeps_operand_order(spark):
    df = spark.createDataFrame([(1, 100.0, 5.0)], "flow_id long, x double, y double")
    its = robustness.intensity_table(spark, (0.0, 0.25, 1.0))
    out = {r.intensity: (r.x, r.y) for r in robustness.blend_toward(df, {"x": 20.0}, its, ["x"]).collect()}
    assert out == {0.0: (100.0, 5.0), 0.25: (80.0, 5.0), 1.0: (20.0, 5.0)}


def test_evasion_summary_without_caught_rows(spark):
    its = robustness.intensity_table(spark)
    empty = spark.createDataFrame([], "intensity double, predicted_label int, score_before double, threat_score double")
    rows = robustness.evasion_summary(empty, its).collect()
    assert len(rows) == 4
    assert all(r.malicious_samples_tested == 0 and r.samples_that_evaded == 0 and r.evasion_rate is None
               for r in rows)


def test_flip_counts_truncate_a_double_product(spark):
    assert robustness.flip_counts(100, (0.29,)) == {0.29: 28}
    assert robustness.flip_counts(37286, (0.02, 0.05, 0.1)) == {0.02: 745, 0.05: 1864, 0.1: 3728}
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(100)], "flow_id long, label boolean") \
        .withColumn("label", F.col("label").cast("int"))
    flips = robustness.flip_labels(df, (0.0, 0.29, 0.5)).collect()
    per = {}
    for r in flips:
        per.setdefault(r.poison_fraction, []).append(r)
    assert {f: sum(x.flipped for x in rs) for f, rs in per.items()} == {0.0: 0, 0.29: 28, 0.5: 50}
    assert all(x.poisoned_label == (1 - x.label if x.flipped else x.label) for x in flips)
    a = {x.flow_id for x in per[0.29] if x.flipped}
    b = {x.flow_id for x in per[0.5] if x.flipped}
    assert not a <= b  # separate draws, not nested


def test_drift_schedule(spark):
    targets = [(f"f{i}", f"c{i}", i + 1) for i in range(10)]
    sched = drift.drift_schedule(spark, targets, (("p1", 0.15), ("p3", 0.45)))
    got = {}
    for r in sched.collect():
        got.setdefault(r.period, {})[r.feature_rank] = r.intensity
    assert [got["p1"][k] for k in range(1, 11)] == [1, 0.5, 0, 0, 0, 0, 0, 0, 0, 0]
    assert [got["p3"][k] for k in range(1, 11)] == [1, 1, 1, 1, 0.5, 0, 0, 0, 0, 0]


def test_retrain_triggers_use_rounded_recall(spark):
    raw = spark.createDataFrame([("a", 0, 0.9), ("b", 1, 0.6), ("c", 2, 0.7496)], "period string, position int, r double")
    m = raw.select("period", "position", round_half_even("r", 3).alias("recall_malicious"))
    assert [r.period for r in drift.retrain_triggers(m).collect()] == ["b"]


def test_apply_drift_moves_only_malicious_rows(spark):
    targets = [("X", "x", 1)]
    df = spark.createDataFrame([(1, 1, 100.0, 3.0), (2, 0, 100.0, 3.0)], "flow_id long, label int, x double, y double")
    sched = drift.drift_schedule(spark, targets, (("M0", 0.0), ("M1", 1.0)))
    out = {(r.period, r.flow_id): (r.x, r.y) for r in drift.apply_drift(df, sched, {"x": 20.0}, targets,
                                                                         ["x", "y"]).collect()}
    assert out == {("M0", 1): (100.0, 3.0), ("M0", 2): (100.0, 3.0), ("M1", 1): (20.0, 3.0), ("M1", 2): (100.0, 3.0)}


def test_number_rows_is_gap_free_in_order(spark):
    random.seed(5)
    rows = [(i, random.choice([0.3, 0.5, None, float("nan")] + [random.random()])) for i in range(2000)]
    rows += [(5000 + i, 0.42) for i in range(1500)]  # one score value carries many rows
    df = spark.createDataFrame(rows, "alert_id long, threat_score double").repartition(6)
    s = F.col("threat_score")
    order = [F.when(~F.isnan(s), s).desc_nulls_last(), F.col("alert_id")]
    out = numbering.number_rows(df, order, "pos", num_partitions=5).collect()
    got = [r.alert_id for r in sorted(out, key=lambda r: r.pos)]

    def key(r):
        v = r[1]
        bad = v is None or (isinstance(v, float) and math.isnan(v))
        return (bad, 0 if bad else -v, r[0])

    assert [r[0] for r in sorted(rows, key=key)] == got
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))


def test_order_statistics_recover_from_a_missed_bracket(spark, monkeypatch):
    """A sketch that brackets the wrong values costs a pass, not the result."""
    df = spark.createDataFrame([(float(v), float(-v)) for v in range(100)], "x double, y double")
    monkeypatch.setattr(selection.F, "percentile_approx", lambda v, q, accuracy: F.array(F.min(v), F.min(v)))
    assert selection.exact_medians(df, ["x", "y"]) == {"x": 49.5, "y": -49.5}
    t = selection._Target(0, 0, 50, 90.0, 95.0, -1, -1)
    selection._refine(df.select(F.lit(0).alias("g"), F.col("x").alias("v")), [t], {0: (0.0, 99.0)})
    assert t.result == 50.0


def test_medians_are_exact_when_few_rows_enter_the_sketch(spark, monkeypatch):
    monkeypatch.setattr(selection, "SKETCH_ROWS", 300)
    df = spark.range(20_001).select(
        (F.col("id") * 7919 % 20_001).cast("double").alias("spread"),
        F.when(F.col("id") % 5000 == 0, F.col("id").cast("double")).alias("rare"),
        F.when(F.col("id") < 9_000, 1.0).otherwise(F.col("id")).alias("heaped"), F.lit(None).cast("double").alias("empty"))
    assert selection.exact_medians(df, df.columns) == {"spread": 10_000.0, "rare": 10_000.0, "heaped": 10_000.0, "empty": None}


def test_a_job_cleans_its_flows_once(spark, monkeypatch):
    cleaned = []
    monkeypatch.setattr(prep, "clean_flows", lambda records, extra=None: cleaned.append(extra) or records)
    monkeypatch.setattr(Inputs, "records", spark.range(1))
    inp = Inputs(spark, "unused")
    inp.clean(), inp.clean(), inp.clean(["captured_at"])
    assert cleaned == [None, ["captured_at"]]


def test_a_draw_hashes_each_row_once(spark):
    """One hash per group's branch, and exactly the rows up to the cutoff, its own row included."""
    rows = spark.range(2000).selectExpr("id as flow_id", "int(id % 3 = 0) as label")
    flag = selection.draw_flag(rows, "flow_id", "label", {0: 100, 1: 37}, 7, "test")
    plan = rows.select(flag.alias("drawn"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("md5(") == 2
    assert {r.label: r.n for r in rows.where(flag).groupBy("label").agg(F.count("*").alias("n")).collect()} == {0: 100, 1: 37}
