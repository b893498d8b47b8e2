"""Scoring, TreeSHAP, importance, fingerprint and validation on a small literal forest.

The two-tree forest below is small enough to check by hand: a row goes left
when its value is <= the threshold, tree 0 tests one feature twice on a path
(so SHAP must merge intervals), and the leaf values are exact in binary.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowtriage.operators import explain, importance, shap
from flowtriage.sources.models import  validate_model_nodes

B, F9, F16, F1 = "Bwd Packet Length Mean", "Fwd Packet Length Mean", "Init_Win_bytes_forward", "Destination Port"
NODES = [
    # tree, node, feature, threshold, left, right, value, cover
    (0, 0, B, 250.0, 1, 4, None, 100.0),
    (0, 1, F9, 80.0, 2, 3, None, 70.0),
    (0, 2, None, None, None, None, 0.75, 10.0),
    (0, 3, None, None, None, None, 0.0625, 60.0),
    (0, 4, B, 300.0, 5, 6, None, 30.0),
    (0, 5, None, None, None, None, 0.5, 12.0),
    (0, 6, None, None, None, None, 0.875, 18.0),
    (1, 0, F16, 10000.0, 1, 4, None, 100.0),
    (1, 1, F1, 100.0, 2, 3, None, 80.0),
    (1, 2, None, None, None, None, 0.125, 56.0),
    (1, 3, None, None, None, None, 0.0625, 24.0),
    (1, 4, None, None, None, None, 1.0, 20.0),
]
# (bwd mean, fwd mean, init win fwd, port) -> score, route, shap of those four features.
ROWS = [
    ((320, 60, 29200, 80), 0.9375, "auto_escalate", (0.169375, 0.103125, 0.35375, 0.00375)),
    ((250, 120, 8192, 443), 0.0625, "auto_close", (-0.092008929, -0.041741071, -0.0915625, -0.0196875)),
    ((280, 80, 8192, 80), 0.3125, "human_review", (-0.018125, 0.103125, -0.0884375, 0.0084375)),
]
BASE_VALUE = 0.3075


def _inner_values(nodes):
    """Cover-weighted node values and gains, as a trained forest would store them."""
    by = {(t, n): list(r) for t, n, *r in [(x[0], x[1], *x[2:]) for x in nodes]}
    out = []

    def fill(t, n):
        feat, thr, l, r, v, c = by[(t, n)]
        if feat is None:
            return v, c
        lv, lc = fill(t, l)
        rv, rc = fill(t, r)
        v = (lv * lc + rv * rc) / (lc + rc)
        by[(t, n)][4] = v
        return v, c

    for t in {x[0] for x in nodes}:
        fill(t, 0)
    for (t, n), (feat, thr, l, r, v, c) in sorted(by.items()):
        gain = None
        if feat is not None:
            lv, lc = by[(t, l)][4], by[(t, l)][5]
            rv, rc = by[(t, r)][4], by[(t, r)][5]
            gain = v * (1 - v) - (lc * lv * (1 - lv) + rc * rv * (1 - rv)) / c
        out.append((t, n, feat, thr, l, r, v, c, gain))
    return out


def test_top_reasons_rank_by_absolute_value_then_feature_order(spark):
    names = ["a_b", "c", "d"]
    df = spark.createDataFrame([(1, [0.2, -0.2, 0.0], 0.25, 0.35, 1234567.25)],
                               "flow_id long, shap array<double>, x double, y double, z double")
    rows = explain.top_reasons(df, names, ["x", "y", "z"], 3).orderBy("reason_rank").collect()
    assert [r["feature"] for r in rows] == ["a_b", "c", "d"]
    text = df.select(explain.explanation_column(names, ["x", "y", "z"]).alias("e")).first()["e"]
    assert text == ("a b=0.2 increased risk | c=0.3 decreased risk | d=1234567.2 decreased risk")
