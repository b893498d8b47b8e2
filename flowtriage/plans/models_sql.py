"""Reference SQL (DuckDB) for the stored-forest jobs.

Scores are computed by walking every (model, tree, flow) from the root with
a recursive query over the node table, then averaging the leaf values in
tree order.
"""

from __future__ import annotations

from flowtriage.plans.preparation_sql import CLEAN_CTES, FEATURE_LIST
from flowtriage.schema import FEATURE_DISPLAY_NAMES, FEATURES

_LONG = ", ".join(f"{{'name': '{n}', 'v': {c}}}" for n, c in zip(FEATURE_DISPLAY_NAMES, FEATURES))

# long: one row per (flow, feature display name, clean value); scores: every model's score per flow.
SCORE_CTES = f"""{CLEAN_CTES},
long AS (
  SELECT flow_id, unnest([{_LONG}], recursive := true) FROM clean
),
trees AS (SELECT DISTINCT model_version, tree_id FROM model_nodes),
walk AS (
  WITH RECURSIVE w(model_version, tree_id, flow_id, node_id) AS (
    SELECT t.model_version, t.tree_id, c.flow_id, 0 FROM trees t CROSS JOIN clean c
    UNION ALL
    SELECT w.model_version, w.tree_id, w.flow_id,
      CASE WHEN l.v <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM w
    JOIN model_nodes n ON n.model_version = w.model_version AND n.tree_id = w.tree_id AND n.node_id = w.node_id
    JOIN long l ON l.flow_id = w.flow_id AND l.name = n.feature
    WHERE n.feature IS NOT NULL
  )
  SELECT * FROM w
),
leaves AS (
  SELECT w.model_version, w.flow_id, w.tree_id, n.value
  FROM walk w JOIN model_nodes n USING (model_version, tree_id, node_id)
  WHERE n.feature IS NULL
),
scores AS (
  SELECT l.model_version, l.flow_id,
    list_sum(list(l.value ORDER BY l.tree_id)) / count(*) AS threat_score,
    any_value(c.label) AS true_label, any_value(c.captured_at) AS captured_at
  FROM leaves l JOIN clean c USING (flow_id)
  GROUP BY l.model_version, l.flow_id
),
scored AS (
  SELECT model_version, flow_id, threat_score,
    CASE WHEN threat_score > 0.5 THEN 1 ELSE 0 END AS predicted_label, true_label, captured_at
  FROM scores
),
counts AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn
  FROM scored GROUP BY model_version
)"""

_METRICS = """
  CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision_malicious,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall_malicious,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_malicious"""

# Exact AUC from per-score counts: positives times (negatives below + half the tied negatives).
_AUC = """
per_score AS (
  SELECT model_version, threat_score AS s,
    count(*) FILTER (WHERE true_label = 1) AS pos, count(*) FILTER (WHERE true_label = 0) AS neg
  FROM scored GROUP BY model_version, threat_score
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY s
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT model_version,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM cum GROUP BY model_version
)"""

SCORE_FLOWS_SQL = f"""
WITH {SCORE_CTES}
SELECT model_version, flow_id, threat_score, predicted_label, true_label FROM scored
"""

BINARY_METRICS_SQL = f"""
WITH {SCORE_CTES}
SELECT model_version, n, tp, fp, tn, fn, {_METRICS}
FROM counts
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORE_CTES},
grid AS (SELECT * FROM (SELECT DISTINCT model_version FROM scored)
         CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(true_label, predicted_label))
SELECT g.model_version, g.true_label, g.predicted_label, count(s.flow_id) AS n_flows
FROM grid g LEFT JOIN scored s USING (model_version, true_label, predicted_label)
GROUP BY ALL
"""

ROC_AUC_SQL = f"""
WITH {SCORE_CTES},
{_AUC}
SELECT model_version, auc FROM auc
"""

FEATURE_IMPORTANCES_SQL = """
WITH raw AS (
  SELECT model_version, tree_id, feature, sum(coalesce(gain, 0) * cover) AS raw
  FROM model_nodes WHERE feature IS NOT NULL GROUP BY ALL
),
norm AS (
  SELECT *, CASE WHEN sum(raw) OVER (PARTITION BY model_version, tree_id) = 0 THEN 0
            ELSE raw / sum(raw) OVER (PARTITION BY model_version, tree_id) END AS norm FROM raw
),
ntrees AS (SELECT model_version, count(DISTINCT tree_id) AS k FROM raw GROUP BY ALL),
mean AS (SELECT model_version, feature, sum(norm) / any_value(k) AS m FROM norm JOIN ntrees USING (model_version)
         GROUP BY ALL),
imp AS (SELECT model_version, feature,
          CASE WHEN sum(m) OVER (PARTITION BY model_version) = 0 THEN 0
               ELSE m / sum(m) OVER (PARTITION BY model_version) END AS importance FROM mean),
feats AS (SELECT model_version, unnest(features) AS feature, generate_subscripts(features, 1) AS position
          FROM model_registry),
all_features AS (SELECT f.model_version, f.feature, f.position, coalesce(i.importance, 0) AS importance
         FROM feats f LEFT JOIN imp i USING (model_version, feature))
SELECT model_version, feature, importance,
  CAST(row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, position) AS INTEGER) AS rank
FROM all_features
"""

TOP_FEATURES_SQL = f"""
WITH fi AS ({FEATURE_IMPORTANCES_SQL})
SELECT model_version, rank, feature, importance FROM fi WHERE rank <= 10
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORE_CTES},
c AS (SELECT * FROM counts WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'active')),
cls AS (
  SELECT 'benign' AS row_name,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS recall,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1, tn + fp AS support, n
  FROM c
  UNION ALL
  SELECT 'malicious',
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, tp + fn, n
  FROM c
)
SELECT row_name, precision, recall, f1, support FROM cls
UNION ALL
SELECT 'accuracy', NULL, NULL, (tp + tn) / n, n FROM c
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), any_value(n) FROM cls
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), any_value(n) FROM cls
"""

MODEL_VERSION_COMPARISON_SQL = f"""
WITH {SCORE_CTES},
{_AUC},
review AS (
  SELECT model_version,
    round_even(100.0 * count(*) FILTER (WHERE NOT (threat_score >= 0.75 OR threat_score <= 0.15)) / count(*) * 10, 0)
      / 10 AS pct_human_review
  FROM scored GROUP BY model_version
),
m AS (SELECT model_version, {_METRICS} FROM counts)
SELECT r.model_version, r.status, r.trained_at,
  round_even(m.accuracy * 1000, 0) / 1000 AS accuracy,
  round_even(m.precision_malicious * 1000, 0) / 1000 AS precision_malicious,
  round_even(m.recall_malicious * 1000, 0) / 1000 AS recall_malicious,
  round_even(m.f1_malicious * 1000, 0) / 1000 AS f1_malicious,
  round_even(a.auc * 1000, 0) / 1000 AS auc,
  v.pct_human_review
FROM model_registry r LEFT JOIN m USING (model_version) LEFT JOIN auc a USING (model_version)
LEFT JOIN review v USING (model_version)
"""

CAUGHT_POSITIVES_SQL = f"""
WITH {SCORE_CTES}
SELECT flow_id, threat_score FROM scored
WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'active')
  AND true_label = 1 AND predicted_label = 1
"""

METRICS_BY_CAPTURE_DAY_SQL = f"""
WITH {SCORE_CTES},
d AS (
  SELECT CAST(timezone('UTC', captured_at) AS DATE) AS capture_date, count(*) AS n,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn
  FROM scored WHERE model_version = (SELECT model_version FROM model_registry WHERE status = 'active')
  GROUP BY 1
),
m AS (SELECT capture_date, n, tp, fn, {_METRICS} FROM d)
SELECT capture_date, n AS n_flows, tp + fn AS n_malicious,
  round_even(accuracy * 1000, 0) / 1000 AS accuracy,
  round_even(recall_malicious * 1000, 0) / 1000 AS recall_malicious,
  round_even(precision_malicious * 1000, 0) / 1000 AS precision_malicious,
  round_even(f1_malicious * 1000, 0) / 1000 AS f1_malicious,
  round_even(recall_malicious * 1000, 0) / 1000 < 0.75 AS retrain_flag
FROM m
"""

FEATURES_SQL_LIST = FEATURE_LIST
