"""Reference SQL (DuckDB) for the score-feed jobs."""

from __future__ import annotations

# latest: each alert's row with the greatest scored_at; routed: with its confidence band;
# labelled: with the flow's binary label (null when the flow is absent).
FEED_CTES = """
latest AS (
  SELECT alert_id, flow_id, model_version, scored_at, received_at, threat_score FROM alert_scores
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY scored_at DESC) = 1
),
routed AS (
  SELECT *, CASE WHEN threat_score IS NULL OR isnan(threat_score) THEN 'human_review'
                 WHEN threat_score >= 0.75 THEN 'auto_escalate'
                 WHEN threat_score <= 0.15 THEN 'auto_close'
                 ELSE 'human_review' END AS routing_decision
  FROM latest
),
labels AS (
  SELECT flow_id, CASE WHEN raw_label = 'BENIGN' THEN 0 ELSE 1 END AS label FROM flow_records
  QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1
),
labelled AS (SELECT r.*, l.label AS true_label FROM routed r LEFT JOIN labels l USING (flow_id))"""

_SUMMARY = """
  count(*) AS total_alerts,
  count(*) FILTER (WHERE routing_decision = 'auto_escalate') AS auto_escalated,
  count(*) FILTER (WHERE routing_decision = 'auto_close') AS auto_closed,
  count(*) FILTER (WHERE routing_decision = 'human_review') AS sent_to_human_review,
  round_even(100.0 * count(*) FILTER (WHERE routing_decision = 'human_review') / count(*) * 10, 0) / 10
    AS pct_requiring_human_review,
  {thresholds}
  round_even(count(*) FILTER (WHERE routing_decision = 'auto_escalate' AND true_label = 1)::DOUBLE
    / nullif(count(*) FILTER (WHERE routing_decision = 'auto_escalate' AND true_label IS NOT NULL), 0) * 1000, 0)
    / 1000 AS auto_escalate_accuracy,
  round_even(count(*) FILTER (WHERE routing_decision = 'auto_close' AND true_label = 0)::DOUBLE
    / nullif(count(*) FILTER (WHERE routing_decision = 'auto_close' AND true_label IS NOT NULL), 0) * 1000, 0)
    / 1000 AS auto_close_accuracy"""

ROUTE_SCORES_SQL = f"""
WITH {FEED_CTES}
SELECT alert_id, flow_id, model_version, scored_at, threat_score, routing_decision FROM routed
"""

REVIEW_QUEUE_SQL = f"""
WITH {FEED_CTES}
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(threat_score) THEN NULL ELSE threat_score END DESC NULLS LAST,
                                   alert_id) AS queue_position,
  alert_id, flow_id, model_version, threat_score
FROM routed WHERE routing_decision = 'human_review'
"""

ROUTING_SUMMARY_SQL = f"""
WITH {FEED_CTES}
SELECT {_SUMMARY.format(thresholds="0.75 AS threshold_high, 0.15 AS threshold_low,")}
FROM labelled
"""

ROUTING_SUMMARY_BY_DAY_SQL = f"""
WITH {FEED_CTES}
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS scored_date, {_SUMMARY.format(thresholds="")}
FROM labelled GROUP BY 1
"""

AUTO_DECISION_ACCURACY_SQL = f"""
WITH {FEED_CTES},
k AS (SELECT * FROM labelled WHERE true_label IS NOT NULL),
b AS (
  SELECT 'auto_escalate' AS routing_decision, count(*) FILTER (WHERE routing_decision = 'auto_escalate') AS n_alerts,
    count(*) FILTER (WHERE routing_decision = 'auto_escalate' AND true_label = 1) AS n_correct FROM k
  UNION ALL
  SELECT 'auto_close', count(*) FILTER (WHERE routing_decision = 'auto_close'),
    count(*) FILTER (WHERE routing_decision = 'auto_close' AND true_label = 0) FROM k
)
SELECT routing_decision, n_alerts, n_correct,
  round_even(n_correct::DOUBLE / nullif(n_alerts, 0) * 1000, 0) / 1000 AS accuracy
FROM b
"""

FEED_MODEL_METRICS_SQL = f"""
WITH {FEED_CTES},
s AS (
  SELECT model_version, threat_score, true_label, CASE WHEN threat_score > 0.5 THEN 1 ELSE 0 END AS predicted_label
  FROM labelled WHERE true_label IS NOT NULL AND threat_score IS NOT NULL AND NOT isnan(threat_score)
),
c AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn
  FROM s GROUP BY model_version
),
per_score AS (
  SELECT model_version, threat_score AS v, count(*) FILTER (WHERE true_label = 1) AS pos,
    count(*) FILTER (WHERE true_label = 0) AS neg FROM s GROUP BY ALL
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY v
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM cum GROUP BY model_version
)
SELECT c.model_version, n, tp, fp, tn, fn,
  CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision_malicious,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall_malicious,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_malicious,
  a.auc
FROM c LEFT JOIN auc a USING (model_version)
"""

ROUTING_BY_SENSOR_SQL = f"""
WITH {FEED_CTES},
sensors AS (
  SELECT flow_id, sensor_id FROM flow_records
  QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1
)
SELECT s.sensor_id, {_SUMMARY.format(thresholds="")}
FROM labelled l LEFT JOIN sensors s USING (flow_id) GROUP BY s.sensor_id
"""
