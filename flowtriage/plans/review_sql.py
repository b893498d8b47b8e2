"""Reference SQL (DuckDB) for the jobs about analysts, thresholds, incidents and score drift."""

from __future__ import annotations

from flowtriage.plans.feed_sql import FEED_CTES

# verdicts: each alert's latest verdict that decides.
_VERDICTS = """
verdicts AS (
  SELECT alert_id, lower(trim(verdict)) AS verdict, decided_at FROM analyst_verdicts
  WHERE lower(trim(verdict)) IN ('malicious', 'benign')
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY decided_at DESC, lower(trim(verdict)) DESC) = 1
)"""

ALERT_DISPOSITIONS_SQL = f"""
WITH {FEED_CTES}, {_VERDICTS},
a AS (
  SELECT r.*, v.verdict, v.decided_at,
    CASE routing_decision WHEN 'auto_escalate' THEN 'malicious' WHEN 'auto_close' THEN 'benign' END AS automatic
  FROM routed r LEFT JOIN verdicts v USING (alert_id)
)
SELECT alert_id, flow_id, model_version, routing_decision, coalesce(verdict, automatic, 'open') AS outcome,
  CASE WHEN verdict IS NOT NULL THEN 'analyst' WHEN automatic IS NOT NULL THEN 'model' END AS settled_by,
  CASE WHEN verdict IS NOT NULL THEN decided_at WHEN automatic IS NOT NULL THEN scored_at END AS settled_at,
  coalesce(verdict <> automatic, false) AS overruled
FROM a
"""

HUMAN_REVIEW_ACCURACY_SQL = f"""
WITH {FEED_CTES}, {_VERDICTS},
j AS (
  SELECT l.*, CASE verdict WHEN 'malicious' THEN 1 WHEN 'benign' THEN 0 END AS judged,
    CASE WHEN verdict IS NOT NULL AND NOT isnan(threat_score) THEN CAST(threat_score > 0.5 AS INT) END AS guess
  FROM labelled l LEFT JOIN verdicts v USING (alert_id)
  WHERE routing_decision = 'human_review' AND true_label IS NOT NULL
)
SELECT model_version, count(*) AS n_review, count(judged) AS n_judged,
  count(*) FILTER (WHERE judged = 0 AND true_label = 1) AS missed_attacks,
  count(*) FILTER (WHERE judged = 1 AND true_label = 0) AS false_alarms,
  round_even(avg(CAST(judged = true_label AS INT)) * 1000, 0) / 1000 AS analyst_accuracy,
  round_even(avg(CAST(guess = true_label AS INT)) * 1000, 0) / 1000 AS model_accuracy
FROM j GROUP BY model_version
"""

REVIEW_QUEUE_LATENCY_SQL = """
WITH e AS (
  SELECT alert_id, min(received_at) AS entered_at FROM alert_scores
  WHERE threat_score IS NULL OR isnan(threat_score) OR (threat_score > 0.15 AND threat_score < 0.75) GROUP BY alert_id
),
s AS (
  SELECT alert_id, entered_at, min(decided_at) AS left_at
  FROM e LEFT JOIN analyst_verdicts v USING (alert_id) WHERE v.decided_at >= entered_at GROUP BY ALL
),
w AS (
  SELECT CAST(timezone('UTC', e.entered_at) AS DATE) AS entered_date, CAST(timezone('UTC', left_at) AS DATE) AS left_date,
    (epoch_us(left_at) - epoch_us(e.entered_at)) / 60000000 AS wait
  FROM e LEFT JOIN s USING (alert_id)
),
d AS (
  SELECT entered_date, count(*) AS n_entered, count(wait) AS n_answered, median(wait) AS median_wait_minutes,
    quantile_disc(wait, 0.9) AS p90_wait_minutes
  FROM w GROUP BY entered_date
)
SELECT d.*, (SELECT count(*) FROM w WHERE w.entered_date <= d.entered_date AND (left_date IS NULL OR left_date > d.entered_date))
  AS waiting_at_day_end
FROM d
"""

REVIEW_QUEUE_CAPACITY_SQL = f"""
WITH {FEED_CTES},
r AS (
  SELECT CAST(timezone('UTC', scored_at) AS DATE) AS scored_date, routing_decision = 'human_review' AS review,
    CASE WHEN NOT isnan(threat_score) THEN abs(threat_score - 0.5) END AS distance
  FROM routed
),
n AS (
  SELECT scored_date, count(*) AS total_alerts, count(*) FILTER (WHERE review) AS load,
    count(*) FILTER (WHERE distance IS NULL) AS unscored,
    list_sort(list(distance) FILTER (WHERE review AND distance IS NOT NULL)) AS distances
  FROM r GROUP BY scored_date
)
SELECT scored_date, total_alerts, load AS sent_to_human_review,
  round_even(100.0 * load / total_alerts * 10, 0) / 10 AS pct_requiring_human_review,
  round_even(100.0 * load / 20 * 10, 0) / 10 AS pct_of_capacity,
  CASE WHEN unscored <= 20 THEN least(0.75, 0.5 + coalesce(distances[21 - unscored], 1)) END AS threshold_high,
  CASE WHEN unscored <= 20 THEN greatest(0.15, 0.5 - coalesce(distances[21 - unscored], 1)) END AS threshold_low
FROM n
"""

RISK_LIMITED_THRESHOLDS_SQL = f"""
WITH {FEED_CTES},
k AS (SELECT model_version, threat_score AS s, true_label AS y FROM labelled WHERE true_label IS NOT NULL),
v AS (SELECT model_version, s, count(*) AS n, sum(y) AS pos FROM k WHERE NOT isnan(s) GROUP BY ALL),
c AS (
  SELECT model_version, s, sum(n) OVER up AS n_up, sum(pos) OVER up AS pos_up, sum(n) OVER down AS n_down,
    sum(pos) OVER down AS pos_down
  FROM v WINDOW up AS (PARTITION BY model_version ORDER BY s), down AS (PARTITION BY model_version ORDER BY s DESC)
),
t AS (
  SELECT model_version, min(s) FILTER (WHERE s > 0.5 AND pos_down / n_down >= 0.99) AS high,
    max(s) FILTER (WHERE s <= 0.5 AND (n_up - pos_up) / n_up >= 0.99) AS low
  FROM c GROUP BY model_version
)
SELECT model_version, any_value(high) AS threshold_high, any_value(low) AS threshold_low,
  count(*) FILTER (WHERE NOT isnan(s) AND s >= high) AS auto_escalated,
  count(*) FILTER (WHERE NOT isnan(s) AND s <= low) AS auto_closed,
  count(*) - count(*) FILTER (WHERE NOT isnan(s) AND (s >= high OR s <= low)) AS sent_to_human_review
FROM k LEFT JOIN t USING (model_version) GROUP BY model_version
"""

ESCALATION_INCIDENTS_SQL = f"""
WITH {FEED_CTES},
hosts AS (
  SELECT flow_id, dst_ip, src_ip, captured_at FROM flow_records
  QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1
),
a AS (
  SELECT h.*, threat_score, coalesce(captured_at - lag(captured_at) OVER w > INTERVAL 60 MINUTES, true) AS begins
  FROM routed JOIN hosts h USING (flow_id) WHERE routing_decision = 'auto_escalate'
  WINDOW w AS (PARTITION BY dst_ip ORDER BY captured_at)
),
i AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY dst_ip ORDER BY captured_at) AS incident FROM a)
SELECT dst_ip, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n_alerts,
  count(DISTINCT src_ip) AS n_sources, max(threat_score) AS max_threat_score
FROM i GROUP BY dst_ip, incident
"""

SCORE_DRIFT_BY_MODEL_SQL = """
WITH s AS (
  SELECT model_version, CAST(timezone('UTC', scored_at) AS DATE) AS scored_date, threat_score AS s FROM (
    SELECT * FROM alert_scores QUALIFY row_number() OVER (
      PARTITION BY alert_id, scored_at ORDER BY model_version DESC, threat_score DESC NULLS LAST) = 1)
  WHERE NOT isnan(threat_score)
),
b AS (
  SELECT model_version, scored_date, min(scored_date) OVER (PARTITION BY model_version) AS first_date,
    len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda edge: s >= edge)) AS bin
  FROM s
),
bins AS (SELECT unnest(range(10)) AS bin),
days AS (SELECT model_version, scored_date, count(*) AS n_scores FROM b GROUP BY ALL),
shares AS (
  SELECT model_version, scored_date, n_scores,
    (SELECT count(*) FROM b WHERE b.model_version = d.model_version AND b.scored_date = d.scored_date AND b.bin = bins.bin)
      / n_scores AS p,
    (SELECT count(*) FILTER (WHERE b.bin = bins.bin) / count(*) FROM b
     WHERE b.model_version = d.model_version AND b.scored_date < b.first_date + 7) AS q
  FROM days d CROSS JOIN bins
),
filled AS (SELECT * REPLACE (CASE WHEN p = 0 THEN 0.0001 ELSE p END AS p, CASE WHEN q = 0 THEN 0.0001 ELSE q END AS q) FROM shares)
SELECT model_version, scored_date, any_value(n_scores) AS n_scores, sum((p - q) * ln(p / q)) AS psi
FROM filled GROUP BY model_version, scored_date
"""
