"""Reference SQL (DuckDB) for the saved-report jobs."""

from __future__ import annotations

_VALID = "json_valid(body)"
# JSON functions see 'null' instead of a body that does not parse.
_SAFE = "CASE WHEN json_valid(body) THEN body ELSE 'null' END"

READ_RUN_REPORTS_SQL = f"""
WITH b AS (
  SELECT report_id, kind, model_version, generated_at, {_VALID} AS valid_json, {_SAFE} AS body FROM run_reports
),
r AS (
  SELECT report_id, kind, model_version, generated_at, valid_json,
    CASE WHEN valid_json THEN json_type(body) END AS t,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT'
         THEN json_exists(body, '$.evasion_attack_by_intensity') END AS has_current,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT' THEN json_exists(body, '$.evasion_attack') END AS has_older,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT'
         THEN json_type(body, '$.periods') = 'ARRAY' END AS has_periods,
    body
  FROM b
),
s AS (
  SELECT *,
    CASE WHEN NOT valid_json THEN NULL
         WHEN kind = 'robustness' AND t = 'OBJECT' AND has_current THEN 'current'
         WHEN kind = 'robustness' AND t = 'OBJECT' AND has_older THEN 'older'
         WHEN kind = 'drift' AND t = 'OBJECT' AND has_periods THEN 'current'
         WHEN kind = 'drift' AND t = 'ARRAY' THEN 'older'
         WHEN kind = 'routing_summary' AND t = 'OBJECT' THEN 'current'
    END AS shape
  FROM r
)
SELECT report_id, kind, model_version, generated_at, valid_json, shape,
  CAST(CASE WHEN shape IS NULL THEN NULL
       WHEN kind = 'robustness' AND shape = 'current' THEN json_array_length(body, '$.evasion_attack_by_intensity')
       WHEN kind = 'robustness' AND shape = 'older' THEN 1
       WHEN kind = 'drift' AND shape = 'current' THEN json_array_length(body, '$.periods')
       WHEN kind = 'drift' AND shape = 'older' THEN json_array_length(body)
  END AS INTEGER) AS n_entries
FROM s
"""

ROBUSTNESS_HEADLINE_SQL = f"""
WITH r AS (
  SELECT report_id, model_version, generated_at, {_VALID} AS valid_json, {_SAFE} AS body FROM run_reports
  WHERE kind = 'robustness'
),
v AS (
  SELECT *,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT' THEN json_exists(body, '$.evasion_attack_by_intensity') END
      AS has_current,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT' THEN json_exists(body, '$.evasion_attack') END AS has_older,
    CASE WHEN valid_json AND json_type(body) = 'OBJECT'
         THEN from_json(json_extract(body, '$.poisoning_attack'),
                        '[{{"poison_fraction": "DOUBLE", "recall_malicious": "DOUBLE"}}]') END AS poison
  FROM r
)
SELECT report_id, model_version, generated_at, valid_json,
  CASE WHEN has_current THEN TRY_CAST(json_extract_string(body, '$.evasion_attack_by_intensity[#-1].evasion_rate')
                                      AS DOUBLE)
       WHEN has_older THEN TRY_CAST(json_extract_string(body, '$.evasion_attack.evasion_rate') AS DOUBLE)
  END AS evasion_rate_at_full_intensity,
  list_filter(poison, lambda x: x.poison_fraction = 0.1)[1].recall_malicious AS recall_at_10pct_poisoning
FROM v
"""

DRIFT_STATUS_SQL = f"""
WITH r AS (
  SELECT report_id, model_version, generated_at, {_VALID} AS valid_json, {_SAFE} AS body FROM run_reports
  WHERE kind = 'drift'
),
p AS (
  SELECT *,
    CASE WHEN valid_json AND json_type(body) = 'ARRAY' THEN body
         WHEN valid_json AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.periods') END AS periods
  FROM r
),
l AS (
  SELECT *, CASE WHEN json_array_length(periods) > 0 THEN json_extract(periods, '$[#-1]') END AS last FROM p
)
SELECT report_id, model_version, generated_at, valid_json,
  json_extract_string(last, '$.period') AS latest_period_checked,
  TRY_CAST(json_extract_string(last, '$.recall_malicious') AS DOUBLE) AS latest_recall,
  0.75 AS retrain_threshold,
  coalesce(TRY_CAST(json_extract_string(last, '$.recall_malicious') AS DOUBLE) < 0.75, false)
    AS retrain_recommended
FROM l
"""
