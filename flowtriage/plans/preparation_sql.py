"""Reference SQL (DuckDB) for the preparation jobs, over tables registered by name.

The fragments below are shared by the statements of this module and of the
model, feed and audit modules: one row per flow, the binary label, non-finite
values as null, exact medians (mean of the two middle values) and the clean
flows.
"""

from __future__ import annotations

from flowtriage.schema import FEATURE_DISPLAY_NAMES, FEATURES

_ANY = ",\n    ".join(f"any_value({c})::DOUBLE AS {c}" for c in FEATURES)
_NULLIFIED = ",\n    ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in FEATURES)
_MEDIANS = ",\n    ".join(
    f"(list_sort(list({c}))[((count({c}) - 1) // 2) + 1] + list_sort(list({c}))[(count({c}) // 2) + 1]) / 2.0"
    f" AS {c}" for c in FEATURES)
_FILLED = ",\n    ".join(f"coalesce(n.{c}, m.{c}) AS {c}" for c in FEATURES)
FEATURE_LIST = ", ".join(FEATURES)

# flows: one row per flow_id; labelled: with the binary label and nullified features;
# medians: exact per-feature medians; clean: the clean flow table.
CLEAN_CTES = f"""
first_delivery AS (
  SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1
),
flows AS (
  SELECT flow_id, any_value(raw_label) AS raw_label, any_value(captured_at) AS captured_at,
    {_ANY}
  FROM first_delivery GROUP BY flow_id
),
labelled AS (
  SELECT flow_id, raw_label, captured_at, CASE WHEN raw_label = 'BENIGN' THEN 0 ELSE 1 END AS label,
    {_NULLIFIED}
  FROM flows
),
medians AS (
  SELECT
    {_MEDIANS}
  FROM labelled
),
clean AS (
  SELECT n.flow_id, n.raw_label, n.captured_at, n.label,
    {_FILLED}
  FROM labelled n CROSS JOIN medians m
)"""

DEDUP_FLOW_RESENDS_SQL = """
SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1
"""

FIRST_DELIVERY = "(SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingested_at) = 1)"

BINARIZE_LABEL_SQL = f"""
SELECT flow_id, raw_label, CASE WHEN raw_label = 'BENIGN' THEN 0 ELSE 1 END AS label
FROM {FIRST_DELIVERY}
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH f AS (SELECT flow_id, raw_label FROM {FIRST_DELIVERY}),
per AS (
  SELECT 'attack_type' AS level, raw_label AS value, count(*) AS n_flows FROM f
  WHERE raw_label IS NOT NULL GROUP BY raw_label
  UNION ALL
  SELECT 'label', CAST(CASE WHEN raw_label = 'BENIGN' THEN 0 ELSE 1 END AS VARCHAR), count(*) FROM f GROUP BY 2
)
SELECT level, value, n_flows, n_flows / sum(n_flows) OVER (PARTITION BY level) AS share FROM per
"""

NULLIFY_NON_FINITE_SQL = f"""
WITH {CLEAN_CTES.split('medians AS')[0].rstrip().rstrip(',')}
SELECT flow_id, label, {FEATURE_LIST} FROM labelled
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {CLEAN_CTES}
SELECT flow_id, label, {FEATURE_LIST} FROM clean
"""

DROP_DUPLICATE_ROWS_SQL = f"""
WITH {CLEAN_CTES}
SELECT min(flow_id) AS flow_id, label, {FEATURE_LIST} FROM clean GROUP BY label, {FEATURE_LIST}
"""

CLEANING_REPORT_SQL = f"""
WITH {CLEAN_CTES},
raw AS (SELECT * FROM flows)
SELECT
  (SELECT count(*) FROM raw) AS n_rows,
  (SELECT {' + '.join(f'count(*) FILTER (WHERE isinf({c}))' for c in FEATURES)} FROM raw) AS infinite_cells,
  (SELECT {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL OR NOT isfinite({c}))' for c in FEATURES)} FROM raw)
    AS missing_cells,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT label, {FEATURE_LIST} FROM clean))
    AS duplicates_removed,
  (SELECT count(*) FROM (SELECT DISTINCT label, {FEATURE_LIST} FROM clean)) AS n_rows_after
"""

# Seeded draw: first 15 hex digits of md5('<seed>:<tag>:<flow_id>') as a number, ties by flow_id.
_HASH = "('0x' || substr(md5('42:' || {tag} || ':' || CAST(flow_id AS VARCHAR)), 1, 15))::BIGINT"

CAP_PER_CLASS_SQL = f"""
WITH {CLEAN_CTES.split('medians AS')[0].rstrip().rstrip(',')},
raw AS (SELECT f.flow_id, l.label, {', '.join('f.' + c for c in FEATURES)} FROM flows f JOIN labelled l USING (flow_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY {_HASH.format(tag="'cap'")}, flow_id) AS rn FROM raw
)
SELECT flow_id, label, {FEATURE_LIST} FROM ranked WHERE rn <= 25000
"""

_PROCESSED = f"""
processed AS (SELECT min(flow_id) AS flow_id, label FROM clean GROUP BY label, {FEATURE_LIST}),
sizes AS (SELECT label, count(*) AS n_c FROM processed GROUP BY label),
total AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS t FROM sizes),
base AS (
  SELECT s.label, (t.t * s.n_c) // t.n AS q, (t.t * s.n_c) % t.n AS rem, t.t AS t
  FROM sizes s CROSS JOIN total t
),
quota AS (
  SELECT label, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                          <= t - sum(q) OVER () THEN 1 ELSE 0 END AS quota
  FROM base
),
split AS (
  SELECT p.flow_id, p.label,
    row_number() OVER (PARTITION BY p.label ORDER BY {_HASH.format(tag="'split'")}, p.flow_id) <= q.quota AS is_test
  FROM processed p JOIN quota q USING (label)
)"""

STRATIFIED_SPLIT_SQL = f"""
WITH {CLEAN_CTES},
{_PROCESSED}
SELECT flow_id, label, is_test FROM split
"""

BALANCED_WEIGHTS_SQL = f"""
WITH {CLEAN_CTES},
{_PROCESSED},
train AS (SELECT flow_id, label FROM split WHERE NOT is_test),
cls AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls)
SELECT t.flow_id, t.label, tot.n / (tot.k * c.n_c) AS weight
FROM train t JOIN cls c USING (label) CROSS JOIN tot
"""

FEATURE_NAMES = FEATURE_DISPLAY_NAMES
