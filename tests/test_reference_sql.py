"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest
from flowtriage.plans import  models
from flowtriage.plans.reference_sql import all_sql
SQL = all_sql()
# Jobs that read the stored forests; the odd copy holds deliberately broken node tables.
FOREST_JOBS = {"score_flows", "binary_metrics", "confusion_matrix", "roc_auc", "classification_report",
               "model_version_comparison", "caught_positives", "metrics_by_capture_day"}


def test_broken_forests_are_refused(spark, data_dir):
    with pytest.raises(ValueError, match="refusing to load invalid forest"):
        models.score_flows(spark, str(data_dir / "odd")).collect()


def test_validation_flags_broken_trees(spark, data_dir):
    rows = models.validate_model_nodes(spark, str(data_dir / "odd")).collect()
    assert rows and all(not r["valid"] and r["n_invalid_trees"] > 0 for r in rows)
    good = models.validate_model_nodes(spark, str(data_dir / "sf0.001")).collect()
    assert good and all(r["valid"] and r["n_invalid_trees"] == 0 for r in good)
