"""Resuming a triage run: the latest run is found, and finished stages are reused."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from flowtriage.plans import drift, stages


def test_latest_run_is_found_per_table_folder(spark):
    stages._record_run(spark, "/tables/a", "/runs/first")
    stages._record_run(spark, "/tables/a", "/runs/second")
    stages._record_run(spark, "/tables/b", "/runs/other")
    assert stages._latest_run(spark, "/tables/a") in {"/runs/first", "/runs/second"}
    assert stages._latest_run(spark, "/tables/b") == "/runs/other"
    assert stages._latest_run(spark, "/tables/none") is None


def test_resume_reuses_finished_stages(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for stage in stages.STAGES:
        spark.createDataFrame([(stage,)], "stage string").write.json(f"{out}/{stage}/_done")
    report = {r.stage: r.status for r in stages.run_triage(spark, "/unused", out, resume=True).collect()}
    assert report == {s: "reused" for s in stages.STAGES}


def test_a_failing_stage_stops_the_run(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = stages.run_triage(spark, "/no/such/tables", out).collect()
    assert report[0].status.startswith("failed")
    assert all(r.status == "not run" for r in report[1:])


SMALL = dict(trees=8, depth=4)


def test_a_stopped_run_goes_on_from_stored_outputs(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "run")
    for stage in ("ingest", "train", "explain"):
        stages._run_stage(spark, base, stage, out, SMALL)
    report = {r.stage: r.status for r in stages.run_triage(spark, "/no/such/tables", out, resume=True, params=SMALL).collect()}
    assert report == {s: "reused" if s in ("ingest", "train", "explain") else "done" for s in stages.STAGES}
    figures = {r.figure: r for r in stages.compare_record(spark, out).collect()}
    assert len(figures) == 8 and all(r.agrees for r in figures.values())
    processed = spark.read.parquet(f"{out}/ingest/processed").count()
    routes = sum(figures[r].recorded for r in ("auto_escalate", "auto_close", "human_review"))
    assert figures["total_decisions_logged"].recorded == routes == math.ceil(0.2 * processed)
    assert spark.read.parquet(f"{out}/audit/decision_log").count() == routes


def test_a_record_of_other_rows_does_not_agree(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "run")
    assert all(r.agrees for r in stages.audit_current_run(spark, base, out, SMALL).collect())
    routed = spark.read.parquet(f"{out}/route/routed")
    stages.audit.store_routed(routed.drop("routing_decision").limit(7), f"{out}/other")
    spark.read.parquet(f"{out}/other/routed").write.mode("overwrite").parquet(f"{out}/route/routed")
    wrong = {r.figure for r in stages.compare_record(spark, out).collect() if not r.agrees}
    assert "total_decisions_logged" in wrong and "latest_recall" not in wrong


def test_an_audited_run_names_the_stage_that_failed(spark, tmp_path):
    with pytest.raises(RuntimeError, match="stage ingest failed"):
        stages.audit_current_run(spark, "/no/such/tables", str(tmp_path))


def test_backtest_trains_on_earlier_flows_only(spark, data_dir, tmp_path):
    rows = drift.retraining_backtest(spark, str(data_dir / "sf0.001"), str(tmp_path), SMALL).collect()
    flows = spark.read.parquet(str(data_dir / "sf0.001" / "flow_records.parquet")).dropDuplicates(["flow_id"]).select("captured_at").collect()
    first = min(r.captured_at for r in flows).date()
    weeks = Counter((r.captured_at.date() - first).days // 7 for r in flows)
    assert [((r.week_start - first).days // 7, r.n_train, r.n_test) for r in rows] == [
        (w, sum(weeks[i] for i in range(w)), weeks[w]) for w in sorted(weeks) if w]
    assert all(r.retrained_accuracy >= 0.85 and 0 <= r.active_recall <= 1 for r in rows)
