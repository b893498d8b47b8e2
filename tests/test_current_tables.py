"""Jobs read the tables as they are at each call, and training repeats exactly."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from flowtriage.plans import preparation
from flowtriage.streaming import flow_ingest


def test_a_second_call_sees_new_flows(spark, data_dir, tmp_path):
    source = data_dir / "sf0.001" / "flow_records.parquet"
    flows = tmp_path / "flow_records.parquet"
    flows.mkdir()
    shutil.copy(source, flows / "part-0.parquet")
    before = preparation.impute_median(spark, str(tmp_path)).count()
    records = spark.read.parquet(str(source)).limit(100)
    records.selectExpr("flow_id + 9000000000000000000 % 1000003 + 7 as flow_id", *records.columns[1:]).write.mode("append").parquet(str(flows))
    spark.catalog.refreshByPath(str(flows))
    assert preparation.impute_median(spark, str(tmp_path)).count() > before


def test_a_late_re_send_is_stored_once(spark, data_dir, tmp_path):
    flows = spark.read.parquet(str(data_dir / "sf0.001" / "flow_records.parquet")).dropDuplicates(["flow_id"])
    store = str(tmp_path / "store")
    write = flow_ingest.make_batch_writer(store)
    (tmp_path / "store").mkdir()  # as a stop during the first write leaves it
    write(flows, 0)
    late = flows.orderBy("flow_id").limit(50).withColumn("ingested_at", F.expr("ingested_at + interval 40 days"))
    write(late, 1)
    write(late.withColumn("captured_at", F.expr("captured_at + interval 1 day")), 2)
    assert flow_ingest.read_store(spark, store).count() == flows.count()
