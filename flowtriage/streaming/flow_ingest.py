"""Streaming ingestion of flow records into the flow store, re-deliveries dropped.

Each micro-batch collapses its own copies of a flow to the earliest
delivery, then drops flows the store already holds.  That check reads only the
store's flow ids, but all of them: a re-send may come at any time and differ
from the first copy in every other column.  A batch writes its own folder
``batch_id=N``, replaced if the batch is re-run after a failure, so a restart
from the checkpoint neither loses nor repeats flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtriage.functions import binary_label, finite_or_null
from flowtriage.schema import FEATURES, FLOW_RECORD_SCHEMA
from flowtriage.session import work_dir
from flowtriage.sources.tables import table_path
from flowtriage.streaming.common import path_exists, read_stream, run_available

STORE_COLUMNS = ["flow_id", "sensor_id", "captured_at", "ingested_at", "label", *FEATURES]


def _first_deliveries(batch: DataFrame) -> DataFrame:
    """One row per flow, even if copies disagree in other columns."""
    rest = [c for c in batch.columns if c != "ingested_at"]
    return batch.groupBy("flow_id").agg(F.min(F.struct("ingested_at", *rest)).alias("first")).select("first.*")


def _to_store_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "flow_id", "sensor_id", "captured_at", "ingested_at", binary_label("raw_label").alias("label"),
        *[finite_or_null(c).alias(c) for c in FEATURES],
    )


def make_batch_writer(store: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = _to_store_rows(_first_deliveries(batch)).withColumn("capture_date", F.to_date("captured_at"))
        if path_exists(spark, store):
            # The schema is given, since a stop during the first write leaves a folder without files.
            schema = T.StructType([*firsts.schema.fields, T.StructField("batch_id", T.IntegerType())])
            seen = spark.read.schema(schema).option("basePath", store).parquet(store).where(F.col("batch_id") < batch_id)
            firsts = firsts.join(seen.select("flow_id"), "flow_id", "left_anti")
        firsts.write.mode("overwrite").partitionBy("capture_date").parquet(f"{store}/batch_id={batch_id}")

    return write_batch


def start_flow_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                      max_files: int | None = None):
    stream = read_stream(spark, source, FLOW_RECORD_SCHEMA, max_files)
    writer = stream.writeStream.foreachBatch(make_batch_writer(store))
    return run_available(writer, checkpoint)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.option("basePath", store).parquet(store).select(*STORE_COLUMNS)


def stream_flow_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the ingestion stream over ``flow_records`` and return the flow store."""
    out = out or work_dir(spark, "flow-stream")
    start_flow_ingest(spark, table_path(base, "flow_records"), f"{out}/store", f"{out}/checkpoint")
    return read_store(spark, f"{out}/store")
