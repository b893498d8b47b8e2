"""Streaming routing of the score feed into a sink keyed by alert_id.

Each micro-batch is reduced to its latest score per alert, routed, and written to the
sink as folder ``batch_id=N`` (replaced if it is re-run).  The keyed view takes, per alert,
the row with the greatest ``scored_at`` over all batches, so a late row with an older score
never replaces a newer one, exact repeats change nothing, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import route
from flowtriage.schema import ALERT_SCORE_SCHEMA
from flowtriage.session import work_dir
from flowtriage.sources.tables import table_path
from flowtriage.streaming.common import read_stream, run_available

ROW = ["flow_id", "model_version", "scored_at", "threat_score"]


def latest_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per alert, its row with the greatest ``scored_at``."""
    latest = rows.groupBy("alert_id").agg(F.max_by(F.struct(*cols), "scored_at").alias("r"))
    return latest.select("alert_id", *[F.col("r")[c].alias(c) for c in cols])


def make_upsert_writer(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_rows(batch, ROW).withColumn("routing_decision", route("threat_score")).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}")

    return write_batch


def keyed_view(spark: SparkSession, sink: str) -> DataFrame:
    """The sink as a table keyed by alert_id: each alert's latest score and its route."""
    return latest_rows(spark.read.parquet(sink), [*ROW, "routing_decision"])


def stream_route_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route the feed as a stream and return the keyed sink's current rows."""
    out = out or work_dir(spark, "route-stream")
    stream = read_stream(spark, table_path(base, "alert_scores"), ALERT_SCORE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(make_upsert_writer(f"{out}/sink")), f"{out}/checkpoint")
    return keyed_view(spark, f"{out}/sink")
