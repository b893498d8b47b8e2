"""Streaming count of scoring decisions per hour of scoring time and route.

Every decision counts once, however late it is delivered, so no watermark may
drop it.  Instead of keeping all decisions in the stream's state, each
micro-batch adds its new ones to a stored table: copies within the batch
collapse, and decisions that earlier batches stored are left out.  The batch's
counts go beside them; a count is the sum over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions import route
from flowtriage.schema import ALERT_SCORE_SCHEMA
from flowtriage.session import work_dir
from flowtriage.sources.tables import table_path
from flowtriage.streaming.common import read_stream, run_available

DECISION = "alert_id long, scored_at timestamp, routing_decision string"
COUNT = "window_start timestamp, routing_decision string, n_decisions long"


def make_count_writer(sink: str):
    """Write a batch's new decisions, then their counts, each to a folder of the batch (replaced if it is re-run)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, mine = batch.sparkSession, f"{sink}/decisions/batch_id={batch_id}"
        new = batch.groupBy("alert_id", "scored_at").agg(F.min(F.struct("received_at", "threat_score")).alias("first")).select(
            "alert_id", "scored_at", route("first.threat_score").alias("routing_decision"))
        if batch_id:
            first, last = batch.agg(F.min("scored_at"), F.max("scored_at")).first()
            seen = spark.read.schema(f"{DECISION}, batch_id int").parquet(f"{sink}/decisions").where(
                (F.col("batch_id") < batch_id) & F.col("scored_at").between(F.lit(first), F.lit(last)))
            new = new.join(seen.select("alert_id", "scored_at"), ["alert_id", "scored_at"], "left_anti")
        new.write.mode("overwrite").parquet(mine)
        counts = spark.read.schema(DECISION).parquet(mine).groupBy(
            F.date_trunc("hour", "scored_at").alias("window_start"), "routing_decision").agg(F.count("*").alias("n_decisions"))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")

    return write_batch


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Decisions per hour and route over all batches."""
    return spark.read.schema(COUNT).parquet(f"{sink}/counts").groupBy("window_start", "routing_decision").agg(
        F.sum("n_decisions").alias("n_decisions"))


def stream_hourly_route_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the hourly count stream over the feed and return the current counts."""
    out = out or work_dir(spark, "hourly-stream")
    stream = read_stream(spark, table_path(base, "alert_scores"), ALERT_SCORE_SCHEMA)
    run_available(stream.writeStream.foreachBatch(make_count_writer(f"{out}/sink")), f"{out}/checkpoint")
    return current_counts(spark, f"{out}/sink")
