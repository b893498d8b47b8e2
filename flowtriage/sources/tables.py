"""Readers for the triage tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("flow_records", "flow_csv_lines", "alert_scores", "analyst_verdicts", "model_registry", "model_nodes", "run_reports")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))


def flow_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_records")


def alert_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_scores")


def analyst_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "analyst_verdicts")


def model_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_registry")


def model_nodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_nodes")


RUN_REPORT_SCHEMA = (
    "report_id bigint, kind string, model_version string, generated_at timestamp, body string"
)


def run_reports(spark: SparkSession, base: str) -> DataFrame:
    """Saved run reports; when none were saved yet, an empty table (no rows, no error)."""
    path = table_path(base, "run_reports")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], RUN_REPORT_SCHEMA)
    return spark.read.parquet(path)


def flow_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flow_csv_lines")
