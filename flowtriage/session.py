"""Session helpers: settings the jobs rely on and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs assume (UTC, adaptive execution)."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job state and stage outputs.

    This is the cluster's ``spark.checkpoint.dir``.  When a session leaves it
    unset, a folder below the session's warehouse location is used instead
    (shared storage as well) and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            path = f"{warehouse}/_flowtriage_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/flowtriage/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder, and read back.

    Later passes read the written rows, so each call works on the tables as they
    are now and a lost executor costs one task, not the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
