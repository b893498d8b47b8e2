"""Jobs that turn raw flow records into clean, labelled, sampled training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.operators import prep
from flowtriage.plans.context import Inputs
from flowtriage.schema import DEFAULT_CAP, DEFAULT_SEED, FEATURES
from flowtriage.session import work_dir


def dedup_flow_resends(spark: SparkSession, base: str) -> DataFrame:
    """One row per flow_id with every column, keeping the first delivery's ingest time."""
    return prep.dedup_flow_resends(Inputs(spark, base).records)


def binarize_label(spark: SparkSession, base: str) -> DataFrame:
    """flow_id, raw_label, and label: 0 only for the exact text ``BENIGN``."""
    return prep.binarize_label(Inputs(spark, base).records)


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Flow count and share per raw attack name and per binary label."""
    return prep.class_distribution(Inputs(spark, base).records)


def cap_per_class(spark: SparkSession, base: str, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``cap`` flows per binary class, uniform without replacement, repeatable."""
    return prep.cap_per_class(prep.labelled_features(Inputs(spark, base).records), cap, seed)


def nullify_non_finite(spark: SparkSession, base: str) -> DataFrame:
    """Flows with label and features as double, NaN and infinities turned to null."""
    return prep.nullify_non_finite(prep.labelled_features(Inputs(spark, base).records))


def cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """Infinite cells, missing cells and duplicates removed when flows are cleaned."""
    return prep.cleaning_report(Inputs(spark, base).records)


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Clean flows: missing and non-finite values filled with each feature's exact median."""
    return Inputs(spark, base).clean()


def approx_impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Clean flows with approximate medians as fill values (one aggregate, bounded memory)."""
    return prep.approx_impute_median(prep.labelled_features(Inputs(spark, base).records))


def drop_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Processed flows: clean flows with exact duplicates (features and label) removed."""
    return prep.drop_duplicate_rows(Inputs(spark, base).clean())


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """flow_id, label, is_test: a stratified, seeded 20% hold-out of processed flows."""
    return Inputs(spark, base).split().select("flow_id", "label", "is_test")


def balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    """flow_id, label, weight for every training row: n / (classes x class size)."""
    train = Inputs(spark, base).split().where(~F.col("is_test"))
    return prep.balanced_weights(train).select("flow_id", "label", "weight")


def ingest_flows(spark: SparkSession, base: str, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED,
                 out: str | None = None) -> DataFrame:
    """Stage one: raw records to the processed table (label, cap, clean, median fill, dedup).

    The processed table is written to ``out`` (overwriting; a fresh folder in
    the shared checkpoint location by default) with a one-row cleaning report.
    """
    inp = Inputs(spark, base)
    out = out or work_dir(spark, "ingest")
    drawn = prep.cap_per_class(prep.labelled_features(inp.records), cap, seed)
    processed = prep.drop_duplicate_rows(prep.impute_median(drawn))
    report = ingest_report(drawn, processed)
    processed.write.mode("overwrite").parquet(f"{out}/processed")
    report.write.mode("overwrite").json(f"{out}/cleaning_report")
    return spark.read.parquet(f"{out}/processed")


def ingest_report(drawn: DataFrame, processed: DataFrame) -> DataFrame:
    """Infinite cells converted, missing cells filled and duplicates removed during ingestion."""
    from flowtriage.functions.columns import is_infinite, is_non_finite

    counts = drawn.agg(
        F.count("*").alias("n_rows"),
        sum((F.count_if(F.coalesce(is_infinite(c), F.lit(False))) for c in FEATURES), F.lit(0)).alias(
            "infinite_cells"),
        sum((F.count_if(F.col(c).isNull() | F.coalesce(is_non_finite(c), F.lit(False))) for c in FEATURES),
            F.lit(0)).alias("missing_cells"),
    )
    after = processed.agg(F.count("*").alias("n_rows_after"))
    return counts.crossJoin(after).withColumn("duplicates_removed", F.col("n_rows") - F.col("n_rows_after"))
