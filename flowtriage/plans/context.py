"""Inputs shared by the triage jobs: tables below one base folder, loaded lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.operators import importance, prep
from flowtriage.schema import FEATURES, N_TARGET_FEATURES, column_name
from flowtriage.session import configure
from flowtriage.sources import tables
from flowtriage.sources.models import Forest, active_version, load_forests


class Inputs:
    """The triage tables of one deployment (``<base>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base

    @cached_property
    def records(self) -> DataFrame:
        return tables.flow_records(self.spark, self.base)

    @cached_property
    def alerts(self) -> DataFrame:
        return tables.alert_scores(self.spark, self.base)

    @cached_property
    def verdicts(self) -> DataFrame:
        return tables.analyst_verdicts(self.spark, self.base)

    @cached_property
    def registry(self) -> DataFrame:
        return tables.model_registry(self.spark, self.base)

    @cached_property
    def nodes(self) -> DataFrame:
        return tables.model_nodes(self.spark, self.base)

    @cached_property
    def reports(self) -> DataFrame:
        return tables.run_reports(self.spark, self.base)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return tables.flow_csv_lines(self.spark, self.base)

    @cached_property
    def forests(self) -> dict[str, Forest]:
        """Every registered model's forest; models without node rows have none."""
        return load_forests(self.nodes, self.registry)

    def forest(self, version: str) -> Forest:
        """One model's forest; other models' node tables aren't read, so they can't stop it."""
        forests = load_forests(self.nodes, self.registry, [version])
        if version not in forests:
            raise ValueError(f"model {version} has no node rows")
        return forests[version]

    @cached_property
    def active_version(self) -> str:
        return active_version(self.registry)

    @cached_property
    def active(self) -> Forest:
        return self.forest(self.active_version)

    def clean(self, extra: list[str] | None = None) -> DataFrame:
        """Clean flows: one row per flow, label, features with exact-median fills."""
        return prep.clean_flows(self.records, extra) if extra else self._clean

    @cached_property
    def _clean(self) -> DataFrame:
        # Jobs that use the clean flows more than once write them and search their medians once.
        return prep.clean_flows(self.records)

    def split(self) -> DataFrame:
        """Processed flows (clean flows, each distinct one once) with ``is_test``, the hold-out flag."""
        return prep.stratified_split(prep.drop_duplicate_rows(self.clean()))

    @cached_property
    def importances(self) -> DataFrame:
        return importance.feature_importances(self.nodes, self.registry)

    def targets(self, version: str | None = None, n: int = N_TARGET_FEATURES) -> list[tuple[str, str, int]]:
        """(display name, column, rank) of a model's n most important features (small)."""
        version = version or self.active_version
        rows = (
            importance.top_features(self.importances, n)
            .where(F.col("model_version") == version)
            .orderBy("rank").collect()
        )
        return [(r["feature"], column_name(r["feature"]), int(r["rank"])) for r in rows]


FEATURE_COLUMNS = FEATURES
