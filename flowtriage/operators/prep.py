"""Preparing raw flow records: one row per flow, binary label, cleaning and sampling.

Every operator takes and returns DataFrames.  Column pruning is deliberate:
``flows(records, cols)`` groups only the columns a query needs, so a query
that needs the label reads two Parquet columns, not twenty-seven.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtriage.functions import binary_label, finite_or_null, is_non_finite
from flowtriage.functions.columns import is_infinite
from flowtriage.operators.selection import draw_flag, exact_medians
from flowtriage.schema import DEFAULT_CAP, DEFAULT_SEED, DEFAULT_TEST_SIZE, FEATURES, FLOW_RECORD_SCHEMA
from flowtriage.session import stored

RECORD_COLUMNS = [f.name for f in FLOW_RECORD_SCHEMA.fields]


def flows(records: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``flow_id`` with the values of its earliest delivery.

    One shuffle keyed by ``flow_id``, sorted by ``ingested_at`` within each
    flow; Spark applies the first-row limit on the map side before the
    shuffle.  Only the wanted columns are read from the scan.
    """
    from pyspark.sql import Window

    cols = [c for c in (cols if cols is not None else RECORD_COLUMNS) if c != "flow_id"]
    keep = ["flow_id"] + (cols if "ingested_at" in cols else cols + ["ingested_at"])
    first = F.row_number().over(Window.partitionBy("flow_id").orderBy("ingested_at"))
    return records.select(*keep).withColumn("_rn", first).where(F.col("_rn") == 1).select("flow_id", *cols)


def dedup_flow_resends(records: DataFrame) -> DataFrame:
    """All flow_records columns, one row per flow, first delivery's ``ingested_at``."""
    return flows(records, RECORD_COLUMNS)


def binarize_label(records: DataFrame) -> DataFrame:
    """flow_id, raw_label as stored, label (0 only for exactly ``BENIGN``)."""
    return flows(records, ["raw_label"]).select("flow_id", "raw_label", binary_label("raw_label").alias("label"))


def class_distribution(records: DataFrame) -> DataFrame:
    """Flow counts and shares per raw attack name and per binary label."""
    f = flows(records, ["raw_label"])
    by_name = (
        f.where(F.col("raw_label").isNotNull())
        .groupBy(F.col("raw_label").alias("value"))
        .agg(F.count("*").alias("n_flows"))
        .withColumn("level", F.lit("attack_type"))
    )
    by_label = (
        f.groupBy(binary_label("raw_label").cast("string").alias("value"))
        .agg(F.count("*").alias("n_flows"))
        .withColumn("level", F.lit("label"))
    )
    both = by_name.unionByName(by_label)
    # The grouped table has one row per distinct label text: small and bounded.
    total = F.sum("n_flows").over(_level_window())
    return both.select("level", "value", "n_flows", (F.col("n_flows") / total).alias("share"))


def _level_window():
    from pyspark.sql import Window

    return Window.partitionBy("level")


def labelled_features(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """flow_id, label and the 19 features as double, as stored (non-finite kept)."""
    extra = extra or []
    f = flows(records, FEATURES + ["raw_label"] + extra)
    return f.select("flow_id", binary_label("raw_label").alias("label"),
                    *[F.col(c).cast("double").alias(c) for c in FEATURES], *extra)


def nullify_non_finite(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Turn +Infinity, -Infinity and NaN in the features into null; keep every finite value."""
    return df.select(*[finite_or_null(c).alias(c) if c in features else F.col(c) for c in df.columns])


def median_fill_values(df: DataFrame, features: list[str] = FEATURES) -> dict[str, float | None]:
    """Exact median of each feature over its finite values (None when it has none)."""
    finite = df.select(*[finite_or_null(c).alias(c) for c in features])
    return exact_medians(finite, features)


def approx_median_fill_values(df: DataFrame, features: list[str] = FEATURES,
                              accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate medians (rank error at most m / accuracy), one aggregate for all features."""
    finite = df.select(*[finite_or_null(c).alias(c) for c in features])
    row = finite.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in features]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in features}


def fill_missing(df: DataFrame, fill: dict[str, float | None], features: list[str] = FEATURES) -> DataFrame:
    """Replace null and non-finite feature values by the per-feature fill value (a literal)."""
    def filled(c):
        v = finite_or_null(c)
        return (F.coalesce(v, F.lit(fill[c])) if fill.get(c) is not None else v).alias(c)

    return df.select(*[filled(c) if c in features else F.col(c) for c in df.columns])


def impute_median(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Fill each missing or non-finite value with its feature's exact median over all rows."""
    return fill_missing(df, median_fill_values(df, features), features)


def approx_impute_median(df: DataFrame, features: list[str] = FEATURES, accuracy: int = 10000) -> DataFrame:
    """As ``impute_median`` with approximate medians, for tables too large for exact ones."""
    return fill_missing(df, approx_median_fill_values(df, features, accuracy), features)


def clean_flows(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """flow_id, label and the 19 features, non-finite values filled with exact medians.

    The one-row-per-flow table is written once, since the median passes and the
    final fill all read it; the flows are shuffled once per call.
    """
    return impute_median(stored(labelled_features(records, extra), "flows"))


def cleaning_report(records: DataFrame) -> DataFrame:
    """Infinite cells, missing cells (infinite included) and duplicates removed by cleaning."""
    raw = stored(labelled_features(records), "flows")
    counts = raw.agg(
        F.count("*").alias("n_rows"),
        sum((F.count_if(F.coalesce(is_infinite(c), F.lit(False))) for c in FEATURES), F.lit(0)).alias("infinite_cells"),
        sum((F.count_if(F.col(c).isNull() | F.coalesce(is_non_finite(c), F.lit(False))) for c in FEATURES),
            F.lit(0)).alias("missing_cells"),
    )
    clean = impute_median(raw)
    distinct = clean.groupBy("label", *FEATURES).agg(F.lit(1).alias("_one")).agg(F.count("*").alias("n_distinct"))
    return counts.crossJoin(distinct).select(
        F.col("n_rows").cast("long"),
        F.col("infinite_cells").cast("long"),
        F.col("missing_cells").cast("long"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("duplicates_removed"),
        F.col("n_distinct").cast("long").alias("n_rows_after"),
    )


def drop_duplicate_rows(df: DataFrame, features: list[str] = FEATURES, id_col: str = "flow_id") -> DataFrame:
    """Keep the smallest id of each group of rows equal in all features and the label.

    A hash aggregate keyed by the row content; map-side combining collapses a
    heavily repeated row before the shuffle.
    """
    kept = df.groupBy("label", *features).agg(F.min(id_col).alias(id_col))
    return kept.select(id_col, "label", *features)


def cap_per_class(df: DataFrame, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED,
                  label_col: str = "label", id_col: str = "flow_id") -> DataFrame:
    """Exactly ``min(class size, cap)`` rows per label, uniform without replacement, seeded."""
    df = stored(df, "drawn-from")
    sizes = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    quotas = {lab: min(n, cap) for lab, n in sizes.items()}
    return df.where(draw_flag(df, id_col, label_col, quotas, seed, "cap"))


def test_quotas(sizes: dict, test_size: float = DEFAULT_TEST_SIZE) -> dict:
    """Test rows per class: ceil(test_size x n) shared in proportion, largest remainders first."""
    n = sum(sizes.values())
    if n == 0:
        return {}
    total = math.ceil(test_size * n)
    base = {c: (total * s) // n for c, s in sizes.items()}
    rem = {c: (total * s) % n for c, s in sizes.items()}
    left = total - sum(base.values())
    for c in sorted(sizes, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED,
                     label_col: str = "label", id_col: str = "flow_id") -> DataFrame:
    """Adds ``is_test``: a stratified, seeded hold-out of ceil(test_size x n) rows."""
    df = stored(df, "drawn-from")
    sizes = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    quotas = test_quotas(sizes, test_size)
    return df.withColumn("is_test", draw_flag(df, id_col, label_col, quotas, seed, "split"))


def balanced_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Adds ``weight`` = n / (classes x class size); computed from per-class counts."""
    sizes = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    k = len(sizes)
    w = F.lit(None).cast("double")
    for lab, s in sizes.items():
        w = F.when(F.col(label_col).eqNullSafe(F.lit(lab)), F.lit(n / (k * s))).otherwise(w)
    return df.withColumn("weight", w)
