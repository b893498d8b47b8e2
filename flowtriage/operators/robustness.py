"""Stress tests of a forest: evasion toward benign averages and label poisoning.

Scenario parameters (intensities, fractions) are tiny literal tables joined
by broadcast, so every scenario is evaluated in the same scan of the flows
instead of one pass per scenario.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even
from flowtriage.operators.selection import seeded_cutoffs, drawn
from flowtriage.schema import DEFAULT_SEED, EVASION_INTENSITIES, POISON_FRACTIONS


def class_centroid(clean: DataFrame, targets: list[tuple[str, str, int]], label: int = 0) -> DataFrame:
    """(feature, rank, benign_mean) for each target (display name, column, rank)."""
    agg = clean.where(F.col("label") == label).agg(
        *[F.avg(F.col(col)).alias(f"m{i}") for i, (_, col, _) in enumerate(targets)]
    )
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(rank).cast("int").alias("rank"),
                 F.col(f"m{i}").cast("double").alias("benign_mean"))
        for i, (name, _, rank) in enumerate(targets)
    ])))


def centroid_values(centroid: DataFrame, targets: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """Per-feature means keyed by column name (one small row per target)."""
    by_name = {r["feature"]: r["benign_mean"] for r in centroid.collect()}
    return {col: by_name.get(name) for name, col, _ in targets}


def caught_positives(scored: DataFrame) -> DataFrame:
    return scored.where((F.col("true_label") == 1) & (F.col("predicted_label") == 1))


def intensity_table(spark, intensities=EVASION_INTENSITIES) -> DataFrame:
    return spark.createDataFrame([(float(t),) for t in intensities], "intensity double")


def blend_toward(df: DataFrame, centroid: dict[str, float | None], intensities: DataFrame,
                 features: list[str]) -> DataFrame:
    """One row per (intensity, row): each target feature x becomes x (1 - t) + c t."""
    t = F.col("intensity")
    # The intensity table is a short parameter list.
    crossed = df.crossJoin(F.broadcast(intensities))
    out = []
    for c in df.columns:
        if c in centroid and c in features:
            out.append((F.col(c) * (F.lit(1.0) - t) + F.lit(centroid[c]).cast("double") * t).alias(c))
        else:
            out.append(F.col(c))
    return crossed.select("intensity", *out)


def evasion_summary(blended_scored: DataFrame, intensities: DataFrame) -> DataFrame:
    """Per intensity: rows tested, rows that now score benign, evasion rate, mean scores."""
    agg = blended_scored.groupBy("intensity").agg(
        F.count("*").alias("malicious_samples_tested"),
        F.count_if(F.col("predicted_label") == 0).alias("samples_that_evaded"),
        F.avg("score_before").alias("b"),
        F.avg("threat_score").alias("a"),
    )
    return F.broadcast(intensities).join(agg, "intensity", "left").select(
        "intensity",
        F.coalesce("malicious_samples_tested", F.lit(0)).cast("long").alias("malicious_samples_tested"),
        F.coalesce("samples_that_evaded", F.lit(0)).cast("long").alias("samples_that_evaded"),
        round_half_even(F.try_divide(F.col("samples_that_evaded").cast("double"), F.col("malicious_samples_tested")),
                        3).alias("evasion_rate"),
        round_half_even(F.col("b"), 3).alias("avg_threat_score_before"),
        round_half_even(F.col("a"), 3).alias("avg_threat_score_after"),
    )


def evasion_by_attack_type(blended_scored: DataFrame) -> DataFrame:
    agg = blended_scored.groupBy("intensity", F.col("raw_label").alias("attack_type")).agg(
        F.count("*").alias("n_tested"), F.count_if(F.col("predicted_label") == 0).alias("n_evaded")
    )
    return agg.select("intensity", "attack_type", F.col("n_tested").cast("long"), F.col("n_evaded").cast("long"),
                      (F.col("n_evaded") / F.col("n_tested")).alias("evasion_rate"))


def flip_counts(n: int, fractions=POISON_FRACTIONS) -> dict[float, int]:
    """k = floor(f x n) in double arithmetic (0.29 x 100 gives 28)."""
    return {float(f): int(math.floor(float(f) * n)) for f in fractions}


def flip_labels(train: DataFrame, fractions=POISON_FRACTIONS, seed: int = DEFAULT_SEED,
                id_col: str = "flow_id") -> DataFrame:
    """One row per (fraction, training row): exactly floor(f n) labels flipped per fraction.

    Draws for different fractions are independent (the hash is salted with
    the fraction) and uniform over both classes.
    """
    draws = F.array(*[F.struct(F.lit(f).alias("poison_fraction"), flipped.alias("flipped"))
                      for f, _, flipped in flip_predicates(train, fractions, seed, id_col)])
    return train.select(id_col, F.col("label").cast("int").alias("label"), F.inline(draws)).select(
        "poison_fraction", id_col, "label",
        F.when(F.col("flipped"), 1 - F.col("label")).otherwise(F.col("label")).cast("int").alias("poisoned_label"),
        "flipped",
    )


def flip_predicates(train: DataFrame, fractions=POISON_FRACTIONS, seed: int = DEFAULT_SEED,
                    id_col: str = "flow_id") -> list[tuple[float, int, Column]]:
    """Per fraction, ascending: the fraction, its number of flips, and whether a row's label flips."""
    out, everyone = [], F.lit(0)
    for fraction, k in sorted(flip_counts(train.count(), fractions).items()):
        tag = f"poison:{fraction}"
        cutoff = seeded_cutoffs(train, id_col, everyone, {0: k}, seed, tag)
        out.append((fraction, k, drawn(everyone, cutoff, id_col, seed, tag)))
    return out
