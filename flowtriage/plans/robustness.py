"""Jobs that attack the model: evasion toward benign averages and label poisoning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.functions.columns import seeded_hash
from flowtriage.operators import metrics, prep, robustness, scoring, single_feature, training
from flowtriage.plans.context import Inputs
from flowtriage.schema import DEFAULT_SEED, EVASION_INTENSITIES, FEATURE_DISPLAY_NAMES, FEATURES, POISON_FRACTIONS
from flowtriage.session import stored, work_dir
from flowtriage.sources.models import Forest, forests_from_rows, invalid_models

FOREST_PARAMS = dict(trees=200, depth=8, min_leaf=5, features_per_split=4, seed=DEFAULT_SEED)


def _centroid(inp: Inputs, clean: DataFrame):
    targets = inp.targets()
    cen = robustness.class_centroid(clean, targets)
    return targets, cen


def class_centroid(spark: SparkSession, base: str) -> DataFrame:
    """Benign mean of each of the active model's ten most important features."""
    inp = Inputs(spark, base)
    return _centroid(inp, inp.clean())[1]


def caught_positives(spark: SparkSession, base: str) -> DataFrame:
    """Malicious clean flows the active model already flags."""
    inp = Inputs(spark, base)
    scored = scoring.score(inp.clean(), inp.active)
    return robustness.caught_positives(scored).select("flow_id", "threat_score")


def _blended(inp: Inputs, intensities=EVASION_INTENSITIES, extra: list[str] | None = None):
    clean = inp.clean(extra)
    targets, cen = _centroid(inp, clean)
    centroid = robustness.centroid_values(cen, targets)
    scored = scoring.score(clean, inp.active)
    # Written once: every intensity starts from these rows, and the plan of the sweep starts here.
    caught = stored(robustness.caught_positives(scored).select(
        "flow_id", *FEATURES, F.col("threat_score").alias("score_before"), *(extra or [])), "caught")
    itab = robustness.intensity_table(inp.spark, intensities)
    blended = robustness.blend_toward(caught, centroid, itab, [c for _, c, _ in targets])
    return blended, itab


def blend_toward(spark: SparkSession, base: str) -> DataFrame:
    """Caught malicious flows moved toward the benign centroid at each intensity."""
    blended, _ = _blended(Inputs(spark, base))
    return blended.select("intensity", "flow_id", *FEATURES)


def evasion_sweep(spark: SparkSession, base: str, intensities=EVASION_INTENSITIES) -> DataFrame:
    """Per intensity: caught flows tested, how many now evade, rate and mean scores."""
    return sweep_evasion(Inputs(spark, base), intensities)


def sweep_evasion(inp: Inputs, intensities=EVASION_INTENSITIES) -> DataFrame:
    blended, itab = _blended(inp, intensities)
    return robustness.evasion_summary(scoring.score(blended, inp.active, label_col=None), itab)


def evasion_by_attack_type(spark: SparkSession, base: str) -> DataFrame:
    """Evasion counts per intensity and raw attack name."""
    inp = Inputs(spark, base)
    blended, _ = _blended(inp, extra=["raw_label"])
    return robustness.evasion_by_attack_type(scoring.score(blended, inp.active, label_col=None))


def single_feature_evasion(spark: SparkSession, base: str) -> DataFrame:
    """Per feature, the caught flows that could evade the active model by changing it alone, to any value."""
    inp = Inputs(spark, base)
    # Written once, so that the search runs on the caught flows only and each flow is scored once.
    caught = stored(robustness.caught_positives(scoring.score(inp.clean(), inp.active)).select("threat_score", *FEATURES), "caught")
    return single_feature.single_feature_evasion(caught, inp.active)


def flip_labels(spark: SparkSession, base: str, fractions=POISON_FRACTIONS) -> DataFrame:
    """Training labels flipped per poisoning fraction: exactly floor(f n) per fraction."""
    inp = Inputs(spark, base)
    train = inp.split().where(~F.col("is_test")).select("flow_id", "label")
    return robustness.flip_labels(train, fractions)


def fit_to_node_table(spark, train: DataFrame, path: str, params: dict | None = None) -> DataFrame:
    """Fit the weighted forest on ``train`` (label, weight, features), save it and return its node table."""
    training.save_forest(training.fit_forest(train, **(params or FOREST_PARAMS)), path)
    return training.node_table(spark, path)


def fit_together(train: DataFrame, label_cols: list[str], out: str, params: dict | None = None) -> dict[str, Forest]:
    """One balanced forest per label column of ``train``, each saved below ``out`` under its column's name."""
    if not label_cols:
        return {}
    for name, nodes in zip(label_cols, training.fit_forests(train, label_cols, **(params or FOREST_PARAMS))):
        training.save_forest(nodes, f"{out}/{name}")
    return {name: forest_of(training.node_table(train.sparkSession, f"{out}/{name}")) for name in label_cols}


def forest_of(nodes: DataFrame, version: str = "trained"):
    rows = nodes.withColumn("model_version", F.lit(version)).collect()
    n_trees = len({r["tree_id"] for r in rows})
    bad = invalid_models(rows, {version: n_trees})
    if bad:
        raise ValueError("the fitted forest is not a valid set of binary trees")
    return forests_from_rows(rows, {version: FEATURE_DISPLAY_NAMES})[version]


def train_forest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the class-weighted forest on the training rows; return and save its node table."""
    inp = Inputs(spark, base)
    split = stored(inp.split(), "split")
    train = prep.balanced_weights(split.where(~F.col("is_test")))
    path = out or work_dir(spark, "forest")
    return fit_to_node_table(spark, train, path)


def poisoning_sweep(spark: SparkSession, base: str, fractions=POISON_FRACTIONS, out: str | None = None,
                    params: dict | None = None) -> DataFrame:
    """Retrain per poisoning fraction and measure accuracy, recall and precision on clean test rows."""
    split = stored(Inputs(spark, base).split(), "split")
    return sweep_poisoning(split, out or work_dir(spark, "poisoning"), fractions, params)


def sweep_poisoning(split: DataFrame, out: str, fractions=POISON_FRACTIONS, params: dict | None = None,
                    clean_forest: Forest | None = None) -> DataFrame:
    """The poisoning sweep over a stored split; forests are saved below ``out``.

    ``clean_forest``, fitted on the unchanged labels, stands in for fractions that flip none.
    """
    train, test = (split.where(c).drop("is_test") for c in (~F.col("is_test"), F.col("is_test")))
    flips = robustness.flip_predicates(train, fractions)
    labels = {f"fraction-{i}": F.when(flipped, 1 - F.col("label")).otherwise(F.col("label"))
              for i, (_, k, flipped) in enumerate(flips) if k or clean_forest is None}
    forests = fit_together(train.withColumns(labels), list(labels), out, params)
    rows = []
    for i, (fraction, k, _) in enumerate(flips):
        m = metrics.binary_metrics(scoring.score(test, forests.get(f"fraction-{i}", clean_forest)), rounded=3).first()
        rows.append((fraction, k, m["accuracy"], m["recall_malicious"], m["precision_malicious"]))
    return split.sparkSession.createDataFrame(
        rows, "poison_fraction double, n_labels_flipped long, accuracy double, recall_malicious double, "
              "precision_malicious double")


#: Forests that look for wrong labels need a verdict per row, not a fine score.
SCREENING_PARAMS = {**FOREST_PARAMS, "trees": 50}
DEFENCE = ("poison_fraction double, n_train long, n_labels_flipped long, n_removed long, n_flipped_removed long, accuracy double, "
           "recall_malicious double, precision_malicious double")


def doubtful_labels(train: DataFrame, label_cols: list[str], out: str, params: dict | None = None, folds: int = 3) -> DataFrame:
    """Adds ``<label>-doubtful`` per label column: whether the label contradicts a forest fitted without the row.

    Each row is judged by the forest of the other folds, so a wrong label can't vouch for
    itself.  The forests are saved below ``out``.
    """
    fold = seeded_hash(DEFAULT_SEED, "fold", "flow_id") % folds
    others = {f"{c}-fold-{k}": F.when(fold != k, F.col(c)) for c in label_cols for k in range(folds)}
    forests = fit_together(train.withColumns(others), list(others), out, params or SCREENING_PARAMS)
    judged = None
    for k in range(folds):
        part = train.where(fold == k)
        verdicts = {f"{c}-doubtful": scoring.predicted_label(scoring.score_column(part, forests[f"{c}-fold-{k}"])) != F.col(c) for c in label_cols}
        part = part.withColumns(verdicts)
        judged = part if judged is None else judged.unionByName(part)
    return judged


def poisoning_defence(spark: SparkSession, base: str, fractions=POISON_FRACTIONS, out: str | None = None,
                      params: dict | None = None) -> DataFrame:
    """Per poisoning fraction: remove doubtful labels, and measure how many were poisoned and the cleaned model.

    The rows removed from the unpoisoned labels are written to ``<out>/relabel``: analysts
    should look at them again.  ``params``, if given, are those of all forests.
    """
    out = out or work_dir(spark, "defence")
    split = stored(Inputs(spark, base).split(), "split")
    train, test = (split.where(c).drop("is_test") for c in (~F.col("is_test"), F.col("is_test")))
    flips = robustness.flip_predicates(train, fractions)
    labels = {f"poisoned-{i}": F.when(flipped, 1 - F.col("label")).otherwise(F.col("label")) for i, (_, _, flipped) in enumerate(flips)}
    judged = stored(doubtful_labels(stored(train.withColumns(labels), "poisoned"), list(labels), f"{out}/screening", params), "judged")
    kept = {f"cleaned-{i}": F.when(~F.col(f"{c}-doubtful"), F.col(c)) for i, c in enumerate(labels)}
    forests = fit_together(judged.withColumns(kept), list(kept), out, params)
    n_train, *removed = judged.agg(F.count("*"), *[F.count_if(F.col(f"{c}-doubtful") & also) for c in labels for also in (
        F.lit(True), F.col(c) != F.col("label"))]).first()
    rows = []
    for i, (fraction, k, _) in enumerate(flips):
        if fraction == 0:
            judged.where(f"`poisoned-{i}-doubtful`").select("flow_id", "label").write.mode("overwrite").parquet(f"{out}/relabel")
        m = metrics.binary_metrics(scoring.score(test, forests[f"cleaned-{i}"]), rounded=3).first()
        rows.append((fraction, n_train, k, *removed[2 * i:2 * i + 2], m["accuracy"], m["recall_malicious"], m["precision_malicious"]))
    return spark.createDataFrame(rows, DEFENCE)


def robustness_report(spark: SparkSession, base: str, out: str | None = None,
                      params: dict | None = None) -> DataFrame:
    """One row: attacked features, evasion sweep and poisoning sweep.

    The report is also written to ``out`` as JSON with nulls kept (a fresh
    folder in the shared checkpoint location by default).
    """
    inp = Inputs(spark, base)
    return store_report(inp, stored(inp.split(), "split"), out or work_dir(spark, "robustness"), params)


def store_report(inp: Inputs, split: DataFrame, out: str, params: dict | None = None,
                 clean_forest: Forest | None = None) -> DataFrame:
    """Attack the model of ``inp`` on its flows, and training on ``split``; write the report to ``out``."""
    report = nest_report(inp.targets(), sweep_evasion(inp), sweep_poisoning(
        split, f"{out}/models", params=params, clean_forest=clean_forest))
    write_json(report, f"{out}/robustness_report")
    return inp.spark.read.schema(report.schema).json(f"{out}/robustness_report")


def nest_report(targets, evasion: DataFrame, poisoning: DataFrame) -> DataFrame:
    ev_fields = ["intensity", "malicious_samples_tested", "samples_that_evaded", "evasion_rate",
                 "avg_threat_score_before", "avg_threat_score_after"]
    po_fields = ["poison_fraction", "n_labels_flipped", "accuracy", "recall_malicious", "precision_malicious"]
    e = evasion.agg(F.sort_array(F.collect_list(F.struct(*ev_fields))).alias("evasion_attack_by_intensity"))
    p = poisoning.agg(F.sort_array(F.collect_list(F.struct(*po_fields))).alias("poisoning_attack"))
    return e.crossJoin(p).select(
        F.array(*[F.lit(n) for n, _, _ in targets]).alias("target_features"),
        "evasion_attack_by_intensity", "poisoning_attack",
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write a small report as JSON lines with null fields kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def adversarial_robustness(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage five: evasion and poisoning attacks, written as the robustness report."""
    return robustness_report(spark, base, out=out or work_dir(spark, "robustness"))
