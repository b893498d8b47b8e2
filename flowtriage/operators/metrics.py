"""Classification quality: confusion counts, metrics, ROC AUC.

Every metric is an aggregate over scored rows (partial aggregation, one small
shuffle), optionally grouped by a key such as the model or the period.
Ratios use ``try_divide`` so empty denominators give 0 instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtriage.functions import round_half_even, safe_ratio
from flowtriage.operators.numbering import running_totals

METRIC_COLUMNS = ["accuracy", "precision_malicious", "recall_malicious", "f1_malicious"]


def confusion_counts(scored: DataFrame, by: list[str] | None = None, true_col: str = "true_label",
                     pred_col: str = "predicted_label") -> DataFrame:
    by = by or []
    t, p = F.col(true_col), F.col(pred_col)
    return scored.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
    )


def metric_columns(rounded: int | None = None) -> list[Column]:
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    cols = {
        "accuracy": safe_ratio(tp + tn, n),
        "precision_malicious": safe_ratio(tp, tp + fp),
        "recall_malicious": safe_ratio(tp, tp + fn),
        "f1_malicious": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }
    if rounded is not None:
        return [round_half_even(v, rounded).alias(k) for k, v in cols.items()]
    return [v.alias(k) for k, v in cols.items()]


def binary_metrics(scored: DataFrame, by: list[str] | None = None, rounded: int | None = None) -> DataFrame:
    """Counts and accuracy, precision, recall and F1 of the malicious class per group."""
    return metrics_of(confusion_counts(scored, by), by, rounded)


def metrics_of(counts: DataFrame, by: list[str] | None = None, rounded: int | None = None) -> DataFrame:
    """The metrics of :func:`binary_metrics` from confusion counts."""
    return counts.select(*(by or []), *[F.col(x).cast("long") for x in ("n", "tp", "fp", "tn", "fn")], *metric_columns(rounded))


def confusion_matrix(scored: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Four cells per row of ``groups`` (by its columns), or over all rows; empty cells as 0."""
    by = groups.columns if groups is not None else []
    counts = confusion_counts(scored, by)
    if groups is not None:
        counts = groups.join(counts, by, "left")
    cells = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"), F.coalesce(c, F.lit(0)).cast("long").alias(
        "n_flows")) for t, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*by, F.inline(cells))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted averages."""
    c = confusion_counts(scored)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))

    def cls(name, tp_, fp_, fn_, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            safe_ratio(tp_, tp_ + fp_).alias("precision"),
            safe_ratio(tp_, tp_ + fn_).alias("recall"),
            safe_ratio(2 * tp_, 2 * tp_ + fp_ + fn_).alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = c.select(
        cls("benign", tn, fn, fp, tn + fp).alias("b"),
        cls("malicious", tp, fp, fn, tp + fn).alias("m"),
        n.alias("n"),
        safe_ratio(tp + tn, n).alias("acc"),
    )
    b, m = F.col("b"), F.col("m")

    def avg(name, wb, wm):
        tot = wb + wm
        return F.struct(
            F.lit(name).alias("row_name"),
            safe_ratio(b.precision * wb + m.precision * wm, tot).alias("precision"),
            safe_ratio(b.recall * wb + m.recall * wm, tot).alias("recall"),
            safe_ratio(b.f1 * wb + m.f1 * wm, tot).alias("f1"),
            F.col("n").cast("long").alias("support"),
        )

    acc = F.struct(
        F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("n").cast("long").alias("support"),
    )
    all_rows = F.array(
        b, m, acc,
        avg("macro avg", F.lit(1.0), F.lit(1.0)),
        avg("weighted avg", b.support.cast("double"), m.support.cast("double")),
    )
    return rows.select(F.inline(all_rows))


def roc_auc(scored: DataFrame, by: list[str] | None = None, score_col: str = "threat_score",
            label_col: str = "true_label") -> DataFrame:
    """Exact ROC AUC per group: pairs ranked by score, ties counting one half.

    Scores collapse to (group, score) counts first, so repeated scores cost
    nothing; negatives below each score are a running total over score ranges.
    """
    by = by or []
    s = F.col(score_col)
    valid = scored.where(s.isNotNull() & ~F.isnan(s) & F.col(label_col).isNotNull())
    per_score = valid.groupBy(*by, s.alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    return _auc(running_totals(per_score, by, ["s"], {"neg_upto": F.col("neg")}).withColumn(
        "neg_below", F.col("neg_upto") - F.col("neg")), by)


def _auc(ranked: DataFrame, by: list[str]) -> DataFrame:
    """The area from rows with ``pos``, ``neg`` and ``neg_below``; null without both classes."""
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                  F.col("u") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def approx_roc_auc(scored: DataFrame, by: list[str] | None = None, bins: int = 1 << 20,
                   score_col: str = "threat_score", label_col: str = "true_label") -> DataFrame:
    """ROC AUC from score bins: pairs within one bin count one half.

    A single aggregate into at most groups x ``bins`` rows, then one window over
    that bounded table.  Pairs only mis-count when their scores differ by less
    than 1 / ``bins``.
    """
    by = by or []
    s = F.col(score_col)
    valid = scored.where(s.isNotNull() & ~F.isnan(s) & F.col(label_col).isNotNull())
    binned = valid.groupBy(*by, F.floor(s * bins).alias("b")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    w = Window.partitionBy(*by).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = binned.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return _auc(ranked, by)
