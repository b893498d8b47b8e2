"""A quality classifier: histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents, flattened into arrays,
and walked by whole batches of documents at once.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents that the trees are fitted on at most, chosen by a hash of their id.
FIT_ROWS = 20_000
KEEP_FROM = 0.3
#: Numbers that describe a text.
STATISTICS = 14
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
PLAIN = LETTERS + DIGITS + b" \t\n\r\x0b\x0c.,;:'\"-()?"


def statistics(text: str | None) -> list[float]:
    """Sizes and shares that describe a text; an empty or null text gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    n, size = len(words), len(data)
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    count = lambda chars: (size - len(data.translate(None, chars))) / size
    return [
        np.log1p(n), size / n, len(seen) / n, max(seen.values()) / n, np.log1p(n) * (1 - len(seen) / n),
        count(UPPER), count(LETTERS), count(DIGITS), 1 - count(PLAIN), data.count(b"|") / n, data.count(b"!") / n,
        len(lines) / n, 1 - len(set(lines)) / len(lines),
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, each level by level in flat arrays."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        least_rows: int = 10) -> Trees:
    """Boost trees on the logistic loss. Split points are the bounds of ``bins`` quantile bins."""
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), 0.0)
    if not len(y):
        return out
    share = np.clip(y.mean(), 0.01, 0.99)
    out.start = float(np.log(share / (1 - share)))
    bounds = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # (bins - 1, features)
    binned = np.stack([np.searchsorted(bounds[:, f], x[:, f], "left") for f in range(x.shape[1])])
    raw = np.full(len(y), out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width = 2**level
            key = node * bins + binned  # (features, rows)
            sums = [np.stack([np.bincount(k, w, width * bins).reshape(width, bins).cumsum(1) for k in key])
                    for w in (slope, curve, np.ones(len(y)))]
            (g, h, n), (all_g, all_h, all_n) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain = np.where((n >= least_rows) & (all_n - n >= least_rows), gain, 0.0)[:, :, :-1]
            best = gain.transpose(1, 0, 2).reshape(width, -1)
            feature, bound = np.divmod(best.argmax(1), bins - 1)
            split = best.max(1) > 1e-6
            at = width - 1 + np.arange(width)
            out.feature[t, at] = feature
            out.threshold[t, at] = np.where(split, bounds[bound, feature], np.inf)
            node = 2 * node + (split[node] & (binned[feature[node], np.arange(len(y))] > bound[node]))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        out.value[t] = rate * g / (h + 1)
        raw += out.value[t][node]
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = FIT_ROWS) -> Trees:
    """Fit on labelled documents; null labels and ids take no part. ``labels``: doc_id and ``label``."""
    @F.pandas_udf("array<double>")
    def statistics_of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    # At most fit_rows rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", statistics_of("text").alias("x"), F.xxhash64("doc_id").alias("order")).toPandas().sort_values("order")
    x = np.array(rows["x"].tolist(), float).reshape(-1, STATISTICS)
    return fit(x, rows["label"].to_numpy(float))


def quality_score(trees: Trees, text: Column) -> Column:
    """The chance, 0 to 1, that a text has label 1. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], float).reshape(-1, STATISTICS)
        return pd.Series(trees.score(x))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that never take part in fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents")
    trees = train(docs, read_table(spark, base, "labels").filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       quality_score(trees, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))
