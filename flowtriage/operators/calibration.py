"""What a score is worth: the probability of an attack at each score level (isotonic regression).

Neighbouring scores whose attack rates don't rise are pooled until all do.  Pooling ranges of
scores first and their steps afterwards gives the same steps, so no task needs all scores of a
model, only its steps.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtriage.session import stored

# The pooling runs on executors; ship it by value so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = "model_version string, score_from double, score_to double, n_alerts long, n_malicious long"


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps with rising attack rates from rows sorted by score within each model."""
    steps: dict[str, list[list]] = {}
    for batch in batches:
        for model, start, end, n, bad in batch.itertuples(index=False, name=None):
            found = steps.setdefault(model, [])
            while found and found[-1][3] * n >= bad * found[-1][2]:  # the rate before isn't lower
                start, _, n_before, bad_before = found.pop()
                n, bad = n + n_before, bad + bad_before
            found.append([start, end, n, bad])
    rows = [(model, *step) for model, found in steps.items() for step in found]
    yield pd.DataFrame(rows, columns=["model_version", "score_from", "score_to", "n_alerts", "n_malicious"])


def calibration_steps(labelled: DataFrame) -> DataFrame:
    """Per model and step of scores: alerts, malicious ones and their share, which rises from step to step.

    ``labelled`` has alerts with ``true_label``, never null; those without a usable score don't count.
    """
    score = F.col("threat_score")
    levels = stored(labelled.where(score.isNotNull() & ~F.isnan(score)).groupBy("model_version", score.alias("score_from")).agg(
        F.max(score).alias("score_to"), F.count("*").alias("n_alerts"), F.count_if(F.col("true_label") == 1).alias("n_malicious")), "score-levels")
    order = ["model_version", "score_from"]
    ranges = levels.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool, STEP)
    steps = ranges.groupBy("model_version").applyInPandas(lambda part: next(pool(iter([part.sort_values("score_from")]))), STEP)
    return steps.withColumn("probability", F.col("n_malicious") / F.col("n_alerts"))
