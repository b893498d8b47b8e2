"""Chained digests over a decision log, one per day, which show any later change to it.

Each decision's digest covers all its columns.  The digests of a day are hashed in runs of
consecutive decision ids, level by level, so a day of any size spreads over many tasks; the
day's seal is the digest of what remains and of the seal of the day before.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Consecutive decision ids (and then runs of them) hashed together.
RUN = 1000
LEVELS = 3
SEALS = "received_date date, n_decisions long, first_decision_id long, last_decision_id long, seal string"


def exact_text(field: T.StructField) -> Column:
    """A column's value as text from which nothing else could have been meant: its length, then itself.

    Null is ``-``.  Doubles are written in hexadecimal, which is exact on every Java version.
    """
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        text = F.format_string("%a", c.cast("double"))
    elif isinstance(field.dataType, T.TimestampType):
        text = F.unix_micros(c).cast("string")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def day_digests(log: DataFrame) -> DataFrame:
    """Per UTC date of ``received_at``: number of decisions, first and last id, and one digest of them all."""
    at, number = F.to_date("received_at").alias("received_date"), F.col("decision_id")
    fields = sorted(log.schema.fields, key=lambda f: f.name)
    nodes = log.select(at, number.alias("place"), F.lit(1).cast("long").alias("n"), number.alias("first"), number.alias("last"),
                       F.sha2(F.concat(*[exact_text(f) for f in fields]), 256).alias("digest"))

    def joined(keys: list) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("first", "digest")))
        return nodes.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
                                        F.sha2(F.array_join(in_order["digest"], ""), 256).alias("digest"))

    for _ in range(LEVELS):
        nodes = joined(["received_date", F.floor(F.col("place") / RUN).alias("place")])
    return joined(["received_date"])


def seal_days(log: DataFrame) -> DataFrame:
    """One seal per date that has decisions; each covers the seal before it."""
    rows, seal = [], ""
    for day in day_digests(log).orderBy(F.asc_nulls_last("received_date")).collect():  # a row per calendar day
        seal = hashlib.sha256((seal + day["digest"]).encode()).hexdigest()
        rows.append((day["received_date"], day["n"], day["first"], day["last"], seal))
    return log.sparkSession.createDataFrame(rows, SEALS)


def first_altered_date(log: DataFrame, seals: DataFrame) -> dt.date | None:
    """The first date on which ``log`` differs from its stored ``seals``, or None.

    Decisions with ids and dates from the last seal on aren't sealed yet and don't count.
    """
    newest = seals.agg(F.max("received_date"), F.max("last_decision_id")).first()
    if newest[0] is not None:
        log = log.where(~F.coalesce((F.to_date("received_at") >= F.lit(newest[0])) & (F.col("decision_id") > newest[1]), F.lit(False)))
    columns = ["n_decisions", "first_decision_id", "last_decision_id", "seal"]
    now, then = (t.select("received_date", F.struct(*columns).alias(name)) for t, name in ((seal_days(log), "now"), (seals, "then")))
    return now.join(then, "received_date", "full").where(~F.col("now").eqNullSafe(F.col("then"))).agg(F.min("received_date")).first()[0]
