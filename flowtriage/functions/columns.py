"""Scalar column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtriage.schema import BENIGN_LABEL, HIGH_THRESHOLD, LOW_THRESHOLD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(raw_label: Column | str = "raw_label", negative: str = BENIGN_LABEL) -> Column:
    """0 for an exact, case- and space-sensitive match of ``negative``; 1 otherwise, null included."""
    return F.when(_col(raw_label).eqNullSafe(F.lit(negative)), 0).otherwise(1).cast("int")


def is_non_finite(c: Column | str) -> Column:
    """True for NaN and for positive or negative infinity; null stays null."""
    c = _col(c).cast("double")
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def is_infinite(c: Column | str) -> Column:
    c = _col(c).cast("double")
    return F.abs(c) == F.lit(float("inf"))


def finite_or_null(c: Column | str) -> Column:
    """The value as double, or null when it is NaN or infinite."""
    d = _col(c).cast("double")
    return F.when(~is_non_finite(d), d)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled binary value.

    ``rint(x * 10^d) / 10^d`` agrees with NumPy's rounding; Spark's ``round`` would
    round halves up (0.0625 -> 0.063 instead of 0.062).
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den`` as double; ``zero`` (0 by default, or null) when the denominator is 0."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if zero is None else F.coalesce(out, F.lit(zero))


def route(score: Column | str, high: float = HIGH_THRESHOLD, low: float = LOW_THRESHOLD) -> Column:
    """Confidence band of a threat score; null and NaN go to human review first.

    In Spark ``NaN >= 0.75`` is true, so NaN must be caught before the bands.
    """
    s = _col(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit("human_review"))
        .when(s >= F.lit(high), F.lit("auto_escalate"))
        .when(s <= F.lit(low), F.lit("auto_close"))
        .otherwise(F.lit("human_review"))
    )


def seeded_hash(seed: int, tag: str, key: Column | str) -> Column:
    """Repeatable uniform 60-bit draw for a row: md5 of ``seed:tag:key``, first 15 hex digits.

    It depends only on the key, so a sample drawn with it does not change with
    partitioning, and another engine can recompute it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def format_one_decimal(c: Column | str) -> Column:
    """Fixed point with one decimal, correctly rounded from the binary value, ties to even.

    Java's DecimalFormat with HALF_EVEN rounds the exact binary value (0.25 -> 0.2,
    0.35 -> 0.3), prints no grouping with this pattern and keeps the sign of a
    negative that rounds to zero.  Null prints ``nan``.
    """
    v = _col(c).cast("double")
    return (
        F.when(v.isNull() | F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.call_function("format_number", v, F.lit("0.0")))
    )
