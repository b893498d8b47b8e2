"""Parsing raw CSV flow exports stored one text line per row.

Each file's first line is its header; columns are matched by name, so files
with extra leading columns or reordered columns parse the same way.  Each
data line is checked with built-in string functions (no Python per line):
a good line has the header's field count and a number, an empty field or
an infinity/NaN spelling in every feature field.  Every other data line is
quarantined with a reason; blank lines and repeated headers are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtriage.schema import CSV_LABEL_HEADER, FEATURE_DISPLAY_NAMES, FEATURES

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY = r"^(?i)-?(inf|infinity)$"
NAN = r"^(?i)nan$"


def _strip(line: Column) -> Column:
    """Drop a leading byte order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _field_value(field: Column) -> Column:
    return (
        F.when(field == "", F.lit(None).cast("double"))
        .when(field.rlike(NAN), F.lit(float("nan")))
        .when(field.rlike(INFINITY) & F.startswith(field, F.lit("-")), F.lit(float("-inf")))
        .when(field.rlike(INFINITY), F.lit(float("inf")))
        .otherwise(field.try_cast("double"))
    )


def _field_ok(field: Column) -> Column:
    return (field == "") | field.rlike(NUMBER) | field.rlike(INFINITY) | field.rlike(NAN)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its file's header positions, a status and a reason.

    status is 'good', 'skipped' or 'quarantined'.
    """
    text = lines.select("file_name", "line_no", F.col("line"), _strip(F.col("line")).alias("clean"))
    names = F.transform(F.split(F.col("clean"), ",", -1), lambda x: F.trim(x))
    wanted = FEATURE_DISPLAY_NAMES + [CSV_LABEL_HEADER]
    headers = text.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("clean").alias("header_text"),
        F.size(names).alias("n_fields"),
        *[F.array_position(names, F.lit(n)).cast("int").alias(f"_p{i}") for i, n in enumerate(wanted)],
    )
    header_ok = F.lit(True)
    for i in range(len(wanted)):
        header_ok = header_ok & (F.col(f"_p{i}") > 0)
    headers = headers.withColumn("header_ok", header_ok)
    # One header row per file.  Adaptive execution broadcasts it when its measured size is
    # below the broadcast threshold, and otherwise shuffles it, splitting a file that holds
    # a large share of all lines across tasks (skew join).
    data = text.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    n_feat = len(FEATURES)
    keep = ["file_name", "line_no", "line", "clean", "header_text", "n_fields", "header_ok"]
    # Staged projections keep each generated method small: split once, then pick each
    # wanted field by its header position, then check the picked fields.
    split = data.select(*keep, *[f"_p{i}" for i in range(len(wanted))],
                        F.split(F.col("clean"), ",", -1).alias("_fields"))
    picked = split.select(
        *keep, F.size("_fields").alias("_nf"),
        *[F.when(F.col(f"_p{i}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_p{i}"))).alias(f"_f{i}")
          for i in range(len(wanted))],
    )
    checked = picked.select(
        *keep, "_nf", *[f"_f{i}" for i in range(len(wanted))],
        F.array(*[F.coalesce(_field_ok(F.col(f"_f{i}")), F.lit(False)) for i in range(n_feat)]).alias("_oks"),
    )
    first_bad = F.array_position(F.col("_oks"), False)
    names = F.array(*[F.lit(n) for n in FEATURE_DISPLAY_NAMES])
    skipped = (F.col("clean") == "") | (F.col("clean") == F.col("header_text"))
    count_ok = F.col("_nf") == F.col("n_fields")
    status = (
        F.when(F.col("header_text").isNull(), F.lit("quarantined"))
        .when(skipped, F.lit("skipped"))
        .when(~F.col("header_ok"), F.lit("quarantined"))
        .when(~count_ok, F.lit("quarantined"))
        .when(first_bad > 0, F.lit("quarantined"))
        .otherwise(F.lit("good"))
    )
    reason = (
        F.when(F.col("header_text").isNull(), F.lit("no header line"))
        .when(skipped, F.lit(None))
        .when(~F.col("header_ok"), F.lit("header lacks a required column"))
        .when(~count_ok, F.concat(F.lit("expected "), F.col("n_fields").cast("string"), F.lit(" fields, found "),
                                  F.col("_nf").cast("string")))
        .when(first_bad > 0, F.concat(F.lit("bad value in "), F.element_at(names, first_bad.cast("int"))))
    )
    label = F.col(f"_f{n_feat}")
    return checked.select(
        "file_name", "line_no", "line", status.alias("status"), reason.alias("reason"),
        *[_field_value(F.col(f"_f{i}")).alias(c) for i, c in enumerate(FEATURES)],
        F.when(label == "", F.lit(None)).otherwise(label).alias("raw_label"),
    )


def parse_flow_csv(lines: DataFrame) -> DataFrame:
    """Typed flow rows from the good lines (file_name, line_no, 19 features, raw_label)."""
    c = classify_lines(lines)
    return c.where(F.col("status") == "good").select(
        "file_name", F.col("line_no").cast("int"), *FEATURES, "raw_label")


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "quarantined").select(
        "file_name", "line_no", F.col("line").alias("text"), "reason")


def file_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("file_name").agg(
        F.count_if(F.col("status") == "good").alias("good_lines"),
        F.count_if(F.col("status") == "skipped").alias("skipped_lines"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined_lines"),
    )
