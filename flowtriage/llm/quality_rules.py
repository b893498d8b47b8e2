"""Filter documents by rules whose thresholds follow each language and source.

Every document gets a few ratios. Quantile sketches of them, one for each language and
source, give the range of ordinary documents there: the quartiles, widened by a
multiple of their distance. The fewer documents a source has, the more its range leans on
that of its language, from merged sketches, and a language's on that of all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.session import stored
from flowtriage.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Documents with which a group's own range counts as much as the wider group's.
EVEN_GROUP = 200
#: Ratio: (its value, least distance that its threshold keeps from the quartiles). The
#: distance covers what short documents vary by, and ratios that are nearly always 0.
RATIOS: dict[str, tuple[str, float]] = {
    "chars_per_word": ("word_chars / n_words", 4.0),
    "symbols_per_word": ("n_symbols / n_words", 0.3),
    "repeated_lines": ("n_dup_lines / n_text_lines", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
#: Distances between the quartiles that ordinary documents may lie outside of them.
FENCE = 4.0


def with_counts(rows: DataFrame, text: Column) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_text_lines, n_dup_lines and n_repeat_words of ``text``.

    n_repeat_words: words in windows of five words that the text has twice or more.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    words = rows.withColumn("text", F.coalesce(text, F.lit(""))).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn("lines", lines)
    windows = F.expr(
        "transform(slice(arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)),"
        " slice(words, 4, size(words)), slice(words, 5, size(words))), 1, greatest(size(words) - 4, 0)),"
        " w -> xxhash64(w))")
    counted = words.withColumn("windows", windows).select(
        *rows.columns, "windows",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_text_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # Most texts repeat no window and need no sorting.
    ordered = F.expr("case when size(array_distinct(windows)) < size(windows) then"
                     " sort_array(transform(windows, (w, i) -> struct(w as hash, i as at))) end")
    again = F.expr("sort_array(transform(filter(ordered, (w, i) -> w.hash <=> get(ordered, i - 1).hash"
                   " or w.hash <=> get(ordered, i + 1).hash), w -> w.at))")
    covered = F.expr("aggregate(transform(again, (at, i) -> least(5, coalesce(get(again, i + 1) - at, 5))),"
                     " 0L, (sum, n) -> sum + n)")
    return (counted.withColumn("ordered", ordered).withColumn("again", again)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ordered", "again"))


def thresholds(counted: DataFrame) -> DataFrame:
    """One row for each (lang, source): ``low_`` and ``high_`` of every ratio."""
    sketches = counted.filter("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.expr(value).cast("double")).alias(name) for name, (value, _) in RATIOS.items()])
    sketches = stored(sketches, "ratio-sketches")  # a row for each language and source

    def limits(groups: DataFrame, level: str) -> DataFrame:
        """The groups' keys, and as ``level`` their size and the limits of each ratio."""
        def limit(name: str, least: float) -> list[Column]:
            q1, q3 = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            width = F.greatest(F.lit(FENCE) * (q3 - q1), F.lit(least))
            return [(q1 - width).alias(f"low_{name}"), (q3 + width).alias(f"high_{name}")]

        return groups.select(*[k for k in ("lang", "source") if k in groups.columns], F.struct(
            "n", *[c for name, (_, least) in RATIOS.items() for c in limit(name, least)]).alias(level))

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS])

    def blended(name: str) -> Column:
        limit = F.col(f"overall.{name}")
        for level in ("by_lang", "own"):
            n = F.col(f"{level}.n")
            limit = (n * F.col(f"{level}.{name}") + EVEN_GROUP * limit) / (n + EVEN_GROUP)
        return limit.alias(name)

    by_lang = limits(merged("lang"), "by_lang").withColumnRenamed("lang", "of_lang")
    found = limits(sketches, "own").join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    found = found.join(F.broadcast(limits(merged().filter("n > 0"), "overall")))  # one row
    fences = F.struct(*[blended(f"{end}_{name}") for name in RATIOS for end in ("low", "high")])
    return found.select("lang", "source", fences.alias("fences"))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to stored rows with counts, ``lang`` and ``source``."""
    based = counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    # Stored, so that Spark knows the table's size and sends it to the documents if it is small.
    limits = stored(thresholds(based).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fences"), "quality-limits")
    inside = reduce(Column.__and__, [
        F.expr(value).between(F.col(f"fences.low_{name}"), F.col(f"fences.high_{name}"))
        for name, (value, _) in RATIOS.items()])
    joined = based.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True)))).drop(
        "of_lang", "of_source", "fences")


def judge_documents(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The counts and verdict of every document; with ``whole_rows`` also the input row as ``row``.

    A null text has no words and fails. Null languages and sources are groups of their
    own. Equal rows get equal verdicts; an empty table stays empty.
    """
    row = [F.struct("*").alias("row")] if whole_rows else []
    rows = docs.select(*row, "doc_id", "lang", "source", F.col("text").alias("text"))
    counted = with_counts(rows, F.col("text")).drop("text")
    return judge(stored(counted, "quality-counts"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed base rules, and whether it is kept."""
    return judge_documents(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
