"""Drop lines that an earlier document has already.

Lines travel as 128-bit hashes with document and position. They are range-partitioned
by hash and sorted by document, and the first document of each run of equal hashes
keeps the line. What returns to the documents is the run-length form of a keep bitmap:
the runs of lines to keep.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtriage.session import stored
from flowtriage.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Shorter lines (in code points, stripped) are too common to be copies.
LEAST_CHARS = 10
#: A line that makes up more of all lines is settled by a combined minimum instead of one
#: sorted run. There are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
LAST_ID = 2**63 - 1


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row whole, with what tells its document and text apart."""
    return docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))


def keep_runs(docs: DataFrame, id_col: str, text_col: str, least_chars: int = LEAST_CHARS,
              hot_share: float = HOT_SHARE) -> DataFrame:
    """(doc, version, runs) of each document that loses lines; runs: (start from 1, length) to keep."""
    key = ascii_lower(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    keys = stored(
        _document(docs, id_col, text_col).select("doc", "version", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .select("doc", "version", "at", key.alias("key")).filter(F.char_length("key") >= least_chars)
        .select("doc", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-keys")
    hot = (keys.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first_doc"))
           .filter(F.col("n") > hot_share * keys.count()).drop("n"))
    marked = keys.join(F.broadcast(hot), ["h1", "h2"], "left")
    run = Window.partitionBy("h1", "h2").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, 0)
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = (marked.filter("first_doc is null").drop("first_doc").repartitionByRange(parts, "h1", "h2")
              .withColumn("first_doc", F.first("doc").over(run)))
    dropped = (marked.filter("first_doc is not null").select("doc", "version", "at", "first_doc")
               .unionByName(others.select("doc", "version", "at", "first_doc")).filter("doc > first_doc"))
    # From behind each dropped line up to the next; the last run goes on to the end of the text.
    runs = F.expr("filter(transform(concat(gone, array(1 << 30)), (next, i) -> "
                  "named_struct('start', coalesce(get(gone, i - 1), -1) + 2, "
                  "'length', next - coalesce(get(gone, i - 1), -1) - 1)), r -> r.length > 0)")
    return (dropped.groupBy("doc", "version").agg(F.sort_array(F.collect_set("at")).alias("gone"))
            .select("doc", "version", F.size("gone").alias("n_dropped"), runs.alias("runs")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = LEAST_CHARS, hot_share: float = HOT_SHARE) -> DataFrame:
    """``row`` (the input row whole), ``lines``, ``kept`` (arrays) of every document.

    Lines are equal if they agree after stripping white space and lower-casing A to Z.
    Of those found in several documents, only the document with the smallest id keeps
    its lines. Rows with the same id are one document; null ids come last. A null or
    empty text is one empty line. Equal rows are all returned and treated alike.
    """
    # Runs are far smaller than texts, so they build the hash table and texts aren't sorted.
    runs = keep_runs(docs, id_col, text_col, least_chars, hot_share).hint("shuffle_hash")
    kept = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(
        F.expr("flatten(transform(runs, r -> slice(lines, r.start, r.length)))"))
    return (_document(docs, id_col, text_col).drop("text").join(runs, ["doc", "version"], "left")
            .withColumn("lines", _lines(F.col(f"row.{text_col}"))).select("row", "lines", kept.alias("kept"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines before, lines dropped and the hash of what is left, for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"))
