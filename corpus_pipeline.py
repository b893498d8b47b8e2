"""Prepare a corpus for training: score, filter, deduplicate and pack ``documents``.

Each stage takes the rows that the stage before it kept. The last one returns where
every document's tokens lie in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.llm.classifier import KEEP_FROM, quality_score, train
from flowtriage.llm.line_dedup import drop_repeated_lines
from flowtriage.llm.near_dedup import near_duplicates
from flowtriage.llm.packing import pack_documents
from flowtriage.llm.quality_rules import judge_documents
from flowtriage.session import stored
from flowtriage.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects."""
    trees = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(trees, F.col("text")) >= KEEP_FROM)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the ordinary range of their language and source."""
    return judge_documents(docs, whole_rows=True).filter("kept").select("row.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id has already."""
    text = F.array_join("kept", "\n")
    own = {"text": F.when(F.col("row.text").isNotNull(), text), "n_chars": F.char_length(text).cast("long")}
    return drop_repeated_lines(docs).select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and none without words.

    A text without words has lost all its lines to earlier documents.
    """
    kept = near_duplicates(docs).filter("kept and n_shingles > 0").select(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_version"))
    return docs.join(kept.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("kept_id")) & (
        F.xxhash64("text") == F.col("kept_version")), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document's tokens in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", dedup_near_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
