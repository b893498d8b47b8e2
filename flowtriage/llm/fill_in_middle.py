"""Fill-in-middle examples: cut a text into prefix, middle and suffix and move the middle behind the suffix.

Cuts fall between lines. One full match of the repeated line pattern keeps the end of
every repetition, so the number of lines and both cut offsets come from one list.
"""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A line with its end, or the rest of the text.
LINES = r"([^\n]*\n|[^\n]+)*"
#: Characters that are matched at a time, and on to the next line end. A match keeps about as many repetitions at most.
BLOCK = 1 << 20
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are cut, and of those that start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50
SEED = 7
OUTPUT = "n long, form string, prefix_chars long, middle_chars long, output string"


def line_ends(text: str, lines) -> list[int]:
    """The offset behind each line of ``text``; ``lines`` is the compiled pattern."""
    ends, start = [], 0
    while start < len(text):  # once, for all but huge texts
        end = text.find("\n", start + BLOCK) + 1 or len(text)
        ends += lines.fullmatch(text, start, end).ends(1)
        start = end
    return ends


def transform(doc_id: object, text: str, lines, seed: int = SEED, cut_percent: int = CUT_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, characters of prefix and middle, and output of one text.

    The seed and the id decide the cuts and the form.
    """
    ends = [0, *line_ends(text, lines)]
    n = len(ends) - 1
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, other, cut, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= cut_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    if order % 100 < suffix_first_percent:
        return n, "spm", start, end - start, suffix + prefix + middle
    return n, "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n lines, form, prefix_chars, middle_chars and the whole output.

    Forms: ``psm`` and ``spm`` name the order of the parts. ``plain`` texts stay as they
    are: empty or null ones and those that hold a marker already. Repeated rows come back
    alike, null ids draw as the text ``None``. Texts of any length are taken whole. Other
    columns aren't used; an empty table stays empty.
    """
    @F.pandas_udf(OUTPUT)
    def cut(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        import regex

        lines = regex.compile(LINES)
        rows = [transform(i, text or "", lines, seed, cut_percent, suffix_first_percent) for i, text in zip(ids, texts)]
        return pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"})

    # As text, ids keep all digits beside nulls.
    return docs.select(F.col(id_col).alias("doc_id"), cut(F.col(id_col).cast("string"), text_col).alias("cut")).select(
        "doc_id", "cut.*")


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(output))


def transform_documents(spark: SparkSession, base: str) -> DataFrame:
    """Cuts of every document, with hashes of its output and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, base, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore("output", "form"), 256).alias("restored_sha256"))
