"""Small invented documents with odd rows: nulls, ties, repeated rows, long texts, clashing columns."""

from __future__ import annotations

import random

import pytest


def invented_text(words: int, seed: int) -> str:
    """Made-up prose for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "re", "su", "te"]) for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """(doc_id, text, lang, source, n_chars) and columns named like the operators' own."""
    text = invented_text(300, 1)
    near = text.split(" ")
    near[150] = "other"
    rows = [(1, text), (2, text), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (7, "one"), (8, "one two"),
            (9, invented_text(30_000, 2)), (10, "x" * 50_000), (11, "A shared line of text\nown words here\nA shared line of text"),
            (12, "a SHARED line of text  \nshort\nmore words"), (12, "a SHARED line of text  \nshort\nmore words"), (None, "no id"),
            (13, "\n".join(invented_text(8, 100 + i) for i in range(40)))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, key int, part int, position int, class string"
    return spark.createDataFrame([(i, t, None if i == 7 else "en", "s", len(t or ""), "r", 1, 2, 3, "c") for i, t in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
