"""Pack tokenised documents into as few fixed-length sequences as possible.

Best-two-fit: a sequence is filled greedily with the largest document that still fits.
Then its smallest document makes way for two unpacked ones that fill the widened gap
more tightly, if there are such. Documents of one length are interchangeable, so the
plan is made from the counts of each length. It repeats a filling as often as the
counts allow and stays small however many documents there are.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.llm.ranks import part_of_task, rank_within
from flowtriage.session import stored
from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Words whose ids a worker keeps at hand; beyond that it starts afresh.
MEMO_WORDS = 700_000
MARKS = ".,;:!?$%&*#"


class WordEncoder:
    """Token ids of texts, with a memo of words.

    The tokenizer drops white space and never joins words across it, so a text's ids
    are those of its words in order.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer, self.memo = Tokenizer.from_str(tokenizer_json), {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ends_in_letter(self, stem: str) -> bool:
        """Whether ``stem`` has only letters and still ends in one when it is normalised.

        Some letters leave a combining mark at the end, which would join the marks behind it.
        """
        return stem.isalpha() and (stem[-1].isascii() or self.tokenizer.normalizer.normalize_str(stem)[-1].isalpha())

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        if new := set(words).difference(self.memo):
            # Marks behind a letter are tokens of their own, so "end", "end." and "end," share a stem.
            stems = {word: stem if self.ends_in_letter(stem := word.rstrip(MARKS)) else word for word in new}
            parts = list({p for word, stem in stems.items() for p in (stem, word[len(stem):])}.difference(self.memo))
            found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
            self.memo.update((part, np.asarray(x.ids, "<u4").tobytes()) for part, x in zip(parts, found, strict=True))
            self.memo.update((word, self.memo[stem] + self.memo[word[len(stem):]]) for word, stem in stems.items() if stem != word)
        return b"".join(map(self.memo.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: id, piece, start, length and ids_crc32 of its token ids.

    A document is its ids and an end mark. Only documents longer than a sequence are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"json": f.read()})
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps a broadcast value, and with it the encoder, for all its tasks.
        encoder = shared.value.get("encoder") or WordEncoder(shared.value["json"])
        shared.value["encoder"] = encoder
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = encoder.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    own = ids[at:at + 4 * sequence_tokens]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"]).astype({"id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "id long, piece int, start long, length long, ids_crc32 long")


def fillings(counts: np.ndarray) -> Iterator[tuple[int, dict[int, int]]]:
    """How to fill sequences: (repeats, {length: documents of it in each}), until ``counts`` is used up.

    ``counts`` has the number of documents of each length from 0 to the sequence's.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    while left.any():
        free, gap, used = left.copy(), size, {}

        def take(length: int, n: int = 1) -> None:
            used[length] = used.get(length, 0) + n
            free[length] -= n
            if not used[length]:
                del used[length]

        fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # the largest at most as long
        while gap and (length := int(fits[gap])):
            take(length, n := int(min(free[length], gap // length)))
            gap -= n * length
            if not free[length]:
                fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        if gap and (free > 0).any():
            smallest = min(used)
            room = min(gap + smallest, size)
            first = np.flatnonzero(free[:room] > 0)
            second = fits[room - first]
            second = np.where((second == first) & (free[first] < 2), fits[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                i = int(both.argmax())
                take(smallest, -1)
                take(int(first[i]))
                take(int(second[i]))
        repeats = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= repeats * n
        yield repeats, used


def plan(counts: np.ndarray) -> np.ndarray:
    """Spans of documents that are packed alike, sorted by length and rank.

    Columns: length, first rank, documents of this length in a sequence, first sequence,
    offset of the first of them.
    """
    spans, ranks, sequence = [], np.zeros(len(counts), np.int64), 0
    for repeats, used in fillings(counts):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            spans.append((length, ranks[length], n, sequence, offset))
            ranks[length] += repeats * n
            offset += n * length
        sequence += repeats
    return np.array(sorted(spans), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length_col: str = "length", order: str = "id",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of 1 to ``sequence_tokens`` tokens each.

    ``pieces`` must not have these two names yet. Equal rows are packed one by one; an
    empty table stays empty.
    """
    table = stored(pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("length"),
                                 part_of_task().alias("part")), "pieces")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for r in table.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():  # a row per length at most
        counts[r["length"]] = r["n"]
    spans = pieces.sparkSession.sparkContext.broadcast(plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, first, n, sequence, offset = spans.value.T
        key = np.int64(1) << 48
        at = np.searchsorted(lengths * key + first, length.to_numpy() * key + rank.to_numpy(), "right") - 1
        behind = rank.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + behind // n[at],
                             "offset": offset[at] + behind % n[at] * lengths[at]})

    ranked = rank_within(table, "length", "part", [f"row.{order}"], "rank")
    return ranked.select("row", place("length", "rank").alias("place")).select("row.*", "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their place: which sequence, at which token.

    A null or empty text has only its end mark. Null ids and repeated rows are packed
    like others. Other columns of ``docs`` aren't used.
    """
    return pack(token_pieces(docs, tokenizer_path, id_col, text_col)).withColumnRenamed("id", "doc_id")


def pack_training_sequences(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base, "documents"), path)
