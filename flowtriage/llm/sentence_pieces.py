"""SentencePiece encoding that keeps where each piece stands in the original text, and decoding.

Before merging, a text is normalised: at each place the longest prefix that the model's
character map knows is replaced. The normaliser notes which original byte each character
of its result comes from, so every piece can be projected back to a span of the original.
"""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
#: Piece types of a model file.
UNKNOWN, CONTROL, BYTE = 2, 3, 6
BPE = 2
#: Characters of words whose ids a worker keeps at hand; beyond that it starts afresh.
MEMO_CHARACTERS = 8_000_000
#: Characters of text whose results a task holds before it hands them on.
BLOCK = 1 << 20


def message(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
        value, at = data[at:at + size], at + size
        yield key >> 3, struct.unpack("<f", value)[0] if key & 7 == 5 else value


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, and the replacements."""

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data[4:4 + size], "<u4").tolist()
        self.replacements = data[4 + size:]

    @staticmethod
    def below(unit: int) -> int:
        """How far a unit's children are from it."""
        return unit >> 10 << (unit >> 6 & 8)

    def longest(self, text: bytes, start: int) -> tuple[int, str] | None:
        """Bytes and replacement of the longest mapped prefix of ``text`` from ``start`` on."""
        at, found = self.below(self.units[0]), None
        for i in range(start, len(text)):
            at ^= text[i]
            unit = self.units[at]
            if unit & 0x800000FF != text[i]:
                break
            at ^= self.below(unit)
            if unit >> 8 & 1:
                found = i + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        end = self.replacements.index(b"\0", found[1])
        return found[0], self.replacements[found[1]:end].decode()


class SentencePieces:
    """Encoder and decoder of one BPE model, from its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        fields: dict[int, list] = {}
        for key, value in message(model):
            fields.setdefault(key, []).append(value)
        pieces = [{1: b"", 3: 1} | dict(message(piece)) for piece in fields[1]]
        trainer, rules = (dict(x for part in fields.get(key, []) for x in message(part)) for key in (2, 3))
        if trainer.get(3) != BPE or {p[3] for p in pieces} - {1, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models without user-defined or unused pieces are supported")
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.dummy_prefix, self.trim = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.end_id = trainer.get(42, 2)
        texts = [p[1].decode() for p in pieces]
        kinds = np.array([p[3] for p in pieces])
        byte_of = [int(t[3:5], 16) if kind == BYTE else 0 for t, kind in zip(texts, kinds)]
        self.is_byte, self.inside = kinds == BYTE, (np.array(byte_of) & 0xC0) == 0x80
        self.characters = np.where(kinds == CONTROL, 0, np.where(kinds == UNKNOWN, 1, [len(t) for t in texts]))
        self.bytes_of = [b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else bytes([b]) if k == BYTE
                         else t.replace(SPACE, " ").encode() for t, k, b in zip(texts, kinds, byte_of)]
        # The texts that the library merges are normalised already: it gets an empty map and no rules.
        self.merger = SentencePieceProcessor(model_proto=model + b"\x1a\x06\x12\x00\x18\x00\x20\x00")
        self.starts_word = np.array([t.startswith(SPACE) for t in texts])
        #: Whether words are merged apart from each other: no piece goes on behind a space that follows something else.
        self.by_word = not any(SPACE in t.lstrip(SPACE) for t in texts)
        self.memo: dict[str, bytes] = {}
        self.held = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text to merge, and for each of its characters and its end the original byte it starts at."""
        if self.map:
            text, starts = self.mapped(text.encode())
        else:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            starts = np.zeros(len(points) + 1, np.int32)
            np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), out=starts[1:])
        if self.trim:
            text, starts = self.trimmed(text, starts)
        if self.dummy_prefix and text:
            text, starts = " " + text, np.concatenate([starts[:1], starts])
        return text.replace(" ", SPACE), starts

    def mapped(self, text: bytes) -> tuple[str, np.ndarray]:
        """``text`` with the longest known prefix replaced at each place."""
        out, starts, at = [], [], 0
        while at < len(text):
            size, new = self.map.longest(text, at) or (0, "")
            if not size:
                size = 1 + (text[at] > 0xBF) + (text[at] > 0xDF) + (text[at] > 0xEF)
                new = text[at:at + size].decode()
            out.append(new)
            starts += [at] * len(new)
            at += size
        return "".join(out), np.array([*starts, at], np.int32)

    @staticmethod
    def trimmed(text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        """``text`` without spaces at its ends and with one between words."""
        kept = [i for i, c in enumerate(text) if c != " " or i and text[i - 1] != " "]
        end = len(text)
        while kept and text[kept[-1]] in (" ", SPACE):
            end = kept.pop()
        return "".join([text[i] for i in kept]), starts[[*kept, end]]

    def merge(self, normal: str) -> np.ndarray:
        """The ids of a normalised text. Words between single spaces are merged once and remembered."""
        if not self.by_word or normal[:1] != SPACE or normal[-1:] == SPACE or SPACE * 2 in normal:
            return np.array(self.merger.encode(normal), "<i4")
        words = normal[1:].split(SPACE)
        if self.held > MEMO_CHARACTERS:
            self.memo.clear()
            self.held = 0
        if new := list(set(words).difference(self.memo)):
            together = SPACE + SPACE.join(new)
            ids = np.array(self.merger.encode(together), "<i4")
            ends, data = [*(4 * np.flatnonzero(self.starts_word[ids])).tolist(), 4 * len(ids)], ids.tobytes()
            self.memo.update((word, data[a:b]) for word, a, b in zip(new, ends, ends[1:]))
            self.held += len(together)
        return np.frombuffer(b"".join(map(self.memo.__getitem__, words)), "<i4")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``text``, and n + 1 byte offsets: piece i spans from offset i to offset i + 1.

        The bytes of a character without a piece of its own are pieces too; the last of them spans it.
        """
        normal, starts = self.normalise(text)
        ids = self.merge(normal)
        characters = self.characters[ids]
        if (byte := self.is_byte[ids]).any():
            characters[byte] = ~np.append(self.inside[ids[1:]], False)[byte]
        return ids, starts[np.concatenate([[0], np.cumsum(characters)])]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        parts = list(map(self.bytes_of.__getitem__, ids))
        for i, part in enumerate(parts if self.dummy_prefix or self.trim else []):
            parts[i] = part.removeprefix(b" ")
            if parts[i] or part and not self.trim:
                break
        return b"".join(parts).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ``ids`` with an end id, ``offsets`` of the pieces and the text ``decoded`` from them, for every row.

    Piece i covers the original text's UTF-8 bytes from offset i to offset i + 1; the end
    id covers none. A null text counts as empty and has only the end id. Null ids and
    repeated rows come back as they are, texts of any length are encoded whole, and other
    columns aren't used.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def transcode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps a broadcast value, and with it the tables and memo, for all its tasks.
        pieces = shared.value.get("pieces") or SentencePieces(shared.value["model"])
        shared.value["pieces"] = pieces
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, block in texts.groupby(texts.str.len().cumsum() // BLOCK):
                rows = []
                for text in block:
                    ids, offsets = pieces.encode(text)
                    ids = np.append(ids, np.int32(pieces.end_id))
                    rows.append((ids, np.append(offsets, offsets[-1]), pieces.decode(ids.tolist())))
                out = pd.DataFrame(rows, columns=["ids", "offsets", "decoded"], index=block.index)
                yield out.assign(doc_id=batch["doc_id"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # As text, ids keep all digits beside nulls.
    out = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        transcode, "doc_id string, ids array<int>, offsets array<int>, decoded string")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def round_trip_documents(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Number and hash of every document's ids, and the hash of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless a path is given.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, base, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
