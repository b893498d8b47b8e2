"""Byte-level BPE as a streaming transducer, and its decoder.

A merge near a text's end can only change tokens within a bounded reach to its left.
``lookahead`` computes that reach from the merge list. Tokens further left than it are
stable and are emitted, so a run of any length is encoded in constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the vocabulary's texts were split before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a worker keeps at hand; beyond that it starts afresh.
MEMO_WORDS = 600_000
#: Characters of a text that are split into words at a time, and ids that are decoded at a time.
BLOCK = 1 << 16


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes to the right of a token that can decide whether it stands.

    A merge (x, y) fails to happen only if an earlier merge takes y, or a part at y's
    right end, with what follows. ``reach`` holds how far such chains go from each token
    that is a left operand, over the merges so far; their ranks rise to the left.
    """
    reach: dict[str, int] = {}
    right: dict[str, str] = {}
    most = 1
    for x, y in merges:
        beyond, end = reach.get(y, 0), y
        while end in right:
            end = right[end]
            beyond = max(beyond, reach.get(end, 0))
        n = len(x) + len(y) + beyond
        reach[x], most = max(reach.get(x, 0), n), max(most, n)
        right.setdefault(x + y, y)
    return most


class ByteBPE:
    """Encoder and decoder of one vocabulary, from its tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        import regex

        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.single = [0] * 256
        for letter, byte in letters.items():
            self.single[byte] = vocab[letter]
        #: Both operands' ids to (rank, id of the result).
        self.pairs = {(vocab[x], vocab[y]): (rank, vocab[x + y]) for rank, (x, y) in enumerate(merges)}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if set(token) <= letters.keys()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.lookahead = lookahead(merges)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(PATTERN)
        self.memo: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of a short run: the earliest merge of the list goes first, from the left."""
        ids, pairs, n = [self.single[b] for b in word], self.pairs, len(word)
        queue = [(*pairs[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in pairs]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            _, made, i, pair = heappop(queue)
            j = after[i] if ids[i] == pair[0] else n
            if j >= n or ids[j] != pair[1]:  # one of them has gone into another token
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if (j := after[i]) < n:
                before[j] = i
                if (pair := (made, ids[j])) in pairs:
                    heappush(queue, (*pairs[pair], i, pair))
            if (j := before[i]) >= 0 and (pair := (ids[j], made)) in pairs:
                heappush(queue, (*pairs[pair], j, pair))
        return [i for i in ids if i >= 0]

    def stream(self, word: bytes) -> Iterator[int]:
        """The ids of a run of any length, each once it is stable."""
        start, step = 0, max(self.lookahead, 256)
        while len(word) - start > step + self.lookahead:
            stable = start + step
            for token in self.merge(word[start:stable + self.lookahead]):
                end = start + len(self.bytes_of[token])
                if end > stable:
                    break
                yield token
                start = end
        yield from self.merge(word[start:])

    def word_ids(self, word: str) -> bytes:
        return array("I", self.stream(word.encode("utf-8", "replace"))).tobytes()

    def after_space(self, rest: str) -> bytes:
        """The ids of a space and what follows it up to the next."""
        return b"".join(map(self.word_ids, self.words.findall(" " + rest)))

    def blocks(self, text: str) -> Iterator[str]:
        """``text`` in parts that end before a space with a word behind it."""
        start = 0
        while len(text) - start > BLOCK:
            end = start + BLOCK
            while (end := text.find(" ", end)) >= 0 and (end + 1 == len(text) or text[end + 1].isspace()):
                end += 1
            if end < 0:
                break
            yield text[start:end]
            start = end
        yield text[start:]

    def encode_plain(self, text: str) -> Iterator[bytes]:
        memo = self.memo
        for block in self.blocks(text):
            if len(memo) > MEMO_WORDS:
                memo.clear()
            first, *rest = block.split(" ")
            if not all(rest) or any(x[0].isspace() for x in rest):  # spaces in a row: only the last joins a word
                yield from map(self.word_ids, self.words.findall(block))
                continue
            yield from map(self.word_ids, self.words.findall(first))
            for word in set(rest).difference(memo):
                memo[word] = self.after_space(word)
            yield b"".join(map(memo.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """All ids as little-endian unsigned 32-bit integers. Special tokens count where their text stands."""
        out = []
        for part in self.split_special.split(text) if self.special else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                out.extend(self.encode_plain(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``. Tokens may end inside a character; the decoder waits for the rest."""
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(ids), 4 * BLOCK):
            out.append(state.decode(b"".join(map(self.bytes_of.__getitem__, array("I", ids[at:at + 4 * BLOCK])))))
        return "".join(out) + state.decode(b"", True)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, token ``ids`` (4 bytes each, little-endian) and the text ``decoded`` from them, for every row.

    A null text counts as empty and has no ids. Null ids and repeated rows come back as they are.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"json": f.read()})

    @F.pandas_udf("ids binary, decoded string")
    def transcode(texts: pd.Series) -> pd.DataFrame:
        # A worker process keeps a broadcast value, and with it the tables and memo, for all its tasks.
        bpe = shared.value.get("bpe") or ByteBPE(shared.value["json"])
        shared.value["bpe"] = bpe
        ids = [bpe.encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    return docs.select(F.col(id_col).alias("doc_id"), transcode(text_col).alias("out")).select("doc_id", "out.*")


def round_trip_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the text decoded from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, base, "documents"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
