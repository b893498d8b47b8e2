"""The corpus jobs over whole small tables, column by column, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowtriage.llm import line_dedup, packing, quality_rules, sharding, top_k

WHITE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def base(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, base) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_left(spark, base, texts):
    lines = {d: (t or "").split("\n") for d, t in texts.items()}
    first, holders = {}, Counter()
    for d in sorted(lines):
        for key in {lower(x.strip(WHITE)) for x in lines[d]}:
            first.setdefault(key, d)
            holders[key] += 1
    expected = {}
    for d, held in lines.items():
        keys = [lower(x.strip(WHITE)) for x in held]
        kept = [x for x, key in zip(held, keys) if len(key) < 10 or holders[key] < 2 or first[key] == d]
        expected[d] = (len(held), len(held) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.dedup_document_lines(spark, base).collect()}
    assert got == expected and any(dropped for _, dropped, _ in expected.values())


def test_text_counts(spark, base, texts):
    def counts(text: str) -> tuple:
        words = WORD.findall(text)
        seen, doubled = set(), 0
        for line in text.split("\n"):
            doubled += line in seen and WORD.search(line) is not None
            seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated), failed

    rows = quality_rules.quality_verdicts(spark, base).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {d: counts(t or "") for d, t in texts.items()}
    assert not any(r.kept for r in rows if r.base_failed) and sum(r.kept for r in rows) > len(rows) / 2


def test_shards(spark, base, texts):
    rows = sharding.shard_documents(spark, base).collect()
    data = {d: (t or "").encode() for d, t in texts.items()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in data.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sequences(spark, base, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack_training_sequences(spark, base).collect():
        pieces[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = {i: (a, len(ids[a:a + 4096]), zlib.crc32(ids[a:a + 4096].tobytes())) for i, a in enumerate(range(0, len(ids), 4096))}
        assert pieces[d] == parts
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096
    total = sum(length for held in sequences.values() for _, length in held)
    assert len(sequences) <= 1.02 * total / 4096 + 1


def test_neighbours_in_chunks_of_queries(spark, base, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_ROWS", 3)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    held = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) for r in rows
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    got = defaultdict(list)
    for r in sorted(top_k.nearest_embeddings(spark, base).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append((r.vec_id, r.score))
    ids, vectors = np.array(sorted(held)), np.array([held[i] for i in sorted(held)])
    assert set(got) == {i for i in held if i % 100 == 0} and len(got) > 3
    for q, found in got.items():
        scores = vectors @ held[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        assert found == [(ids[i], scores[i]) for i in order]
