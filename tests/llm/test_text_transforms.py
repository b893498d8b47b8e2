"""Fill-in-middle examples and SentencePiece encoding against plain versions and the library."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import regex
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from flowtriage.llm import fill_in_middle as fim
from flowtriage.llm import sentence_pieces


def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def cut_plainly(doc_id, text: str):
    """The form, the lengths and the output, line by line."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_version_and_restore(spark, odd_docs, no_docs):
    pick = random.Random(2)
    texts = ["", "\n", "\n\n\n", "a", "a\n", "é😀\n漢\r\n b", "x <M> y", "<", "<P\n<S\n>", "$1 \\2\n$3", "long " * 40_000 + "\n" + "z"]
    texts += ["".join(pick.choice("ab\n<>P") for _ in range(pick.randint(1, 30))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    out = fim.fill_in_middle(docs).withColumn("restored", fim.restore("output", "form")).collect()
    want = Counter((r.doc_id, *cut_plainly(r.doc_id, r.text or ""), r.text or "") for r in docs.collect())
    assert Counter(map(tuple, out)) == want
    assert {r.form for r in out} == {"psm", "spm", "plain"}
    assert fim.fill_in_middle(no_docs).count() == 0


def test_texts_longer_than_a_block_keep_all_line_ends(monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 5)
    lines = regex.compile(fim.LINES)
    for text in ["", "ab", "a\nb\nc\nd\ne\nf", "\n" * 23, "a long line\nb\n", "abcde\nfghij\nk"]:
        assert fim.line_ends(text, lines) == [m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)]


ODD_TEXTS = ["", " ", "a", "  two  spaces \n\n x ", "▁x▁", "<s>no mark</s><0x41>", "naïve 漢字 😀", "\x00", "ﬁne ①Ａ　é​ カﾞ"]


@pytest.mark.parametrize("rules", [None, {"rule_name": "nmt_nfkc"}, {"rule_name": "nfkc_cf", "remove_extra_whitespaces": True, "add_dummy_prefix": True},
                                   {"rule_name": "identity", "remove_extra_whitespaces": True}], ids=str)
def test_pieces_and_spans_are_the_librarys(rules):
    """With the model's own rules, and with compiled character maps in their place."""
    data = model() + (SentencePieceNormalizer(**rules).serialized_model_proto() if rules else b"")
    own, library, pick = sentence_pieces.SentencePieces(data), SentencePieceProcessor(model_proto=data), random.Random(3)
    letters = "ab eit  \n\t.▁é漢😀ßﬁ①Ａ　́​⁇カﾞ"
    for text in ODD_TEXTS + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 40))) for _ in range(500)]:
        ids, offsets = own.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert [*zip(ids, offsets, offsets[1:])] == [(p.id, p.begin, p.end) for p in pieces], text
        assert own.decode(ids) == library.decode(ids.tolist()), text


def test_every_document_is_encoded_and_covered(spark, odd_docs, no_docs):
    path, library = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), SentencePieceProcessor(model_proto=model())
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([*enumerate(ODD_TEXTS, 100)], "doc_id long, text string"))
    out = sentence_pieces.encode_documents(docs, path).collect()
    want = [(r.doc_id, tuple(library.encode(r.text or "", add_eos=True))) for r in docs.collect()]
    assert Counter((r.doc_id, tuple(r.ids)) for r in out) == Counter(want)
    assert all(r.decoded == library.decode(r.ids) and len(r.offsets) == len(r.ids) + 1 for r in out)
    sizes = Counter((r.doc_id, len((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.offsets[-1]) for r in out) == sizes
    assert sentence_pieces.encode_documents(no_docs, path).count() == 0


def test_models_of_other_kinds_are_refused():
    with pytest.raises(ValueError, match="BPE"):
        sentence_pieces.SentencePieces(model() + b"\x12\x02\x18\x01")  # the trainer's model type set to unigram


def test_registered_results_are_digests_of_whole_texts(spark, data_dir):
    base = str(data_dir / "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in fim.transform_documents(spark, base).collect():
        n, form, before, middle, output = cut_plainly(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, before, middle, sha(output), sha(texts[r.doc_id]))
    library = SentencePieceProcessor(model_proto=model())
    rows = sentence_pieces.round_trip_documents(spark, base).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert tuple(r)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert len(rows) == len(texts)
