"""The Merkle manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from flowtriage.llm import manifest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*fields) -> str:
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it, level by level."""
    nodes, proofs, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for i, node in enumerate(nodes):
            first = node - node % 3
            proofs[i].append(("".join(level[first:node]), "".join(level[node + 1:first + 3])))
            nodes[i] = node // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def prove_plainly(rows: list[tuple]) -> dict:
    """{(group, order): (subroot, root, proof)} of (group, order, leaf) rows."""
    groups: dict = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = {g: tree([leaf for _, leaf in held]) for g, held in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    return {(g, order, i): (trees[g][0], root, trees[g][1][i] + above[n])
            for n, (g, held) in enumerate(groups.items()) for i, (order, _) in enumerate(held)}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_a_plain_tree(spark, levels):
    sizes = {None: 4, "": 1, "Z": 2, "a": 82, "é": 28, "ab": 9, "b": 10}
    rows = [(g, 5 * i - 7, leaf_of(g, i)) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(5)
    got = manifest.merkle_proofs(leaves, levels=levels).withColumn("folded", manifest.fold("row.leaf", "proof")).collect()
    want = {key[:2]: value for key, value in prove_plainly(rows).items()}
    assert {(r.row.source, r.row.doc_id): (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got} == want
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_odd_rows_have_proofs_too(odd_docs):
    """Repeated rows and ids, a null id, and columns named like the operator's own."""
    named = odd_docs.withColumnsRenamed({"key": "group", "part": "place", "class": "digest"})
    leaves = named.select("*", manifest.leaf_digest(*named.columns).alias("leaf"))
    got = manifest.merkle_proofs(leaves).withColumn("folded", manifest.fold("row.leaf", "proof")).collect()
    root, _ = tree([r.leaf for r in sorted(leaves.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf))])
    assert len(got) == named.count() and {r.folded for r in got} == {r.root for r in got} == {root}
    assert manifest.merkle_proofs(leaves.limit(0)).count() == 0


def test_a_single_leaf_is_the_root(spark):
    row = manifest.merkle_proofs(spark.createDataFrame([("s", 1, "ab")], "source string, doc_id long, leaf string")).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_only_changed_documents_fail(spark, data_dir, table):
    base = str(data_dir / table)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    leaves = {i: leaf_of(i, r.source, r.lang, r.n_chars, r.text) for i, r in docs.items()}
    want = {key[1]: value for key, value in prove_plainly([(r.source, i, leaves[i]) for i, r in docs.items()]).items()}
    got = manifest.verify_documents(spark, base).collect()
    assert len(got) == len(docs)
    for r in got:
        doc, (subroot, root, proof) = docs[r.doc_id], want[r.doc_id]
        node = leaves[r.doc_id]
        if zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and doc.text is not None:
            node = leaf_of(r.doc_id, doc.source, doc.lang, doc.n_chars, doc.text.replace("\n", ""))
        for before, after in proof:
            node = digest(before, node, after)
        assert tuple(r)[1:] == (leaves[r.doc_id], subroot, root, digest(*[b + a for b, a in proof]), node, node == root)
    assert {r.verified for r in got} == {True, False}
