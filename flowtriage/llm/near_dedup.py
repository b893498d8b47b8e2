"""Group near-duplicate documents: MinHash candidates, Bayesian pruning, exact verification.

Documents are sets of word shingles. Equal sets are one class from the start. Classes
that agree in a band of their MinHash signatures are candidates. A candidate pair's
signatures are compared batch by batch, and the pair is dropped once its similarity can
hardly reach the threshold. The sets of the others are compared in full.

Within a group of similar texts most pairs need no look: each class is first compared
with its likely origin, then with a few members of other components, and only what this
leaves apart is compared pair by pair.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.llm.components import components
from flowtriage.session import stored
from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs at similarity 0.8 share none of the bands with a chance of 1e-7.
BANDS, BAND_ROWS = 40, 5
#: Signature values compared before each look at the posterior.
BATCH = 40
#: Chance to drop a pair that is similar enough.
MISS = 1e-9
#: Times that classes are compared with members of other components before all that is left.
MATE_TURNS = 2
#: Bits in which each shingle of a set flips one.
PARITY_BITS = 1024
PERCENT = 80
MEMO_WORDS = 700_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the words to come."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    parts = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    n = min(words, len(own))
    mixed = np.full(len(own) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + own[i:len(own) - n + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _factors(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, 16 bits each."""
    factors = _factors(BANDS * BAND_ROWS, 1)
    best = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(found), 1024):
        best = np.minimum(best, (found[at:at + 1024, None] * factors).min(axis=0))
    return (best >> np.uint64(48)).astype("<u2")


def band_keys(values: str) -> Column:
    """A key for each band of a signature."""
    size = 2 * BAND_ROWS
    return F.array(*[F.xxhash64(F.lit(i), F.substring(values, i * size + 1, size)) for i in range(BANDS)])


def low_bits(values: np.ndarray) -> np.ndarray:
    """The last bit of each signature value, packed into 64-bit integers."""
    bits = np.packbits(values & 1)
    return np.pad(bits, (0, -len(bits) % 8)).view(np.int64)


def most_different_bits(percent: int, values: int, miss: float = MISS) -> int:
    """Bits of ``low_bits`` in which similar pairs differ at most, but for a chance of ``miss``.

    A value differs with chance 1 - t at most, and then every other time in its last bit.
    """
    p, chance, n = (1 - percent / 100) / 2, 1.0, -1
    while chance > miss:
        n += 1
        chance -= comb(values, n) * p**n * (1 - p)**(values - n)
    return n


def parities(found: np.ndarray) -> np.ndarray:
    """How often the set's shingles fall on each of ``PARITY_BITS`` places, modulo 2, packed into 64-bit integers.

    Shingles that two sets share cancel out, so no more bits differ than shingles do.
    """
    odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_bits(a: str, b: str, bits: int) -> Column:
    """In how many bits two arrays of 64-bit integers differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(-(-bits // 64))])


def least_matches(percent: int, values: int, miss: float = MISS) -> list[tuple[int, int]]:
    """(values compared, matches needed) after each batch.

    With m of n values equal and no prior knowledge, the chance that the similarity is at
    least t equals that of at most m successes in n + 1 draws of chance t.
    """
    t, out = percent / 100, []
    for n in range(BATCH, values + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        out.append((n, m))
    return out


def _verify(pairs: DataFrame, sets: DataFrame, percent: int, prune: bool = True) -> DataFrame:
    """``pairs`` (a, b) of classes with their exact similarity; if ``prune``, only those similar enough."""
    needed = least_matches(percent, BANDS * BAND_ROWS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(len(batch), -1) for c in ("values_a", "values_b"))
            alive, matches, at = np.arange(len(batch)), np.zeros(len(batch), np.int64), 0
            for n, least in needed if prune else []:
                matches = matches + (left[alive, at:n] == right[alive, at:n]).sum(axis=1)
                alive, matches, at = alive[matches >= least], matches[matches >= least], n
            good, shares = [], []
            for i in alive:
                x, y = (np.frombuffer(batch[c].iat[i], np.uint64) for c in ("set_a", "set_b"))
                both = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - both
                if not prune or 100 * both >= percent * union:
                    good.append(i)
                    shares.append((both, union))
            yield pd.concat([batch.iloc[good][["a", "b"]].reset_index(drop=True), pd.DataFrame(
                np.array(shares, np.int64).reshape(-1, 2), columns=["both", "union"])], axis=1)

    side = lambda x: sets.select(F.col("class").alias(x), F.col("values").alias(f"values_{x}"), F.col("set").alias(f"set_{x}"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "values_a", "values_b", "set_a", "set_b")
                  .mapInPandas(compare, "a binary, b binary, both long, union long"), "similar")


def _links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the classes that are linked with others."""
    keys = classes.select("class", F.explode(band_keys("values")).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(keys.join(shared, "key"), "band-members")
    sets = stored(_sets(docs, classes, members, words), "shingle-sets")

    # The text that others were made from shares most bands with them. It makes the best partner.
    weights = members.groupBy("class").agg(F.sum("size").alias("weight"), F.collect_set("key").alias("keys"))
    weighted = members.select("key", "class").join(weights.select("class", "weight"), "class")
    heads = weighted.groupBy("key").agg(F.max(F.struct("weight", "class")).alias("head"))
    partners = weighted.join(heads, "key").groupBy("class").agg(F.max("head").alias("head")).select(
        F.col("head.class").alias("a"), F.col("class").alias("b"))
    near = _verify(partners, sets, percent, prune=False)
    similar = near.filter(F.col("a") != F.col("b")).filter(100 * F.col("both") >= percent * F.col("union")).select("a", "b")
    members = members.select("key", "class").join(near.select(
        F.col("b").alias("class"), F.col("a").alias("pivot"), (F.col("both") / F.col("union")).alias("near")), "class")

    found = components(similar)
    for turn in range(MATE_TURNS):  # each class with one member of another component from each band
        placed = _place(members, found)
        order = F.xxhash64(F.lit(turn), "key", "class")
        heads = placed.groupBy("key").agg(F.max(F.struct(order, "class", "component")).alias("one"),
                                          F.min(F.struct("component", order, "class")).alias("two"))
        apart = placed.join(heads.filter("one.component <> two.component"), "key")
        mate = F.when(F.col("component") != F.col("one.component"), F.col("one.class")).otherwise(F.col("two.class"))
        pairs = apart.select(F.least(mate, "class").alias("a"), F.greatest(mate, "class").alias("b")).distinct()
        found = _join_components(found, _verify(pairs, sets, percent))

    # Every other pair that shares a band and is in different components, once.
    placed = _place(members, found)
    mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    apart = placed.join(mixed.select("key"), "key").join(weights.select("class", "keys"), "class").join(
        sets.select("class", "n", "bits", "parities"), "class")
    one, two = (apart.select("key", *[F.col(c).alias(f"{c}_{x}") for c in (
        "class", "component", "n", "bits", "parities", "keys", "pivot", "near")]) for x in "ab")
    # Jaccard distance is a metric: similar texts are about as far from any third one.
    reachable = (F.col("pivot_a") != F.col("pivot_b")) | (F.abs(F.col("near_a") - F.col("near_b")) <= 1 - percent / 100 + 1e-9)
    pairs = one.join(two, (one.key == two.key) & (F.col("component_a") < F.col("component_b")) & reachable
                     & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                     & (differing_bits("bits_a", "bits_b", BANDS * BAND_ROWS) <= most_different_bits(percent, BANDS * BAND_ROWS))
                     # Similar sets differ in (1 - t) / (1 + t) of their summed sizes at most.
                     & ((100 + percent) * differing_bits("parities_a", "parities_b", PARITY_BITS)
                        <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                     & (F.array_min(F.array_intersect("keys_a", "keys_b")) == one.key)).select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    return _join_components(found, _verify(pairs, sets, percent))


def _join_components(found: DataFrame, similar: DataFrame) -> DataFrame:
    """The components ``found`` so far, joined where ``similar`` links them."""
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(similar.select("a", "b")))


def _place(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the component of each class; its own class if it has no links."""
    return stored(members.join(found, F.col("class") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "class")).drop("node"), "placed-members")


def _sets(docs: DataFrame, classes: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """class, values (signature), set (all shingle hashes), its size n, bits and parities of the classes in ``members``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t, words, hashes) for t in batch["text"]]
            yield pd.DataFrame({"class": batch["class"], "values": batch["values"], "set": [x.tobytes() for x in found],
                                "n": [len(x) for x in found], "bits": [low_bits(np.frombuffer(v, "<u2")) for v in batch["values"]],
                                "parities": [parities(x) for x in found]})

    wanted = classes.join(members.select("class").distinct(), "class").select("class", "values", "id", "version")
    texts = docs.select(F.col("doc_id").alias("of_id"), F.xxhash64("text").alias("of_version"), "text")
    # The few wanted rows build the hash table, so texts aren't sorted.
    return texts.join(wanted.hint("shuffle_hash"), F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_version") == F.col("version"))).select(
        "class", "values", "text").mapInPandas(
        read, "class binary, values binary, set binary, n long, bits array<bigint>, parities array<bigint>").dropDuplicates(["class"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """doc_id, version (hash of the text), n_shingles, component_id and kept for every row.

    Two documents are linked if their sets of ``words``-word shingles share ``percent`` of
    their union. A component's id is the smallest doc_id in it, and that document is
    kept. Texts without words are linked with nothing. Null ids never name a component of
    others; a component of null ids only has a null id and is kept. Rows with a kept id
    all stay if they repeat.
    """
    docs = docs.select("doc_id", "text")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, words, hashes)
                if len(found):
                    values = signature(found)
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), values.tobytes()))
                else:
                    rows.append((0, None, None))
            yield pd.concat([batch[["id", "version"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_shingles", "class", "values"])], axis=1).astype({"id": "Int64"})

    signed = stored(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text").mapInPandas(
        read, "id long, version long, n_shingles long, class binary, values binary"), "signatures")
    classes = stored(signed.filter("class is not null").groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "version", "values")).alias("one")).select("class", "one.*"), "classes")
    placed = classes.select("class", "id").join(_links(docs, classes, words, percent), F.col("class") == F.col("node"), "left").select(
        "class", "id", F.coalesce("component", "class").alias("component"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    of_class = placed.join(least, "component").select("class", "component_id")
    out = signed.select("id", "version", "n_shingles", "class").join(of_class, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias("doc_id"), "version", "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base: str, words: int = 2) -> DataFrame:
    """Every document's group of near-duplicates by two-word shingles, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, base, "documents"), words).select("doc_id", "n_shingles", "component_id", "kept")
