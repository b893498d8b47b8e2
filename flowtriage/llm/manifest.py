"""Merkle manifest of a dataset: a root digest that vouches for every row, and each row's proof.

The leaves of each group, in order, are hashed in runs of three, level by level, up to the
group's root; the groups' roots give the dataset's root in the same way. Every node's digest
stays in the row of its first leaf, so a level's siblings lie a fixed number of rows before
or behind: lag and lead read them, masked by the node's slot in its run. Windows cover
blocks that hold whole subtrees, so a group of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtriage.operators.numbering import number_rows
from flowtriage.session import stored
from flowtriage.sources.tables import read_table

RUN = 3
#: Levels that are hashed within one block of RUN ** LEVELS rows; the blocks' roots are leaves of the next pass.
LEVELS = 7
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each with its length in bytes; a null differs from every value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, a block's digest after ``levels`` levels, to its first row, and ``proof`` up to it to all."""
    window = Window.partitionBy("group", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels)).withColumn("node0", F.col("digest"))

    def first_of(level: int) -> Column:
        return F.col("place") % RUN ** level == 0

    def slot(level: int) -> Column:
        return F.floor(F.col("place") / RUN ** level) % RUN

    for level in range(levels):
        node, apart, many = f"node{level}", RUN ** level, F.col("size") > RUN ** level
        rows = rows.select("*", *[F.lag(node, i * apart).over(window).alias(f"lag{i}") for i in (1, 2)],
                           *[F.lead(node, i * apart).over(window).alias(f"lead{i}") for i in (1, 2)])
        before = F.when(slot(level) == 2, F.concat("lag2", "lag1")).when(slot(level) == 1, F.col("lag1")).otherwise("")
        after = F.when(slot(level) == 0, F.concat_ws("", "lead1", "lead2")).when(
            slot(level) == 1, F.coalesce("lead1", F.lit(""))).otherwise("")
        rows = rows.withColumn(f"step{level}", F.when(first_of(level) & many, F.struct(
            before.alias("before"), after.alias("after")))).drop("lag1", "lag2", "lead1", "lead2")
        rows = rows.withColumn(f"node{level + 1}", F.when(first_of(level + 1), F.when(
            many, F.sha2(F.concat(node, f"step{level}.after"), 256)).otherwise(F.col(node)))).drop(node)
    rows = rows.withColumnRenamed(f"node{levels}", "top").withColumn("proof", F.array().cast(STEPS))
    for level in reversed(range(levels)):
        parents = [F.col("proof"), *[F.lag("proof", i * RUN ** level).over(window) for i in (1, 2)]]
        rows = rows.select("*", *[p.alias(f"from{i}") for i, p in enumerate(parents)])
        above = F.when(slot(level) == 0, F.col("from0")).when(slot(level) == 1, F.col("from1")).otherwise(F.col("from2"))
        own = F.when(F.col(f"step{level}").isNull(), F.array().cast(STEPS)).otherwise(F.array(f"step{level}"))
        rows = rows.withColumn("proof", F.when(first_of(level), F.concat(own, above))).drop(
            f"step{level}", "from0", "from1", "from2")
    return rows


def prove(nodes: DataFrame, largest: int, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``proof`` up to their group's root, and the roots (group, root).

    ``nodes`` has group, place (0, 1, ... in the group), size (of the group) and digest;
    ``largest`` is the greatest size.
    """
    needed = next(n for n in range(levels + 1) if RUN ** n >= largest or n == levels)
    climbed = stored(climb(nodes, needed), "merkle-blocks")
    heads = climbed.where(F.col("top").isNotNull())
    climbed = climbed.drop("top")
    if largest <= RUN ** needed:
        return climbed.drop("block"), heads.select("group", F.col("top").alias("root"))
    block = RUN ** needed
    above, roots = prove(heads.select("group", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"),
                                      F.col("top").alias("digest")), -(-largest // block), levels)
    above = above.select("group", F.col("place").alias("block"), F.col("proof").alias("rest"))
    return (climbed.join(above, ["group", "block"]).withColumn("proof", F.concat("proof", "rest"))
            .drop("block", "rest"), roots)


def merkle_proofs(leaves: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id",
                  levels: int = LEVELS) -> DataFrame:
    """One row per leaf: ``row`` (its columns), ``subroot`` of its group, ``root`` and ``proof``.

    ``proof`` has a step for each level, with the digests before and after the node's in its
    run. A null group is one of its own and comes first, as does a null order value. Rows
    equal in group and order are sorted by digest. An empty table stays empty.
    """
    placed = number_rows(leaves.select(F.struct("*").alias("row")), [F.col(f"row.{c}").asc_nulls_first() for c in (
        group, order, digest)], "place", start=0)
    sizes = placed.groupBy(F.col(f"row.{group}").alias("name")).agg(F.min("place").alias("group"), F.count("*").alias("size"))
    sizes = number_rows(sizes, [F.col("group")], "group_place", start=0)
    n_groups, largest = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    nodes = placed.join(sizes, F.col(f"row.{group}").eqNullSafe(F.col("name"))).select(
        "row", "group", (F.col("place") - F.col("group")).alias("place"), "size", F.col(f"row.{digest}").alias("digest"))
    proven, subroots = prove(nodes, largest, levels)
    tops = sizes.join(subroots, "group").select(F.lit(0).alias("group"), F.col("group").alias("of"), F.col("group_place").alias(
        "place"), F.lit(n_groups).alias("size"), F.col("root").alias("digest"))
    tops, root = prove(tops, max(n_groups, 1), levels)
    ends = stored(tops.join(root, "group").select(F.col("of").alias("group"), F.col("digest").alias("subroot"), "root",
                                                  F.col("proof").alias("rest")), "merkle-roots")
    return proven.join(ends, "group").select("row", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def verify_documents(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of ``documents`` by source, checked against copies of which half lost their line breaks.

    A copy without line breaks gives another root than the manifest's, so ``verified`` is
    false for it, unless its text had none.
    """
    docs = read_table(spark, base, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    touched = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, "text").alias("leaf"), F.when(
        touched, leaf_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("changed_leaf"))
    proofs = merkle_proofs(leaves).select("row.*", "subroot", "root", "proof")
    return proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest("proof").alias("proof_sha256"),
                         fold(F.coalesce("changed_leaf", "leaf"), "proof").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
