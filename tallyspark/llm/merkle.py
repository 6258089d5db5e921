"""A manifest that proves which documents a dataset holds: hash trees over the documents, one per language.

Up to eight consecutive nodes have one parent, the digest of their digests. Trees are built from tables: a task takes
one aligned subtree of ``LEVELS`` levels, works out its nodes and hands on only its top. So only every ``LEVELS``-th
level is stored, a 512th of the one before it. A proof needs the nodes in between. They are worked out again, subtree by
subtree from the top down, and dropped once their siblings' digests are in the proofs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import numbered, written
from tallyspark.sources.tables import read_table

#: Children of a node, and levels between two stored ones.
ARITY, LEVELS = 8, 3
SUBTREE = ARITY**LEVELS

#: Columns of a document that its leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` for a missing one."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256
    )


def _levels_above(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a subtree level by level, ``digests`` first, up to its top or the root of the whole tree."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        runs = ("".join(below[i : i + ARITY]) for i in range(0, len(below), ARITY))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        size = -(-size // ARITY)
    return levels


def _by_position(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by("position")


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """Every ``LEVELS``-th level of the trees over ``nodes``, lowest first, each a stored table.

    ``nodes`` has the columns ``tree``, ``position`` (from 0 in its tree), ``size`` (nodes of its tree) and ``digest``; it
    is the first level as it stands, with any further columns, and should be a stored table itself. ``tree`` may be NULL. The
    rows with ``size`` 1 are the roots. A tree of one node is its own root. Without rows there is one empty level.
    """

    def top(subtree: pa.Table) -> pa.Table:
        subtree = _by_position(subtree)
        size, position = subtree["size"][0].as_py(), subtree["position"][0].as_py()
        digest = _levels_above(subtree["digest"].to_pylist(), size)[-1][0]
        return pa.table(
            {"tree": subtree["tree"].slice(0, 1), "position": [position // SUBTREE], "size": [-(-size // SUBTREE)], "digest": [digest]}
        )

    schema = nodes.select("tree", "position", "size", "digest").schema
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = levels[-1].where("size > 1").select("tree", "position", "size", "digest")
        levels.append(written(below.groupBy("tree", F.expr(f"position div {SUBTREE}")).applyInArrow(top, schema), "merkle"))
        largest = -(-largest // SUBTREE)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the root of each tree."""
    found = [level.where("size = 1").select("tree", "digest") for level in levels]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each row of the lowest level with ``top``, ``before`` and ``after``.

    The last two hold, level by level from the node up to the root, the joined digests of its siblings on either side.
    ``above`` has for each ``tree`` the ``before`` and ``after`` that its root itself has in a tree above it, empty if there
    is none, and ``top``, any value that goes with all of the tree's proofs.
    """

    def down(subtree: pa.Table, its_top: pa.Table) -> pa.Table:
        subtree = _by_position(subtree)
        levels = _levels_above(subtree["digest"].to_pylist(), subtree["size"][0].as_py())
        sides: list[list[list[str]]] = [[], []]
        for nodes in levels[:-1]:
            runs = [i - i % ARITY for i in range(len(nodes))]
            sides[0].append(["".join(nodes[run:i]) for i, run in enumerate(runs)])
            sides[1].append(["".join(nodes[i + 1 : run + ARITY]) for i, run in enumerate(runs)])
        for name, side in zip(("before", "after"), sides):
            further = its_top[name][0].as_py()
            values = [[level[i // ARITY**k] for k, level in enumerate(side)] + further for i in range(len(subtree))]
            its = pa.array(values, pa.list_(pa.string()))
            subtree = subtree.append_column(name, its)
        top = its_top["top"].take(pa.array([0] * len(subtree)))
        return subtree.add_column(subtree.num_columns - 2, "top", top)

    proven = None
    for level in reversed(levels):
        ends = above.select(F.col("tree").alias("its_tree"), "top", "before", "after")
        found = level.where("size = 1").join(ends, F.col("tree").eqNullSafe(F.col("its_tree"))).drop("its_tree")
        if proven is not None:
            inner = level.where("size > 1")
            parents = proven.select("tree", "position", "top", "before", "after")
            below = inner.groupBy("tree", F.expr(f"position div {SUBTREE}")).cogroup(parents.groupBy("tree", "position"))
            found = found.union(below.applyInArrow(down, found.schema))
        proven = found
    return proven


def recomputed_root(leaf: Column | str) -> Column:
    """The root that follows from a leaf's digest and the ``before`` and ``after`` of its proof."""
    steps = F.arrays_zip("before", "after")
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, and the ``before`` and ``after`` of the proof from leaf to root.

    ``leaves`` has ``doc_id``, ``lang`` and ``leaf``; further columns stay. There is one tree for each ``lang``, NULL being
    one of them, with the leaves in the order of their ids; rows with equal or missing ids are ordered by digest. The
    languages' roots, in bytewise order with NULL first, are the leaves of the tree that ends in ``root``.
    Columns with the new names are replaced. An empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "before", "after")
    stored = written(leaves.select(F.struct("*").alias("row"), F.col("lang").alias("tree"), "doc_id", F.col("leaf").alias("digest")), "leaves")
    ordered = numbered(stored.repartitionByRange("tree", "doc_id", "digest"), ["tree"], ["doc_id", "digest"])
    levels = stored_levels(written(ordered.drop("doc_id"), "leaves"))
    # One row for each language.
    languages = roots(levels).withColumnRenamed("tree", "lang").repartition(1)
    outer = stored_levels(written(numbered(languages.withColumn("tree", F.lit(0)), ["tree"], ["lang"]), "languages"))
    nothing = F.array().cast("array<string>")
    whole = roots(outer).select("tree", F.struct(F.col("digest").alias("root")).alias("top"), nothing.alias("before"), nothing.alias("after"))
    above = written(
        proofs(outer, whole).select(
            F.col("lang").alias("tree"), F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"), "before", "after"
        ),
        "languages",
    )
    return proofs(levels, above).select("row.*", "top.*", "before", "after")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of all ``documents`` in the manifest, and whether it exposes a change to a third of them.

    That third, chosen by a checksum of the id, has its capital letters A-Z made small before it is verified.
    """
    docs = read_table(spark, data_dir, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(chosen, leaf_digest(*LEAF_COLUMNS[:-1], small))
    leaves = docs.select(F.col("doc_id").cast("long"), "lang", leaf_digest(*LEAF_COLUMNS).alias("leaf"), changed.alias("changed"))
    siblings = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda s: F.concat(s["before"], s["after"])), "")
    return (
        manifest(leaves)
        .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                recomputed_root(F.coalesce("changed", "leaf")).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
