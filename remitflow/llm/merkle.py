"""Merkle manifest of a dataset: a digest per document, and the proof that ties it to one root.

The documents of each source are the leaves of a tree in doc_id order. Every
``FANOUT`` consecutive nodes become the digest of their digests, until one is left;
the roots of the sources form the last tree in the same way. A proof lists, level by
level, the digests to the left and to the right of the document's own branch, so
that anyone who holds the root can check one document without the others.

Blocks of ``BLOCK`` leaves are hashed where they lie. Above them the blocks swap
digests in a butterfly exchange: in round r a block meets the blocks of the
``FANOUT`` neighbouring groups of ``FANOUT ** r`` blocks that have its own place in
their group. Each hashes the common parent for itself and keeps the others' digests
as its proof of that level, so the proofs are complete when the root is, without a
pass back down. A block meets ``FANOUT`` partners at most in any round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from remitflow.operators.prefix import numbered
from remitflow.session import reliable_checkpoint

FANOUT = 16
#: Leaves that are hashed together before blocks swap digests: two levels.
BLOCK = FANOUT**2
#: Characters of a digest in hexadecimal.
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_LEVELS = "array<struct<left:string,right:string>>"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's ``FIELDS``; ``changed`` gives other values for some of them."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(name) for name in FIELDS)), 256)


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to under a proof; it equals the manifest's root if the document is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _level(run: Column, at: Column) -> Column:
    """The proof of one level: the digests in ``run`` before and after the one at place ``at``."""
    left = F.left(run, (at * DIGEST).cast("int"))
    right = F.right(run, (F.length(run) - (at + 1) * DIGEST).cast("int"))
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def _up(rows: DataFrame, run: Column, at: Column, stride: int) -> DataFrame:
    """Add a level to the proof and hash the parent, in trees that still have several nodes."""
    several = F.col("size") > stride
    return (
        rows.withColumn("run", run)
        .withColumn("proof", F.when(several, F.concat("proof", _level(F.col("run"), at))).otherwise(F.col("proof")))
        .withColumn("node", F.when(several, F.sha2("run", 256)).otherwise(F.col("node")))
        .drop("run")
    )


def _swapped(nodes: DataFrame, stride: int) -> DataFrame:
    """One round of the exchange between groups of ``stride`` nodes.

    The last group of a tree may be short. Its members then stand in for the
    missing places, so that every node of the other groups meets one of them; these
    copies are fewer than the tree's nodes and go after the round.
    """
    own = F.pmod("place", F.lit(stride))
    whole = F.col("size") - F.pmod("size", F.lit(stride))
    stands_in = (F.col("size") > stride) & (F.col("place") >= whole)
    lanes = F.when(stands_in, F.sequence(own, F.lit(stride - 1).cast("long"), F.col("size") - whole)).otherwise(F.array(own))
    group = F.floor(F.col("place") / stride)
    met = nodes.withColumn("lane", F.explode(lanes)).withColumn("parent", F.floor(F.col("place") / (stride * FANOUT)))
    partners = Window.partitionBy("tree", "parent", "lane").orderBy(group)
    partners = partners.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    run = F.array_join(F.collect_list("node").over(partners), "")
    return _up(met, run, F.pmod(group, F.lit(FANOUT)), stride).where(F.col("lane") == own).drop("lane", "parent")


def _exchanged(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, node, proof) with the root of their tree as node and the way there as proof."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    stride = 1
    while stride < largest:
        nodes = _swapped(nodes, stride)
        stride *= FANOUT
    return nodes


def _hashed_blocks(leaves: DataFrame) -> DataFrame:
    """The leaves with the digest of their block as node and the way there as proof.

    Both levels read the rows in one order, so the growing rows are never sorted again.
    """
    in_order = Window.partitionBy("tree", "block").orderBy("run_no")
    ordered = F.sort_array(F.collect_list(F.struct("place", "node")).over(in_order.rangeBetween(0, 0)))
    run = F.array_join(F.transform(ordered, lambda x: x["node"]), "")
    rows = _up(leaves.withColumn("run_no", F.floor(F.col("place") / FANOUT)), run, F.pmod("place", F.lit(FANOUT)), 1)
    whole = in_order.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.when(F.pmod("place", F.lit(FANOUT)) == 0, F.col("node"))
    run = F.array_join(F.collect_list(first).over(whole), "")
    return _up(rows, run, F.pmod("run_no", F.lit(FANOUT)), FANOUT).drop("run_no")


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """Per document: source, doc_id, leaf, subroot (of its source), root and proof, then the ``carried`` columns.

    ``carried`` are short expressions over the documents that the result shall hold
    too, such as the digest of a received copy. Nulls in any field have a digest of
    their own; the null source comes first, and null ids come first in their source.
    Rows with one doc_id are ordered by their digest, equal rows are leaves of their
    own. An empty table gives an empty manifest. Other columns have no part in it.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))  # sorts as the sources do, null first
    leaves = docs.select(
        F.struct("source", "doc_id", leaf_digest().alias("leaf")).alias("doc"),
        F.struct(F.lit(0).alias("none"), *(value.alias(name) for name, value in carried.items())).alias("carried"),
        tree.alias("tree"),
    ).select("*", F.col("doc.doc_id").alias("by_id"), F.col("doc.leaf").alias("node"))
    leaves = numbered(leaves, ["tree"], ["by_id", "node"], "place", "size").drop("by_id")
    leaves = leaves.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("proof", F.array().cast(NO_LEVELS))
    hashed = _hashed_blocks(leaves)

    blocks = hashed.where(F.pmod("place", F.lit(BLOCK)) == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.array().cast(NO_LEVELS).alias("proof")
    )
    blocks = reliable_checkpoint(_exchanged(blocks))
    sources = blocks.where("place = 0").select(F.col("tree").alias("name"), F.col("node").alias("subroot"))
    sources = numbered(sources, [], ["name"], "place", "size").select(
        "*", F.lit("").alias("tree"), F.col("subroot").alias("node"), F.array().cast(NO_LEVELS).alias("proof")
    )
    sources = _exchanged(sources).select(F.col("name").alias("tree"), "subroot", F.col("node").alias("root"), F.col("proof").alias("last"))
    tops = blocks.select("tree", F.col("place").alias("block"), F.col("proof").alias("upper")).join(sources, "tree")
    return hashed.join(tops, ["tree", "block"]).select(
        "doc.*", "subroot", "root", F.concat("proof", "upper", "last").alias("proof"), *(F.col("carried")[name].alias(name) for name in carried)
    )
