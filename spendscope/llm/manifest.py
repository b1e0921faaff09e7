"""Merkle manifest of a table: one digest for all rows, and for each row a witness that it is in there.

Every tree (one per language, say) takes its rows in order and hashes them in pairs, level
by level. Blocks of rows are hashed side by side. In a block, rows are appended one after
the other to the open subtrees. When two subtrees of equal height meet, each gives its
digest to the witnesses of the other's rows. The digests of the blocks are then appended to
trees of their own in the same way, and so on up to one root.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.columns import others
from spendscope.llm.storage import stored

# Levels of a tree that one task closes: blocks have up to 2 to this power nodes.
BLOCK_LEVELS = 10
BLOCK_NODES = 1 << BLOCK_LEVELS


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a row: each field as its length in bytes and its value, or ``-`` if null."""
    def told(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(told, fields)), 256)


class Subtree(NamedTuple):
    """A closed subtree over the nodes ``first`` to ``end``."""

    height: int
    digest: str
    first: int
    end: int


class OpenTrees:
    """The closed subtrees that still wait for a sibling, highest first, and the witnesses of their nodes.

    A witness has a step per level: ``<`` and the digest of the sibling on the left, ``>``
    and that on the right, or an empty step where there is no sibling.
    """

    def __init__(self) -> None:
        self.waiting: list[Subtree] = []
        self.witnesses: list[list[str]] = []

    def append(self, node: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._settle(Subtree(0, node, at, at + 1))

    def close(self, height: int) -> str:
        """Digest of all nodes at ``height``, once no more will come."""
        while self.waiting[-1].height < height:
            tree = self.waiting.pop()
            self._extend(tree, "")
            self._settle(Subtree(tree.height + 1, _hashed(tree.digest), tree.first, tree.end))
        return self.waiting[-1].digest

    def _settle(self, tree: Subtree) -> None:
        while self.waiting and self.waiting[-1].height == tree.height:
            left = self.waiting.pop()
            self._extend(left, ">" + tree.digest)
            self._extend(tree, "<" + left.digest)
            tree = Subtree(tree.height + 1, _hashed(left.digest + tree.digest), left.first, tree.end)
        self.waiting.append(tree)

    def _extend(self, tree: Subtree, step: str) -> None:
        for witness in self.witnesses[tree.first : tree.end]:
            witness.append(step)


def _hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _close_block(block: pa.Table) -> pa.Table:
    """Add the block's digest and each node's witness within the block."""
    block = block.sort_by("place")
    trees = OpenTrees()
    for node in block.column("node").to_pylist():
        trees.append(node)
    # All blocks of a tree are closed at the same height, so that the next level can pair them.
    top = trees.close(min(BLOCK_LEVELS, (block.column("size")[0].as_py() - 1).bit_length()))
    return (block.append_column("top", pa.array([top] * len(block), pa.string()))
            .append_column("witness", pa.array(trees.witnesses, pa.list_(pa.string()))))


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """Add to ``nodes (tree, place, size, node, ...)`` the digest of their tree (``top``) and their witness.

    ``most`` is the size of the largest tree.
    """
    nodes = nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
    schema = T.StructType([*nodes.schema, T.StructField("top", T.StringType()), T.StructField("witness", T.ArrayType(T.StringType()))])
    closed = stored(nodes.groupBy("tree", "block").applyInArrow(_close_block, schema), "witnesses")
    if most <= BLOCK_NODES:
        return closed.drop("block")
    blocks = closed.where(F.col("place") % BLOCK_NODES == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK_NODES).alias("size"), F.col("top").alias("node"))
    above = _climb(blocks, -(-most // BLOCK_NODES)).select("tree", F.col("place").alias("block"), F.col("top").alias("apex"), F.col("witness").alias("more"))
    return closed.join(above, ["tree", "block"]).withColumns(
        {"witness": F.concat("witness", "more"), "top": F.col("apex")}).drop("block", "apex", "more")


def _grown(rows: DataFrame) -> DataFrame:
    """Put ``rows (tree, at, node, ...)`` into trees, in the order of ``at``; see :func:`_climb`."""
    # The last key spreads repeated rows over all tasks. They are alike, so their order does not matter.
    keys = ["tree", "at", "node", "line"]
    ordered = rows.withColumn("line", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    lines = stored(ordered.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "leaves")
    tree = Window.partitionBy("tree")
    parts = lines.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    nodes = lines.join(parts, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift", "at")
    return _climb(nodes, parts.agg(F.max("size")).first()[0] or 0)


def merkle_manifest(leaves: DataFrame, tree_col: str = "lang", order_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that have a digest each (see :func:`row_digest`).

    Every value of ``tree_col``, null included, has a tree of its own over its rows in
    ascending order. A node without a sibling is hashed alone. The trees' digests
    (``subroot``), null first and then in the order of their bytes, have a tree in turn: its
    digest is ``root``. The witness holds the steps from the row to the root.

    Null ids come first, and rows with equal ids are ordered by digest. A repeated row counts
    each time. Columns of the caller with the names of added ones are replaced; an empty
    table gives an empty manifest.
    """
    kept = others(leaves, "subroot", "root", "witness")
    # A tree's key is never null and keeps the order of the trees: nothing for null, = and the value for others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = _grown(leaves.select(tree.alias("tree"), F.col(order_col).alias("at"), F.col(leaf_col).alias("node"), F.struct(*kept).alias("row")))
    trees = rows.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("top").alias("node"), F.col("tree").alias("of"))
    roots = _grown(trees).select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("witness").alias("last"))
    return rows.join(roots, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("witness", "last").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    def up(below: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, below)).otherwise(F.concat(below, sibling)), 256)
    return F.aggregate(witness, leaf, up)


def siblings(witness: Column) -> Column:
    """The digests in a witness, one after the other."""
    return F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), "")
