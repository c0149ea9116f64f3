"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof against it.

Each group of rows (a source, say) is hashed to a subroot, and the subroots to the root.  The nodes of a
level stand side by side in one string of hexadecimal digits, which is cut into aligned blocks.
A run of digits of fixed width is hashed to a parent; the digits left and right of a node in its run are
its siblings.  The tops of the blocks are the next, much shorter level of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed
from ledgerline.llm.places import placed

#: Nodes hashed to one parent, and levels hashed within one block.
ARITY = 3
BLOCK_LEVELS = 5
BLOCK = ARITY**BLOCK_LEVELS
DIGITS = 64  # of a SHA-256 digest
RUN = ARITY * DIGITS
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""

    def encoded(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, values)), 256)


def _parents(level: Column) -> Column:
    """The level above ``level``: the digest of each run of its nodes, the last of which may be shorter."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / RUN) - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i.cast("int") * RUN + 1, F.lit(RUN)), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """Digits left and right of the node with number ``node`` in its run."""
    place = node % ARITY
    left = F.substring(level, (node - place) * DIGITS + 1, place * DIGITS)
    right = F.substring(level, (node + 1) * DIGITS + 1, (F.lit(ARITY - 1) - place) * DIGITS)
    return F.struct(left.alias("left"), right.alias("right"))


def _hashed(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``tree, at, size, node, item``): ``tree, block, size, members, top``.

    ``members`` has each node's item and its siblings within the block, ``top`` is what the block is hashed to.
    A tree of one block is hashed until one node is left, a block of a larger tree to its full height.
    """
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "node", "item"))).alias("nodes")
    )
    blocks = blocks.withColumn("level0", F.array_join(F.col("nodes.node"), ""))
    for i in range(BLOCK_LEVELS):
        level = F.col(f"level{i}")
        higher = (F.col("size") > BLOCK) | (F.length(level) > DIGITS)
        blocks = blocks.withColumn(f"level{i + 1}", F.when(higher, _parents(level)))

    def member(node: Column, number: Column) -> Column:
        steps = [
            F.when(F.col(f"level{i + 1}").isNotNull(), _siblings(F.col(f"level{i}"), F.floor(number / ARITY**i).cast("int")))
            for i in range(BLOCK_LEVELS)
        ]
        return F.struct(node["at"].alias("at"), node["node"].alias("node"), node["item"].alias("item"), F.array_compact(F.array(*steps)).alias("path"))

    top = F.coalesce(*(F.col(f"level{i}") for i in range(BLOCK_LEVELS, -1, -1)))
    return blocks.select("tree", "block", "size", F.transform("nodes", member).alias("members"), top.alias("top"))


def _above(blocks: DataFrame, most: int) -> DataFrame:
    """``tree, block, crown, above``: the top of each block's whole tree, and the siblings on the way there.

    ``most`` is the largest number of blocks in a tree.
    """
    tops = blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"), F.lit(0).alias("item")
    )
    if most <= 1:
        return tops.select("tree", F.col("at").alias("block"), F.col("node").alias("crown"), F.array().cast(_PATH).alias("above"))
    higher = checkpointed(_hashed(tops))
    return (
        higher.join(_above(higher, math.ceil(most / BLOCK)), ["tree", "block"])
        .select("tree", "crown", "above", F.explode("members").alias("m"))
        .select("tree", F.col("m.at").alias("block"), "crown", F.concat("m.path", "above").alias("above"))
    )


def with_proofs(rows: DataFrame, leaf_col: str, group_col: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings``, from the leaf up to the root.

    Groups follow each other by their value and rows by ``order``, nulls first and then by their leaf.  Rows
    that agree in all of these are interchangeable.  Repeated rows are leaves of their own; an empty table
    gives no rows.  Each block holds at most BLOCK rows, however large a group is.
    """
    item = F.struct(*(F.col(c) for c in rows.columns)).alias("item")
    leaves = placed(rows, [group_col], [*order, leaf_col]).select(
        F.col("group_no").alias("tree"), "at", "size", F.col(leaf_col).alias("node"), item
    )
    blocks = checkpointed(_hashed(leaves))
    largest = blocks.agg(F.max("size")).first()[0] or 0
    trees = _above(blocks, math.ceil(largest / BLOCK))
    crowns = trees.where("block = 0").select("tree", F.col("crown").alias("node"))
    groups = placed(crowns, [], ["tree"]).select(F.lit(0).alias("tree"), "at", "size", "node", F.col("tree").alias("item"))
    tops = checkpointed(_hashed(groups))
    roots = (
        tops.join(_above(tops, math.ceil((tops.agg(F.max("size")).first()[0] or 0) / BLOCK)), ["tree", "block"])
        .select("crown", "above", F.explode("members").alias("m"))
        .select(F.col("m.item").alias("tree"), F.col("crown").alias("root"), F.concat("m.path", "above").alias("to_root"))
    )
    return (
        blocks.join(trees, ["tree", "block"])
        .join(roots, "tree")
        .select(F.explode("members").alias("m"), F.col("crown").alias("subroot"), "root", "above", "to_root")
        .select("m.item.*", "subroot", "root", F.concat("m.path", "above", "to_root").alias("siblings"))
    )


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with ``siblings``."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verified_copy(
    docs: DataFrame,
    columns: Sequence[str],
    received: Mapping[str, str],
    id_col: str = "doc_id",
    group_col: str = "source",
) -> DataFrame:
    """Check a received copy of ``docs`` against the manifest of the original, row by row.

    ``columns`` are hashed in this order; ``received`` names, for columns that came back, the column with
    the received value.  Returns ``<id_col>, leaf, subroot, root, proof_sha256`` (a digest of all siblings)
    of the original, ``folded_root`` of the received row with the original's siblings, and ``verified``.
    """
    leaves = checkpointed(
        docs.select(
            F.col(id_col), F.col(group_col), leaf_digest(*columns).alias("leaf"),
            leaf_digest(*(received.get(c, c) for c in columns)).alias("received_leaf"),
        )
    )
    proofs = with_proofs(leaves, "leaf", group_col, [id_col]).withColumn("folded_root", folded(F.col("received_leaf"), F.col("siblings")))
    digits = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        id_col, "leaf", "subroot", "root", F.sha2(digits, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
