"""The trie of conversations that start alike, and what a cache of shared starts would save.

A node stands for one sequence of first turns.  An Euler tour enters every node before its children and leaves it after
them; with the place of both arcs on the tour, sums over a subtree are differences of running sums.  The
tour is a linked list of arcs that no single machine holds: it is ranked piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed
from ledgerline.llm.places import placed

#: Turns of a conversation whose running digests are computed in one piece.
CHUNK_TURNS = 1024
#: First turns by which nodes are laid out, so that most arcs lie near the next one of the tour.
ROUTE_TURNS = 4
#: Arcs of one piece, and pieces joined to one in each further step, as powers of two.
PIECE_BITS, JOINED_BITS = 17, 4
_ID_BITS = 16  # identifiers of one range are listed in one string
_ROUTE = [f"route{i}" for i in range(ROUTE_TURNS)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with digests of its conversation up to it (``a, b``) and before it (``up_a, up_b``).

    A digest is the exclusive-or of the hashes of the turns with their places, 128 bits in all, so parts of
    a long conversation are digested apart.
    """
    chunk = ["conv_id", "chunk"]
    hashed = turns.select(
        "conv_id", "at", "size", F.octet_length("text").alias("bytes"),
        F.shiftright("at", CHUNK_TURNS.bit_length() - 1).alias("chunk"),
        *(F.xxhash64(F.lit(seed), "at", "role", "text").alias(name) for seed, name in enumerate(("own_a", "own_b"))),
    )
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    chunks = (
        hashed.groupBy(*chunk)
        .agg(
            F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"),
            *(F.max(F.when(F.col("at") == i, F.col("own_a"))).alias(r) for i, r in enumerate(_ROUTE)),
        )
        .select(
            *chunk,
            F.coalesce(F.bit_xor("a").over(earlier), zero).alias("before_a"),
            F.coalesce(F.bit_xor("b").over(earlier), zero).alias("before_b"),
            *(F.max(r).over(whole).alias(r) for r in _ROUTE),
        )
    )
    so_far = Window.partitionBy(*chunk).orderBy("at")
    running = hashed.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
    a, b = F.col("a").bitwiseXOR(F.col("before_a")), F.col("b").bitwiseXOR(F.col("before_b"))
    return running.join(chunks, chunk).select(
        "conv_id", "at", "size", "bytes", a.alias("a"), b.alias("b"),
        a.bitwiseXOR(F.col("own_a")).alias("up_a"), b.bitwiseXOR(F.col("own_b")).alias("up_b"),
        *(F.when(F.col("at") >= i, F.col(r)).alias(r) for i, r in enumerate(_ROUTE)),
    )


def _walk(bits: int) -> Callable[[pa.Table], pa.Table]:
    """Sums along the parts of a linked list that lie in one piece, by doubling the steps backwards."""

    def walk(piece: pa.Table) -> pa.Table:
        ids, after, leaves, saved = (piece.column(c).to_numpy() for c in ("id", "after", "leaves", "saved"))
        order = np.argsort(ids)
        ids, after, own = ids[order], after[order], np.stack((leaves[order], saved[order]))
        place = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
        within = ids[place] == after
        head = np.arange(len(ids))
        head[place[within]] = np.flatnonzero(within)
        before = np.where(head == np.arange(len(ids)), 0, own[:, head])
        while (head[head] != head).any():
            before += before[:, head]
            head = head[head]
        columns = [ids, ids[head], *before, np.where(within, -1, after), ~within, *(before + own)]
        return pa.table(columns, names=["id", "head", "leaves", "saved", "after", "last", "leaves_to", "saved_to"])

    return walk


def ranked(arcs: DataFrame, bits: int = PIECE_BITS, joined_bits: int = JOINED_BITS) -> DataFrame:
    """``id, leaves, saved``: the sums of both columns over all arcs before each on the tour.

    ``arcs`` has ``id`` from 0 on and ``after``, the arc that follows (-1 after the last one).  Each piece of 2**bits
    identifiers is walked on its own; the stretches found there are the arcs of a shorter tour, ranked likewise.
    """
    most = arcs.agg(F.max("id")).first()[0] or 0

    def step(rows: DataFrame, bits: int) -> DataFrame:
        schema = "id long, head long, leaves long, saved long, after long, last boolean, leaves_to long, saved_to long"
        walked = checkpointed(rows.groupBy(F.shiftright("id", bits)).applyInArrow(_walk(bits), schema))
        if most >> bits == 0:
            return walked.select("id", "leaves", "saved")
        stretches = walked.where("last").select(F.col("head").alias("id"), "after", F.col("leaves_to").alias("leaves"), F.col("saved_to").alias("saved"))
        starts = step(stretches, bits + joined_bits).toDF("head", "leaves_from", "saved_from")
        return walked.join(starts, "head").select(
            "id", (F.col("leaves") + F.col("leaves_from")).alias("leaves"), (F.col("saved") + F.col("saved_from")).alias("saved")
        )

    return step(arcs, bits)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists joined by commas, from rows sorted by node and place of the list."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(text.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "ends_sha256"])


def _endings(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of every node at which conversations end."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = ends.groupBy("a", "b", F.shiftright("conv_id", _ID_BITS).alias("range")).agg(ids.alias("ids"))
    in_order = lists.repartition("a", "b").sortWithinPartitions("a", "b", "range")
    return in_order.mapInArrow(_listed, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every sequence of first turns (``role, text``) in ``turns``, the empty one included.

    Turns of a ``conv_id`` (an integer) are taken by ``turn``, null first, then by role and text; a null
    role or text is empty and repeated turns count.  ``conversations`` may name further conversations that
    have no turn.  Rows without ``conv_id`` are left out, and without any conversation there are no rows.

    ``conv_id`` is the smallest conversation that starts with the sequence, ``depth`` its turns and ``n_convs`` the
    number of such conversations.  ``n_leaves`` counts the sequences in the node's subtree that nothing
    follows, and ``saved_tokens`` adds up the bytes of last turns there that a cache spares: all but the first use.
    ``ends_sha256`` is a digest of the conversations that end with the sequence.
    """
    empty = F.lit("")
    texts = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    starts = checkpointed(_prefixes(placed(texts, ["conv_id"], ["turn", "role", "text"])))
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    alone = [zero.alias("a"), zero.alias("b")]
    everyone = starts.where("at = 0").select("conv_id")
    ends = starts.where("at = size - 1").select("conv_id", "a", "b")
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(everyone, "conv_id", "left_anti")
        everyone, ends = everyone.unionByName(silent), ends.unionByName(silent.select("conv_id", *alone))
    roots = everyone.select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).alias("bytes"), *alone, none.alias("up_a"), none.alias("up_b"), *(none.alias(r) for r in _ROUTE)
    )
    same = ["depth", "bytes", "up_a", "up_b", *_ROUTE]  # equal in all rows of a node
    nodes = (
        starts.withColumn("depth", F.col("at") + 1).drop("at", "size").unionByName(roots)
        .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in same))
    )
    tree = checkpointed(_linked(nodes))

    no, parent, first, beside = (F.col(c) for c in ("no", "parent_no", "first_no", "beside_no"))
    childless = first.isNull().cast("long")
    enter = F.struct(
        (2 * no).alias("id"), F.coalesce(2 * first, 2 * no + 1).alias("after"), childless.alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    leave = F.struct(
        (2 * no + 1).alias("id"), F.coalesce(2 * beside, 2 * parent + 1, F.lit(-1)).alias("after"), zero.alias("leaves"), zero.alias("saved")
    )
    sums = ranked(tree.select(F.inline(F.array(enter, leave))))
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("no")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )
    return tree.join(subtrees, "no").join(_endings(ends), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` numbered along their routes, with the numbers of parent, first child and next sibling."""
    nodes = placed(nodes, [], [*_ROUTE, "conv_id", "depth"]).withColumnRenamed("at", "no").drop("group_no", "size", *_ROUTE)
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("no").alias("parent_no"), F.col("conv_id").alias("parent_conv_id"))
    children = placed(nodes.where("depth > 0"), ["up_a", "up_b"], ["no"], about=parents).drop("group_no")
    firsts = children.where("at = 0").select(F.col("parent_no").alias("no"), F.col("no").alias("first_no"), F.col("size").alias("n_children"))
    nexts = children.where("at > 0").select("parent_no", (F.col("at") - 1).alias("at"), F.col("no").alias("beside_no"))
    linked = children.drop("size").unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    return linked.join(firsts, "no", "left").join(nexts, ["parent_no", "at"], "left")

