"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius are found by meeting in the middle: each emits every variant
within half the radius, equal variants meet in a shuffle, and the pairs that met are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import as_bytes, checkpointed, read_table
from ledgerline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: An odd radius leaves one bit over after halving: one of this many blocks is then left out.
BLOCKS = 4
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingle hashes have it; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1 :]
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(stops)]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(stops), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), stops[at : at + _CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(stops), bitorder="little").view("<u8")[0])


def _fingerprint_udf(shingle_words: int):
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = np.array([simhash(t, shingle_words) for t in as_bytes(texts)], np.uint64)
        return pa.array(prints.view(np.int64))

    return fingerprint


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks of up to ``most`` of the lowest ``bits`` bits, none included."""
    masks = [sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)]
    return np.array(masks, np.uint64)


def variants_of(prints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Per step one variant of each fingerprint, such that any two fingerprints within
    ``max_distance`` have a variant in common.

    An even radius is split in two equal halves.  With an odd one, some block of the fingerprint
    holds a differing bit; with that block left out the rest differs in an even radius again.  The
    number of the block takes its place, so variants of different blocks do not meet.
    """
    if max_distance % 2 == 0:
        for flip in _flips(64, max_distance // 2):
            yield prints ^ flip
        return
    width = 64 // BLOCKS
    low = np.uint64((1 << (64 - width)) - 1)
    for block in range(BLOCKS):
        shift = width * (BLOCKS - 1 - block)
        turned = (prints << np.uint64(shift)) | (prints >> np.uint64(64 - shift) if shift else np.uint64(0))
        kept = (turned & low) | np.uint64(block << (64 - width))
        for flip in _flips(64 - width, (max_distance - 1) // 2):
            yield kept ^ flip


def _emit(max_distance: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            own = batch.column(0)
            for variant in variants_of(prints, max_distance):
                yield pa.record_batch([pa.array(variant.view(np.int64)), own], ["variant", "fingerprint"])

    return emit


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` that connect ``prints`` as all such links would: a forest,
    found by visiting each fingerprint once against those not yet reached."""
    rest, links = prints, []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            here = frontier.pop()
            near = np.bitwise_count(rest ^ here) <= max_distance
            found = rest[near]
            links += [(here, x) for x in found]
            frontier += list(found)
            rest = rest[~near]
    return links


def _verify(max_distance: int):
    """Links among the fingerprints of each variant, from rows sorted by variant."""

    def links_of(variant: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(variant[1:] != variant[:-1]) + 1
        starts, sizes = np.concatenate(([0], cuts)), np.diff(np.concatenate(([0], cuts, [len(variant)])))
        two = starts[sizes == 2]
        a, b = prints[two], prints[two + 1]
        near = np.bitwise_count(a ^ b) <= max_distance
        left, right = [a[near]], [b[near]]
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if found := spanning_links(prints[at : at + size], max_distance):
                pairs = np.array(found, np.uint64)
                left.append(pairs[:, 0])
                right.append(pairs[:, 1])
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
        return pa.record_batch(
            [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)], ["a", "b"]
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows whose variant may go on in the next batch
        for batch in batches:
            variant, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(variant):
                continue
            held.append((variant, prints.view(np.uint64)))
            if held[0][0][0] == variant[-1]:
                continue
            variant, prints = (np.concatenate(x) for x in zip(*held))
            last = np.searchsorted(variant, variant[-1])
            yield links_of(variant[:last], prints[:last])
            held = [(variant[last:], prints[last:])]
        if held:
            yield links_of(*(np.concatenate(x) for x in zip(*held)))

    return verify


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest identifier reachable over links.  Copies share a fingerprint
    and are linked through it, however many there are, so the search runs over distinct
    fingerprints only.  A text that is null or has no word has fingerprint zero and is linked like
    any other.  Null identifiers never name a component (one of such rows alone gets null).
    Repeated rows give repeated results; an empty table gives none.
    """
    prints = checkpointed(
        docs.select(F.col(id_col), _fingerprint_udf(shingle_words)(F.col(text_col).cast("string")).alias("fingerprint"))
    )
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    met = (
        firsts.select("fingerprint")
        .mapInArrow(_emit(max_distance), "variant long, fingerprint long")
        .repartition("variant")
        .sortWithinPartitions("variant")
    )
    links = met.mapInArrow(_verify(max_distance), "a long, b long")
    reached = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(reached, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with the smallest identifier of each group of near-duplicates kept.

    Repeated rows (same identifier and text) are kept once.  Rows without identifier are only
    compared exactly.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    extra = found.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns).dropDuplicates([id_col, text_col])


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of the documents: fingerprint and component of every document."""
    return near_duplicates(read_table(spark, path, "documents").select("doc_id", "text"))
