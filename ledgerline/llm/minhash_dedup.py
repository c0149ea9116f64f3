"""Near-duplicate documents by the Jaccard similarity of their sets of word pairs.

Under each of a number of permutations a set keeps both its smallest and its largest value, so half the
permutations give the same number of values.  Bands of values that agree make documents candidates; clusters of candidates are
then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType

from ledgerline.llm.common import as_bytes, checkpointed, read_table
from ledgerline.llm.components import connected_components

SIMILARITY = 80  # percent
SHINGLE_WORDS = 2
#: A pair at the threshold shares no band with a chance of (1 - 0.8 ** BAND_VALUES) ** BANDS, 1 in 100,000.
BAND_VALUES = 8
BANDS = 64
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Shingles that one task compares at a time; larger clusters are compared in pairs of parts.
PART_SHINGLES = 4_000_000
_WORDS = 1 << 20  # word hashes remembered by a task
_ROWS = 256  # shingles permuted at a time, so that their values stay in the cache

_random = np.random.default_rng(42)
_FACTORS = _random.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)
_WEIGHTS = _random.integers(0, 1 << 63, BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _random.integers(0, 1 << 63, BANDS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, hashes: dict[bytes, int], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs * _MIX + codes[i : len(codes) - size + 1 + i])
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of a non-empty set's smallest and largest values."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    low, high = np.full(PERMUTATIONS, -1, np.int32).view(np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(values), _ROWS):
        permuted = values[at : at + _ROWS] * _FACTORS
        permuted += _OFFSETS
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    kept = np.concatenate((low, high)).astype(np.uint64).reshape(BANDS, BAND_VALUES)
    return _mixed((kept * _WEIGHTS).sum(axis=1, dtype=np.uint64) + _BAND)


def _sign(size: int):
    """Per row its identifier, a digest of its set, the set's size and the band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text, hashes, size) for text in as_bytes(batch.column(1))]
            keys = [band_keys(s) if len(s) else np.empty(0, np.uint64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["id", "digest", "n_shingles", "keys"],
            )

    return sign


def linked_groups(sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[list[int]]:
    """Groups of non-empty ``sets`` connected by links, each found by visiting every set once.

    A visited set is compared with all sets not yet reached: its members are marked, and the marks are
    counted in each of them.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [flat[e - n : e] for e, n in zip(ends.tolist(), sizes.tolist())]
    marked = np.zeros(len(values), bool)
    rest, groups = np.arange(len(sets)), []
    while len(rest):
        first, rest, flat = rest[0], rest[1:], flat[sizes[rest[0]] :]
        group = [int(first)]
        for here in group:  # grows while it is visited
            if not len(rest):
                break
            marked[own[here]] = True
            lengths = sizes[rest]
            starts = np.cumsum(lengths) - lengths
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[here]] = False
            near = 100 * shared >= similarity * (lengths + sizes[here] - shared)
            if near.any():
                group += rest[near].tolist()
                flat = flat[np.repeat(~near, lengths)]
                rest = rest[~near]
        groups.append(group)
    return groups


def _compare(id_type: pa.DataType, size: int, similarity: int):
    """From rows sorted by cluster and parts: the smallest identifier that each row reaches within its group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, current = _WordHashes(), [], None

        def reached() -> pa.RecordBatch:
            rows = [(id_, s) for id_, text in held if len(s := shingle_set(text, hashes, size))]
            found = [[rows[i][0] for i in g] for g in linked_groups([s for _, s in rows], similarity)] if rows else []
            ids, least = [i for g in found for i in g], [low for g in found for low in [min(g)] * len(g)]
            alone = pa.array([current[1] == 1] * len(ids), pa.bool_())
            return pa.record_batch([pa.array(ids, id_type), pa.array(least, id_type), alone], ["id", "least", "alone"])

        for batch in batches:
            groups = zip(*(batch.column(c).to_pylist() for c in ("cluster", "parts", "low", "high")))
            for group, id_, text in zip(groups, batch.column("id").to_pylist(), as_bytes(batch.column("text"))):
                if group != current:
                    if held:
                        yield reached()
                    held, current = [], group
                held.append((id_, text))
        if held:
            yield reached()

    return compare


def _in_parts(candidates: DataFrame, part_shingles: int) -> DataFrame:
    """``candidates`` dealt to groups that fit into one task, such that any two of a cluster meet in one."""
    totals = candidates.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / part_shingles).cast("int").alias("parts"))
    rows = candidates.join(totals, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != F.col("part")) | (F.col("parts") == 1))
    return rows.withColumn("other", F.explode(others)).select(
        "id", "cluster", "parts", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` of every row of ``docs``.

    Documents link when their sets of ``shingle_words`` consecutive words share ``similarity`` percent of
    their union, which should be 80 or more for the bands to find nearly all links; ``component_id`` is the smallest identifier reachable over links.  Copies have one set and are
    compared once.  Texts that are null or have no word have an empty set and are linked with nothing.
    Rows without identifier get none as their component unless a copy has one, and rows that share an
    identifier count as one document.  An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = f"id {id_type.simpleString()}, digest binary, n_shingles long, keys array<long>"
    prints = checkpointed(texts.mapInArrow(_sign(shingle_words), signed))
    sets = checkpointed(
        prints.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    )
    met = sets.select("first", F.explode("keys").alias("key")).withColumn("low", F.min("first").over(Window.partitionBy("key")))
    clusters = connected_components(met, "first", "low").select(F.col("node").alias("first"), F.col("component").alias("cluster"))
    candidates = sets.join(clusters, "first").groupBy(F.col("first").alias("id"), "cluster").agg(F.sum("n_shingles").alias("n_shingles"))
    compared = checkpointed(
        _in_parts(candidates, part_shingles)
        .join(texts, "id")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(
            _compare(to_arrow_type(id_type), shingle_words, similarity),
            f"id {id_type.simpleString()}, least {id_type.simpleString()}, alone boolean",
        )
    )
    across = connected_components(compared.where("NOT alone"), "id", "least").toDF("first", "component")
    named = compared.where("alone").select(F.col("id").alias("first"), F.col("least").alias("component")).unionByName(across)
    known = sets.select("digest", "first").join(named.groupBy("first").agg(F.min("component").alias("component")), "first", "left")
    return prints.join(known, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first", "id").alias("component_id")
    )


def document_copies(spark: SparkSession, path: str) -> DataFrame:
    """Groups of similar documents, and whether each document is the one that its group keeps."""
    found = similar_documents(read_table(spark, path, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
