"""Benchmark decontamination by greedy string tiling.

Test items and documents that share a run of words are tiled: the longest common run that is still
unmarked on both sides is marked, again and again.  The share of an item that tiles cover is high
for leaked passages, also when their parts were put in another order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import as_bytes, caseless, read_table

SHORTEST_TILE = 5
MIN_COVERAGE = 0.5
#: Items go to the tasks in blocks of about this many characters; documents are read once per block.
BLOCK_CHARS = 32_000_000
_BASE = 0x9E3779B97F4A7C15
FOUND = "array<struct<item:long,coverage:double,tiles:array<struct<item_start:int,doc_start:int,length:int>>>>"
_FOUND = pa.list_(
    pa.struct(
        [
            ("item", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))),
        ]
    )
)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64) of all windows of ``size`` word numbers."""
    total, power, done = np.zeros(max(0, len(words) - size + 1), np.uint64), 1, 0
    part, width = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE | 1), 1
    part ^= part >> np.uint64(29)
    while len(total):  # binary powers of the width: hash(2w) = hash(w) * base^w + hash(w)
        if size & width:
            total = total * np.uint64(pow(_BASE, width, 1 << 64)) + part[done : done + len(total)]
            done += width
        if 2 * width > size:
            break
        part = part[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
        width *= 2
    return total


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, text start, length)``: longest common runs first, none overlapping.

    A negative number is a word that matches nothing.
    """
    free = [item >= 0, text >= 0]

    def common(size: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        starts, hashes = [], []
        for words, ok in zip((item, text), free):
            taken = np.concatenate(([0], np.cumsum(~ok)))
            at = np.flatnonzero(taken[size:] == taken[:-size])
            starts.append(at)
            hashes.append(window_hashes(words, size)[at])
        return np.intersect1d(*hashes), starts, hashes

    tiles: list[tuple[int, int, int]] = []
    most = min(len(item), len(text))
    while most >= shortest:
        low, high = shortest - 1, most  # a common run of some length contains those of any lesser length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < shortest:
            break
        shared, starts, hashes = common(low)
        places = defaultdict(list)
        for at, code in zip(starts[1].tolist(), hashes[1].tolist()):
            places[code].append(at)
        for a, code in zip(starts[0].tolist(), hashes[0].tolist()):
            for b in places.get(code, ()):
                ours, theirs = slice(a, a + low), slice(b, b + low)
                if free[0][ours].all() and free[1][theirs].all() and (item[ours] == text[theirs]).all():
                    tiles.append((a, b, low))
                    free[0][ours] = free[1][theirs] = False
                    break
        most = low - 1
    return tiles


class ItemIndex:
    """A block of test items by the seeds (word runs of the shortest tile's length) they contain."""

    def __init__(self, texts: list[str], shortest: int, min_coverage: float):
        self.shortest, self.min_coverage = shortest, min_coverage
        self.numbers: dict[bytes, int] = {}
        self.items, seeds, owners, times = [], [], [], []
        for i, text in enumerate(texts):
            words = caseless(text.encode()).split()
            self.items.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64))
            own, often = np.unique(window_hashes(self.items[-1], shortest), return_counts=True)
            seeds.append(own)
            times.append(often)
            owners.append(np.full(len(own), i))
        codes = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(codes, kind="stable")
        self.seeds, self.owners = codes[order], np.concatenate(owners)[order] if owners else order
        self.times = np.concatenate(times)[order] if times else order
        self.needed = np.array([min_coverage * len(item) for item in self.items])

    def candidates(self, spans: set[tuple[int, int]]) -> list[int]:
        """Items with enough seeds in ``spans`` of the index to be covered, each seed covering its own words."""
        places = np.concatenate([np.arange(a, b) for a, b in spans])
        words = self.shortest * np.bincount(self.owners[places], self.times[places], len(self.items))
        return np.flatnonzero((words > 0) & (words >= self.needed)).tolist()

    def search(self, text: bytes | None) -> list[dict]:
        """Items covered enough by the tiles they share with ``text``; ``item`` is the place in the block."""
        words = caseless(text or b"").split()
        if len(words) < self.shortest or not len(self.seeds):
            return []
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate(([0], np.cumsum(numbers < 0)))
        at = np.flatnonzero(unknown[self.shortest :] == unknown[: -self.shortest])
        if not len(at):
            return []
        codes = window_hashes(numbers, self.shortest)[at]
        left, right = np.searchsorted(self.seeds, codes, "left"), np.searchsorted(self.seeds, codes, "right")
        seeded = right > left
        if not seeded.any():
            return []
        spread = np.zeros(len(words) + 1, np.int64)  # words outside every seed cannot be in a tile
        np.add.at(spread, at[seeded], 1)
        np.add.at(spread, at[seeded] + self.shortest, -1)
        kept = np.cumsum(spread[:-1]) > 0
        edge = kept | np.concatenate(([False], kept[:-1]))  # one unmatched word between kept runs
        places = np.flatnonzero(edge)
        around = np.where(kept, numbers, -1)[places]
        shared, found = np.unique(codes[seeded]), []
        spans = {(a, b) for a, b in zip(left[seeded].tolist(), right[seeded].tolist())}
        for i in self.candidates(spans):
            item = self.items[i]
            hits = np.flatnonzero(np.isin(window_hashes(item, self.shortest), shared))
            reach = np.unique((hits[:, None] + np.arange(self.shortest)).ravel())
            if len(reach) < self.min_coverage * len(item):  # tiles cannot cover more than the seeds do
                continue
            tiles = greedy_tiles(item, around, self.shortest)
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= self.min_coverage:
                marks = [{"item_start": a, "doc_start": int(places[b]), "length": n} for a, b, n in tiles]
                found.append({"item": i, "coverage": coverage, "tiles": marks})
        return found


def _search_udf(index: ItemIndex):
    @arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.search(t) for t in as_bytes(texts)], _FOUND)

    return search


def _blocks(items: DataFrame, id_col: str, text_col: str, shortest: int, min_coverage: float) -> Iterator[tuple[list, ItemIndex]]:
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = -(-chars // BLOCK_CHARS)
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()
        yield [r.id for r in rows], ItemIndex([r.text for r in rows], shortest, min_coverage)


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = SHORTEST_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """``<id_col>, <item_id_col>, coverage, tiles`` for each document that contains a test item.

    ``coverage`` is the share of the item's words in tiles of at least ``shortest`` words; places in
    ``tiles`` count words.  Words are compared without case and punctuation.  A null or empty text
    contains nothing, and items of fewer words than the shortest tile are not searched for.
    Repeated documents are each reported; repeated items once.
    """
    found = [
        docs.select(F.col(id_col), F.inline(_search_udf(index)(F.col(text_col).cast("string")))).select(
            id_col,
            F.element_at(F.from_json(F.lit(_json(ids)), f"array<{dict(items.dtypes)[item_id_col]}>"), F.col("item").cast("int") + 1).alias(item_id_col),
            "coverage",
            "tiles",
        )
        for ids, index in _blocks(items, item_id_col, item_text_col, shortest, min_coverage)
    ]
    if not found:
        nothing = docs.select(id_col, F.lit(None).cast(dict(items.dtypes)[item_id_col]).alias(item_id_col))
        tiles = "array<struct<item_start:int,doc_start:int,length:int>>"
        return nothing.withColumns({"coverage": F.lit(None).cast("double"), "tiles": F.lit(None).cast(tiles)}).where("false")
    return reduce(DataFrame.unionByName, found)


def _json(ids: list) -> str:
    import json

    return json.dumps(ids)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = SHORTEST_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """``docs`` without those that contain a test item."""
    for _, index in _blocks(items, item_id_col, item_text_col, shortest, min_coverage):
        docs = docs.where(F.size(_search_udf(index)(F.col(text_col).cast("string"))) == 0)
    return docs


def leaked_items(spark: SparkSession, path: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item, its coverage and the tiles."""
    return contaminated(read_table(spark, path, "documents").select("doc_id", "text"), read_table(spark, path, "benchmark"))
