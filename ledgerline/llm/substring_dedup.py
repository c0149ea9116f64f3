"""Removing passages that occur more than once, exactly.

A window is a fixed number of consecutive words; its minimiser is the word run in it with the least
hash.  Neighbouring windows mostly share their minimiser, so they travel together, as one string (a
super-k-mer), to the bucket of that minimiser.  Equal windows have equal minimisers and meet there,
where they are compared word by word.  Frequent word runs are no minimisers, so a common phrase does not
gather the texts around it.  Windows made of nothing else, such as those of a passage in every document, are
counted by their 128-bit digests instead: a block sends each once, and no task sees all their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.common import Numbers, as_bytes, checkpointed, packed, read_table, unpacked
from ledgerline.llm.decontamination import window_hashes

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
#: Occurrences from which a word run is frequent, estimated from one of SAMPLED places.
FREQUENT, SAMPLED = 10_000, 256
#: At most so many of them, the most frequent, are told apart; every task gets the list.
MOST_FREQUENT = 1_000_000
#: Windows of one minimiser that are counted at once; more take several passes over its strings.
WINDOWS_AT_ONCE = 500_000
BLOCK_WORDS = 1_000_000
#: Characters of text per range of minimisers; a range's super-k-mers must fit in one task.
RANGE_CHARS = 16_000_000
_PARTS = "block long, key_range int, data binary"
_KINDS = [("block", pa.int64()), ("key_range", pa.int32()), ("data", pa.binary())]
_TEXTS, _COMMON = -1, -2  # instead of a range: a block's documents, and places of common windows


def common_windows(runs: np.ndarray, width: int, frequent: np.ndarray) -> np.ndarray:
    """For each window of ``width`` neighbouring word runs, whether all of them are frequent."""
    if not len(frequent):
        return np.zeros(len(runs) - width + 1, bool)
    known = frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
    total = np.concatenate(([0], np.cumsum(known)))
    return total[width:] - total[:-width] == width


def window_starts(words: int, lengths: list[int], window: int) -> np.ndarray:
    """For each window of a block, whether it lies in one document."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return np.arange(words - window + 1) + window <= ends[: words - window + 1]


def super_kmers(
    codes: np.ndarray, lengths: list[int], window: int, run: int, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each super-k-mer of a block.

    ``codes`` are the word hashes of all documents in a row and ``lengths`` their words; no window
    spans two documents.  Windows of frequent runs alone are left out.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < window:
        return none, none, none.astype(np.uint64)
    runs, last = window_hashes(codes, run), np.iinfo(np.uint64).max
    order = runs
    if len(frequent):
        order = np.where(frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs, last, runs)
    least = np.concatenate([
        at + np.arange(len(part)) + part.argmin(axis=1)
        for at in range(0, len(codes) - window + 1, 1 << 16)
        for part in [np.lib.stride_tricks.sliding_window_view(order, window - run + 1)[at : at + (1 << 16)]]
    ])
    keys = runs[least]
    starts = np.flatnonzero(window_starts(len(codes), lengths, window) & ~common_windows(runs, window - run + 1, frequent))
    if not len(starts):
        return none, none, none.astype(np.uint64)
    new = (np.diff(starts) > 1) | (np.diff(least[starts]) != 0)
    first = np.concatenate(([0], np.flatnonzero(new) + 1))
    keys = keys[starts[first]] * np.uint64(0x9E3779B97F4A7C15)  # least hashes are small; spread them evenly
    return starts[first], np.diff(np.append(first, len(starts))), keys ^ keys >> np.uint64(32)


def _rows(*rows: tuple) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, (_, k) in zip(zip(*rows), _KINDS)], [n for n, _ in _KINDS])


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: identifiers, numbers of words, and all words."""
    block, size, docs = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            words = (text or b"").split()
            docs.append((doc, len(words), b" ".join(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield _rows((block, _TEXTS, _block(docs)))
                block, size, docs = block + 1, 0, []
    if docs:
        yield _rows((block, _TEXTS, _block(docs)))


def _block(docs: list[tuple]) -> bytes:
    ids, lengths, texts = zip(*docs)
    return packed(list(ids), list(lengths), b" ".join(t for t in texts if t))


def _sample(run: int, sampled: int):
    """Hashes of word runs at random places of each block."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                words = unpacked(data)[2].split()
                at = np.flatnonzero(np.random.default_rng(block).random(max(0, len(words) - run + 1)) * sampled < 1)
                codes = np.array([xxhash.xxh64_intdigest(w) for i in at.tolist() for w in words[i : i + run]], np.uint64)
                yield pa.record_batch([pa.array(window_hashes(codes, run)[::run].astype(np.int64))], ["run"])

    return sample


def frequent_runs(blocks: DataFrame, run: int) -> np.ndarray:
    """Sorted hashes of the word runs that are frequent in all blocks together."""
    counts = blocks.mapInArrow(_sample(run, SAMPLED), "run long").groupBy("run").count()
    most = counts.where(F.col("count") >= FREQUENT / SAMPLED).orderBy(F.desc("count"), "run").limit(MOST_FREQUENT)
    rows = most.select("run").collect()
    return np.sort(np.array([r.run for r in rows], np.int64).astype(np.uint64))


def _hashed(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a block and their hashes; each different word is hashed once."""
    words, numbers = text.split(), Numbers()
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return words, np.array([xxhash.xxh64_intdigest(w) for w in numbers] or [0], np.uint64)[codes]


def _offsets(words: list[bytes]) -> np.ndarray:
    """Where each word starts in the block's text; the last is past its end."""
    return np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))


def _common(window: int, run: int, frequent: np.ndarray):
    """Each different common window of a block once, with its places there."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                _, lengths, text = unpacked(data)
                words, codes = _hashed(text)
                if len(words) < window:
                    continue
                alone = common_windows(window_hashes(codes, run), window - run + 1, frequent)
                starts = np.flatnonzero(alone & window_starts(len(words), lengths, window))
                if not len(starts):
                    continue
                offsets, seen = _offsets(words), Numbers()
                spans = zip(offsets[starts].tolist(), (offsets[starts + window] - 1).tolist())
                number = np.array([seen[xxhash.xxh3_128_digest(text[a:b])] for a, b in spans])
                order = np.argsort(number, kind="stable")
                places = np.split(starts[order].astype(np.int32), np.flatnonzero(np.diff(number[order])) + 1)
                columns = [pa.array([block] * len(seen), pa.int64()), pa.array(list(seen), pa.binary()), pa.array([p.tobytes() for p in places], pa.binary())]
                yield pa.record_batch(columns, ["block", "digest", "places"])

    return common


def repeated_common(blocks: DataFrame, window: int, run: int, frequent: np.ndarray) -> DataFrame:
    """The places of common windows that occur more than once, for each block."""
    found = checkpointed(blocks.mapInArrow(_common(window, run, frequent), "block long, digest binary, places binary"))
    bytes_of_one = np.dtype(np.int32).itemsize
    repeated = found.groupBy("digest").agg(F.sum(F.length("places")).alias("_size")).where(F.col("_size") > bytes_of_one)
    return found.join(repeated, "digest", "left_semi").select("block", F.lit(_COMMON).alias("key_range"), F.col("places").alias("data"))


def _send(ranges: int, window: int, run: int, frequent: np.ndarray):
    """The super-k-mers of each block, packed per range of minimisers with their places."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                _, lengths, text = unpacked(data)
                words, codes = _hashed(text)
                starts, counts, keys = super_kmers(codes, lengths, window, run, frequent)
                # Passages with windows that repeat within the block must be looked at even if nothing else has them.
                _, where, times = np.unique(window_hashes(codes, window), return_inverse=True, return_counts=True)
                repeats = np.concatenate(([0], np.cumsum(times[where] > 1)))
                again = repeats[starts + counts] > repeats[starts] if len(starts) else np.zeros(0, bool)
                offsets = _offsets(words)
                order = np.argsort(keys, kind="stable")
                starts, counts, keys, again = starts[order], counts[order], keys[order], again[order]
                edges = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
                cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
                begin, end = offsets[starts], offsets[starts + counts + window - 1] - 1
                for r, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
                    if b > a:
                        sent = Numbers()  # equal strings of the block travel once
                        number = [sent[text[x:y]] for x, y in zip(begin[a:b].tolist(), end[a:b].tolist())]
                        # Half of a key will do within a range: minimisers that share it are only compared in vain.
                        part = (keys[a:b].astype(np.uint32), again[a:b], np.array(number, np.int32), b"\n".join(sent), starts[a:b].astype(np.int32))
                        yield _rows((block, r, packed(*part, level=6)))

    return send


def repeated_windows(strings: list[bytes], times: list[int], window: int) -> dict[bytes, int]:
    """For each super-k-mer of one minimiser a bit per window, set if the window occurs elsewhere.

    ``times`` says how often each string occurs.
    """
    split = [string.split(b" ") for string in strings]
    passes = 1 + sum(len(words) - window + 1 for words in split) // WINDOWS_AT_ONCE
    masks = dict.fromkeys(strings, 0)
    for turn in range(passes):
        counts: Counter = Counter()
        for words, n in zip(split, times):
            for _, w in _windows(words, window, passes, turn):
                counts[w] += n
        for string, words in zip(strings, split):
            masks[string] |= sum(1 << i for i, w in _windows(words, window, passes, turn) if counts[w] > 1)
    return masks


def _windows(words: list[bytes], window: int, passes: int, turn: int) -> Iterator[tuple[int, bytes]]:
    """The windows of one super-k-mer whose turn it is, with their numbers."""
    for i in range(len(words) - window + 1):
        text = b" ".join(words[i : i + window])
        if passes == 1 or xxhash.xxh64_intdigest(text) % passes == turn:
            yield i, text


def _compare(window: int):
    """Answers of one range: per block the places of super-k-mers with repeated windows, and masks of those."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_pylist()
        sent = [unpacked(d) for d in table.column("data").to_pylist()]
        strings = [s[3].split(b"\n") for s in sent]
        sizes = [len(s[0]) for s in sent]
        keys, again = (np.concatenate([s[i] for s in sent]) for i in (0, 1))
        owner = np.repeat(np.arange(len(sent)), sizes)
        number = np.concatenate([s[2] for s in sent])
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        first = np.concatenate(([0], cuts))
        many = np.diff(np.append(first, len(keys)))
        masks = np.zeros(len(keys), np.uint64)
        for at in np.flatnonzero((many > 1) | again[order[first]]).tolist():
            places = order[first[at] : first[at] + many[at]].tolist()
            here = [strings[owner[p]][number[p]] for p in places]
            times = Counter(here)
            found = repeated_windows(list(times), list(times.values()), window)
            masks[places] = [found[s] for s in here]
        answers = [packed(s[4][m > 0], m[m > 0]) for s, m in zip(sent, np.split(masks, np.cumsum(sizes)[:-1]))]
        return pa.table([pa.array(blocks), pa.array([key[0].as_py()] * len(blocks), pa.int32()), pa.array(answers, pa.binary())], [n for n, _ in _KINDS])

    return compare


def _cut(window: int, id_type: pa.DataType):
    def cut(key: tuple, table: pa.Table) -> pa.Table:
        parts = {_COMMON: []}
        for kind, data in zip(table.column("key_range").to_pylist(), table.column("data").to_pylist()):
            if kind == _COMMON:
                parts[kind].append(data)
            else:
                parts[kind] = data
        common = np.frombuffer(b"".join(parts.pop(_COMMON)), np.int32)
        docs, lengths, text = unpacked(parts.pop(_TEXTS))
        words = text.split()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, common, 1)
        np.add.at(change, common + window, -1)
        for starts, masks in map(unpacked, parts.values()):
            for bit in range(int(masks.max()).bit_length() if len(masks) else 0):
                at = starts[masks >> np.uint64(bit) & np.uint64(1) == 1] + bit
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, kept, at = [], [], 0
        for n in lengths:
            mine = gone[at : at + n]
            removed.append(int(mine.sum()))
            kept.append(b" ".join(w for w, g in zip(words[at : at + n], mine.tolist()) if not g) if removed[-1] else b" ".join(words[at : at + n]))
            at += n
        return pa.table(
            [pa.array(docs, id_type), pa.array(lengths, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept_text"],
        )

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``<id_col>, n_words, n_removed, kept_text`` of every row of ``docs``.

    A word is removed if it lies in a window whose words also start anywhere else, in the same text
    or another; all copies go.  Windows are judged on the input.  ``kept_text`` joins the words left by one
    space.  Texts shorter than the window, null and empty ones lose nothing (null counts as empty);
    repeated rows are copies of each other.  ``window`` is from 5 to 68 words.
    """
    if not MINIMISER_WORDS <= window <= MINIMISER_WORDS + 63:
        raise ValueError("a window has 5 to 68 words")
    text = F.col(text_col).cast("string")
    kind = docs.select(id_col).schema[0].dataType
    chars = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    blocks = checkpointed(docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(_read_blocks, _PARTS))
    frequent = frequent_runs(blocks, MINIMISER_WORDS)
    sent = blocks.mapInArrow(_send(1 + chars // RANGE_CHARS, window, MINIMISER_WORDS, frequent), _PARTS)
    answers = sent.groupBy("key_range").applyInArrow(_compare(window), _PARTS)
    if len(frequent):
        answers = answers.unionByName(repeated_common(blocks, window, MINIMISER_WORDS, frequent))
    schema = f"id {kind.simpleString()}, n_words long, n_removed long, kept_text string"
    return blocks.unionByName(answers).groupBy("block").applyInArrow(_cut(window, to_arrow_type(kind)), schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, path, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
