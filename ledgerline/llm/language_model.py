"""Scoring texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes the maximum-likelihood estimates given the previous word, without
context, and a uniform one.  The weights depend on how often the context was seen; they are learned by
expectation-maximisation on a deleted part of the training documents, against counts of the rest.

Counts grow with the corpus, so no task holds all of them.  Documents are read in blocks; each block
asks for the counts of just the n-grams it contains, packed per range of n-gram keys, and each range
adds up what all blocks have and answers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.common import Numbers, as_bytes, checkpointed, in_fold, packed, read_table, unpacked

HELD_OUT = (7, 2)
#: Of the training documents, the part deleted for learning the weights.
DELETED = (10, 3)
BLOCK_TOKENS = 2_000_000
#: Characters of text per range of keys; a range's share of all n-grams must fit in one task.
RANGE_CHARS = 32_000_000
FREQUENCY_BUCKETS = 20
ITERATIONS = 30
SCORED, TRAINING, PART_DELETED = 0, 1, 2
_PARTS = "block long, key_range int, deleted boolean, data binary"
_NAMES = ["block", "key_range", "deleted", "data"]
_END = xxhash.xxh64_intdigest(b"") & ~1


def _planes(values: np.ndarray) -> bytes:
    """Bytes of ``values`` by significance, which makes the zeros of small numbers neighbours."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _ngrams(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Previous token of each token, its bigram's number, and the keys of words and then bigrams.

    Word keys are even and bigram keys odd.  Every document ends with word 0, which is also the
    context of the first word of the next.
    """
    before = np.concatenate(([0], tokens[:-1]))
    pairs, number = np.unique(before.astype(np.int64) * len(words) + tokens, return_inverse=True)
    mixed = words[pairs // len(words)] * np.uint64(0x9E3779B97F4A7C15) + words[pairs % len(words)]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return before, number, np.concatenate((words, mixed | np.uint64(1)))


def _range_cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted ``keys`` pass from one range to the next."""
    edges = [(r << 64) // ranges for r in range(1, ranges)]
    return np.concatenate(([0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]))


def _rows(*rows: tuple) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.bool_(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _NAMES)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as numbered tokens; those of the deleted part are kept apart."""
    block = TaskContext.get().partitionId() << 32
    waiting: dict[bool, tuple[Numbers, list]] = {}
    sizes = {False: 0, True: 0}

    def close(deleted: bool) -> pa.RecordBatch:
        nonlocal block
        numbers, docs = waiting.pop(deleted)
        ids, roles, tokens = zip(*docs)
        words = np.array([_END, *(xxhash.xxh64_intdigest(w) & ~1 for w in list(numbers)[1:])], np.uint64)
        data = packed(list(ids), list(roles), [len(t) for t in tokens], _planes(np.concatenate(tokens)), words)
        sizes[deleted], block = 0, block + 1
        return _rows((block - 1, -1, deleted, data))

    for batch in batches:
        for doc, role, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
            deleted = role == PART_DELETED
            numbers, docs = waiting.setdefault(deleted, (Numbers({b"": 0}), []))
            words = (text or b"").lower().split() + [b""]
            docs.append((doc, role, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
            sizes[deleted] += len(words)
            if sizes[deleted] >= BLOCK_TOKENS:
                yield close(deleted)
    for deleted in list(waiting):
        yield close(deleted)


def _ask(ranges: int):
    """The n-grams of each block with their counts in its training documents, packed per range."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, deleted, data in zip(*(c.to_pylist() for c in batch.columns)):
                _, roles, lengths, tokens, words = unpacked(data)
                tokens = _values(tokens, "<i4")
                _, number, keys = _ngrams(tokens, words)
                learned = np.repeat(np.array(roles) != SCORED, lengths)
                counts = np.concatenate((
                    np.bincount(tokens[learned], minlength=len(words)),
                    np.bincount(number[learned], minlength=len(keys) - len(words)),
                )).astype(np.uint32)
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
                cuts = _range_cuts(keys, ranges)
                for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        steps = np.diff(keys[a:b], prepend=np.uint64(0))
                        yield _rows((block, r, deleted, packed(_planes(steps), _planes(counts[a:b]))))

    return ask


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """Answers of one range: for each block the counts of its n-grams over all blocks, kept and
    deleted, and as block -1 the number of training tokens and of different ones."""
    blocks, deleted, data = (table.column(c).to_pylist() for c in ("block", "deleted", "data"))
    keys, counts = zip(*((np.cumsum(_values(k, "<u8"), dtype=np.uint64), _values(c, "<u4")) for k, c in map(unpacked, data)))
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    part = np.repeat(deleted, [len(k) for k in keys])
    flat = np.concatenate(counts).astype(np.float64)
    totals = [np.bincount(where, flat * (part == p), len(distinct)).astype(np.uint64) for p in (False, True)]
    word = distinct & np.uint64(1) == 0
    seen = (totals[0] + totals[1])[word]
    answers, at = [packed(int(seen.sum()), int((seen > 0).sum()))], 0
    for k in keys:
        answers.append(packed(*(_planes(t[where[at : at + len(k)]]) for t in totals)))
        at += len(k)
    size = len(answers)
    return pa.table(
        [pa.array([-1, *blocks]), pa.array([key[0].as_py()] * size, pa.int32()), pa.array([False, *deleted]), pa.array(answers, pa.binary())],
        _NAMES,
    )


def _resolved(table: pa.Table) -> tuple:
    """Documents, lengths, tokens, previous tokens, bigram numbers and counts of one block."""
    parts = dict(zip(table.column("key_range").to_pylist(), table.column("data").to_pylist()))
    docs, _, lengths, tokens, words = unpacked(parts.pop(-1))
    tokens = _values(tokens, "<i4")
    before, number, keys = _ngrams(tokens, words)
    answers = [unpacked(parts[r]) for r in sorted(parts)]
    counts = np.empty((2, len(keys)))
    counts[:, np.argsort(keys, kind="stable")] = [np.concatenate([_values(a[i], "<u8") for a in answers]) for i in (0, 1)]
    return docs, lengths, tokens, before, len(words) + number, counts


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), FREQUENCY_BUCKETS - 1)


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: float) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(context, 1), word / max(total, 1)


def _deleted_events(total: int):
    """Tokens of the deleted part by context frequency and by both estimates from the kept part, each
    rounded to an eighth of a power of two."""

    def events(key: tuple, table: pa.Table) -> pa.Table:
        _, _, tokens, before, pairs, (kept, _) = _resolved(table)
        given, alone = _estimates(kept[pairs], kept[before], kept[tokens], total)
        steps = [np.where(p > 0, np.round(8 * np.log2(np.maximum(p, 1e-300))), 1).astype(np.int64) for p in (given, alone)]
        cells, times = np.unique(np.stack([_bucket(kept[before]), *steps]), axis=1, return_counts=True)
        return pa.table([*map(pa.array, cells), pa.array(times)], ["bucket", "given", "alone", "times"])

    return events


def learn_weights(events: np.ndarray, uniform: float) -> np.ndarray:
    """Weights of the three estimates per context frequency, by expectation-maximisation.

    ``events`` has rows of bucket, both estimates in eighths of powers of two (1: zero), and times.
    Buckets without events keep equal weights.
    """
    weights = np.full((FREQUENCY_BUCKETS, 3), 1 / 3)
    if not len(events):
        return weights
    bucket, times = events[:, 0], events[:, 3]
    chances = np.stack([*(np.where(s > 0, 0, np.exp2(s / 8)) for s in events[:, 1:3].T), np.full(len(events), uniform)], axis=1)
    for _ in range(ITERATIONS):
        share = weights[bucket] * chances
        share *= (times / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, s, FREQUENCY_BUCKETS) for s in share.T], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray, total: int, distinct: int, id_type: pa.DataType):
    def score(key: tuple, table: pa.Table) -> pa.Table:
        docs, lengths, tokens, before, pairs, counts = _resolved(table)
        seen = counts.sum(axis=0)
        given, alone = _estimates(seen[pairs], seen[before], seen[tokens], total)
        mix = weights[_bucket(seen[before])]
        chance = mix[:, 0] * given + mix[:, 1] * alone + mix[:, 2] / (distinct + 1)
        starts = np.cumsum([0, *lengths[:-1]])
        sums = [np.add.reduceat(x, starts) for x in (
            (seen[tokens] > 0).astype(np.int64),
            np.log10((seen[tokens] + 1) / (total + distinct + 1)),
            np.log10(chance),
        )]
        return pa.table([pa.array(docs, id_type), pa.array(lengths, pa.int64()), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model learns from the rows for which the column ``held_out`` is not true.  Tokens are words
    (A-Z lower-cased) and one end per text, so a null or empty text is one token.  ``n_known`` counts
    tokens seen in training, ``base_score`` is the log10 probability under add-one smoothed word
    frequencies and ``score`` that of the model.  Words and bigrams are told apart by 64-bit hashes.
    Repeated rows count and are scored each; an empty table gives no rows.
    """
    text = F.col(text_col).cast("string")
    kind = docs.select(id_col).schema[0].dataType
    role = F.when(held_out, SCORED).when(in_fold(id_col, *DELETED), PART_DELETED).otherwise(TRAINING)
    chars = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    texts = checkpointed(
        docs.select(F.col(id_col).alias("id"), role.alias("role"), text.alias("text")).mapInArrow(_read_blocks, _PARTS)
    )
    asked = texts.mapInArrow(_ask(1 + chars // RANGE_CHARS), _PARTS)
    answers = checkpointed(asked.groupBy("key_range").applyInArrow(_add_up, _PARTS))
    sums = [unpacked(bytes(r.data)) for r in answers.where("block = -1").select("data").collect()]
    total, distinct = (sum(s[i] for s in sums) for i in (0, 1))
    blocks = texts.unionByName(answers.where("block >= 0"))
    cells = (
        blocks.where("deleted").groupBy("block")
        .applyInArrow(_deleted_events(total), "bucket long, given long, alone long, times long")
        .groupBy("bucket", "given", "alone").agg(F.sum("times")).toPandas()
    )
    weights = learn_weights(cells.to_numpy(np.int64), 1 / (distinct + 1))
    schema = f"id {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    scored = blocks.groupBy("block").applyInArrow(_score(weights, total, distinct, to_arrow_type(kind)), schema)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    held_out = in_fold("doc_id", *HELD_OUT)
    scored = score_documents(read_table(spark, path, "documents").select("doc_id", "text"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
