"""Packing token sequences from similar documents, in the order of a space-filling curve.

A document's hashed n-gram vector is projected to three dimensions and placed on a Hilbert curve.
Documents are sorted by that place across the cluster, and each partition packs its stretch of the
curve, so neighbours share sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from ledgerline.llm.common import as_bytes, read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
FEATURES, DIMENSIONS, BITS = 1024, 3, 20
_CHUNK = 1 << 20
#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (``bits``-bit coordinates)."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def document_vector(text: bytes | None) -> np.ndarray:
    """Unit vector of hashed byte trigrams; zero for texts of fewer than three bytes."""
    counts = np.zeros(FEATURES)
    data = np.frombuffer(text or b"", np.uint8)
    for at in range(0, len(data) - 2, _CHUNK):
        part = data[at : at + _CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> 22, minlength=FEATURES)
    return counts / (np.linalg.norm(counts) or 1.0)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    signs = np.random.default_rng(42).integers(0, 2, (FEATURES, DIMENSIONS)) * 2 - 1
    return signs / np.sqrt(FEATURES)


@arrow_udf(LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    vectors = [document_vector(t) @ _directions() for t in as_bytes(texts)]
    points = (np.array(vectors).reshape(-1, DIMENSIONS) + 1) / 2 * ((1 << BITS) - 1)
    return pa.array(hilbert_index(points.astype(np.int64), BITS))


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Token numbers of a text, without added special tokens, by a tokenizer's JSON definition.

    Plain byte-level BPE whose numbers follow the order of its merges runs in ``tiktoken``, which
    gives the same numbers several times faster; any other kind runs in ``tokenizers``.
    """
    tokenizer = Tokenizer.from_str(definition)

    def slow(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    parts = json.loads(definition)
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    added = parts.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
        and split.get("use_regex") and not parts.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
    )
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])] if plain else []
    if not plain or any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return slow
    symbols, special = _byte_symbols(), {t["content"]: t["id"] for t in added}
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(fast.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # about a million blanks in a row exceed what the pattern can step back over
            return slow(text)

    return encode


def _pack(definition: str, length: int, end: int, id_type: pa.DataType):
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(definition), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []  # pieces of the sequence being filled: id, start, tokens, document's length
        filled = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def table() -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(names)
            batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end)).astype("<u4")
                at = 0
                while at < len(ids):
                    piece = ids[at : at + length - filled]
                    waiting.append((doc, at, piece, len(ids)))
                    at += len(piece)
                    filled += len(piece)
                    if filled == length:
                        close(waiting)
                        waiting, filled = [], 0
                if len(rows) >= 4096:
                    yield table()
        # The partition's last tokens fill sequences of falling powers of two, which need no padding.
        while filled:
            size, pieces = 1 << (filled.bit_length() - 1), []
            filled -= size
            while size:
                doc, start, ids, total = waiting.pop(0)
                if len(ids) > size:
                    waiting.insert(0, (doc, start + size, ids[size:], total))
                pieces.append((doc, start, ids[:size], total))
                size -= len(pieces[-1][2])
            close(pieces)
        yield table()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
    end: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pieces of documents, packed in sequences of ``length`` tokens along the curve.

    Returns ``<id_col>, start, length, ids, doc_tokens, sequence_id, offset`` per piece: ``ids`` are
    its token numbers (little-endian, 32 bits each), ``start`` counts the document's tokens before
    it and ``offset`` those before it in its sequence.  Every document ends with the token ``end``,
    so a null or empty text is that token alone.  Documents are cut where a sequence is full; only
    the end of a partition makes shorter sequences, of lengths that are powers of two.  Repeated
    rows are packed each; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.select(id_col).schema[0].dataType
    text = F.col(text_col).cast("string")
    placed = docs.select(F.col(id_col).alias("id"), text.alias("text"), curve_place(text).alias("place"))
    # Copies share a place on the curve; the other keys spread them over partitions.
    order = ["place", F.xxhash64("id"), "id"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    from pyspark.sql.pandas.types import to_arrow_type

    schema = f"id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return ordered.mapInArrow(_pack(definition, length, end, to_arrow_type(kind)), schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, path: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's tokens.

    The tokenizer is ``tokenizer_file``, by default the byte-level one in ``$TOKENIZER_DIR``.
    """
    return packed_digest(read_table(spark, path, "documents"), tokenizer_file)


def packed_digest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
