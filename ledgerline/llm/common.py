"""What the operators share: reading tables, cutting lineage, and the fold of a document."""

from __future__ import annotations

import pickle
import unicodedata
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.output import ensure_checkpoint_dir


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def shipped_text(name: str) -> str:
    """A text file of the package's ``data`` folder."""
    return files("ledgerline.llm").joinpath("data", name).read_text("utf-8")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so a lost executor costs no rerun."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the identifier's text leaves ``fold``; false for a null identifier."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of an Arrow string column; ``bytes.split()`` splits at ASCII white space only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


#: Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: bytes) -> bytes:
    """``text`` folded for matching words; offsets stay the same."""
    return text.translate(_PLAIN)


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """Whether each code point is a letter, mark or digit."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), bool, 0x110000)


def caseless(text: bytes) -> bytes:
    """``text`` folded for matching words of any script: without case, accents composed, and blanks for
    all characters that are no letter, mark or digit.  Offsets may change, the number of words does not."""
    if text.isascii():
        return plain(text)
    folded = unicodedata.normalize("NFC", text.decode("utf-8", "replace").casefold())
    codes = np.frombuffer(folded.encode("utf-32-le"), "<u4")
    return np.where(word_characters()[codes], codes, 32).astype("<u4").tobytes().decode("utf-32-le").encode()


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def packed(*parts, level: int = 1) -> bytes:
    """Intermediate values of one block of documents as one compressed column value."""
    return zstandard.ZstdCompressor(level=level).compress(pickle.dumps(parts, protocol=5))


def unpacked(data: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))
