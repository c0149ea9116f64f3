"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams by rank.  A text is ranked the same
way and takes the language whose profile is least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import in_fold, read_table

PROFILE_SIZE = 300
#: Profiles are sent to every task; more labels than this are taken for a mistake in the labels.
MAX_LANGUAGES = 2000
UNDETERMINED = "und"
HELD_OUT = (4, 2)
_EDGE = 1  # stands for whatever separates words; no letter has this code point
_CHUNK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters of the lower-cased words, and their counts.

    Words are edged by a separator; an n-gram does not span two words.  A code packs up to three
    code points of 21 bits.
    """
    symbols = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    symbols = np.concatenate(([_EDGE], np.where(_letters()[symbols], symbols, _EDGE), [_EDGE]))
    edge = symbols == _EDGE
    symbols = symbols[~(edge & np.concatenate(([False], edge[:-1])))]
    edge = symbols == _EDGE
    pairs = symbols[:-1] << 21 | symbols[1:]
    triples = (pairs[:-1] << 21 | symbols[2:])[~edge[1:-1]]
    return np.unique(np.concatenate((symbols[~edge], pairs if len(symbols) > 2 else pairs[:0], triples)), return_counts=True)


def _pieces(text: str) -> Iterator[str]:
    """``text`` in bounded pieces, for counting only."""
    for at in range(0, len(text), _CHUNK):
        yield text[at : at + _CHUNK]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    if len(text) <= _CHUNK:
        return ngram_counts(text)
    codes, counts = zip(*(ngram_counts(piece) for piece in _pieces(text)))
    return _summed(np.concatenate(codes), np.concatenate(counts))


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language within a batch; texts are joined up to a bounded length."""
    for batch in batches:
        waiting: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        found: dict[str, list] = {}

        def flush(lang: str) -> None:
            for piece in _pieces("\n".join(waiting.pop(lang))):
                found.setdefault(lang, []).append(ngram_counts(piece))
            sizes[lang] = 0

        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= _CHUNK:
                flush(lang)
        for lang in list(waiting):
            flush(lang)
        for lang, parts in found.items():
            codes, counts = _summed(*(np.concatenate(x) for x in zip(*parts)))
            yield pa.record_batch([pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])


@dataclass(frozen=True)
class Profiles:
    """Ranks of the profiled n-grams (rows, sorted by code) in each language (columns)."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language least out of place, and 1 minus its share of the largest distance."""
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        codes, counts = count_ngrams(text)
        if not len(codes):
            return UNDETERMINED, 0.0
        codes = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ranks = np.where((self.codes[at] == codes)[:, None], self.ranks[at], self.size)
        away = np.abs(ranks - np.arange(len(codes))[:, None])
        away[ranks == self.size] = self.size
        distance = away.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(codes))


def train_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE
) -> Profiles:
    """Profiles of every label in ``docs``, from the n-gram counts of all its texts.

    Rows without text or label are left out.  Equal counts rank by code.  Without any labelled
    text the profiles are empty and every text is undetermined.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInArrow(_count_by_language, "lang string, code long, n long")
    counts = counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    rows = top.select("lang", "code", "rank").limit(size * MAX_LANGUAGES + 1).collect()
    if len(rows) > size * MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different language labels")
    languages = sorted({r.lang for r in rows})
    codes = np.unique(np.array([r.code for r in rows], np.int64))
    ranks = np.full((len(codes), len(languages)), size, np.int64)
    column = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        ranks[np.searchsorted(codes, r.code), column[r.lang]] = r.rank
    return Profiles(languages, codes, ranks, size)


def identify_udf(profiles: Profiles):
    """Column function ``text -> struct<lang_pred: string, score: double>``."""

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t) for t in texts.to_pylist()]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return identify


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: float = 0.0) -> DataFrame:
    """``docs`` without the rows whose language is undetermined or scores under ``least``.

    A score of 0 means that no profile has any n-gram of the text, so such rows go too.
    """
    guess = identify_udf(train_profiles(docs, text_col, lang_col))(F.col(text_col))
    return docs.where((guess["lang_pred"] != UNDETERMINED) & (guess["score"] > 0) & (guess["score"] >= least))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", *HELD_OUT)
    profiles = train_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_udf(profiles)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
