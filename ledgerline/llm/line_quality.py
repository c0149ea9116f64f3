"""Line-first cleaning: each line is judged, failing lines go, and a document that lost too much
of its text goes too."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from ledgerline.llm.common import as_bytes, read_table

#: Least share of a document's words that must be left after cleaning.
MIN_LEFT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Where a sentence ends; a line of text has one, even if its last sentence was cut off.  The second part has the
#: marks of other scripts: Chinese, Indic, Arabic, Armenian, Ethiopic, Khmer, Burmese, Tibetan, Mongolian and Syriac.
#: Thai and Lao have none, so a line with a word of theirs counts as text.
SENTENCE_END = re.compile(
    r"[.!?…:;][\"'”’»)\]]*(?=\s|$)"
    "|[。！？．｡।॥؟۔؛։՜՞።፧፨។៕။၊།༎᠃᠉܀܁܂]"
    "|[\u0e01-\u0e4e\u0e81-\u0ecd]{4}"
)
#: Symbols and repeated marks that running text has few of, and the most of them per word.
NOISE = re.compile(r"[#*$%&|<>{}=~^\\]|[!?]{2,}")
MAX_NOISE = 0.3
#: What separates the entries of menus and link lists, and the most of them in a line of text.
NAVIGATION = re.compile(r"[|›»•→]|\s[>/]\s")
MAX_SEPARATORS = 2
#: Phrases of page furniture; a line of at most MAX_BOILERPLATE_WORDS words with one of them fails.
BOILERPLATE = re.compile(
    "all rights reserved|accept cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    "|skip to content|sign up for|subscribe to our|log in to|click here|read more|share this|lorem ipsum",
    re.IGNORECASE,
)
MAX_BOILERPLATE_WORDS = 20
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def line_failure(line: str) -> str | None:
    """The rule that ``line`` breaks: navigation, boilerplate or punctuation; None for good lines."""
    words = len(line.encode(errors="replace").split())
    if len(NAVIGATION.findall(line)) > MAX_SEPARATORS:
        return "navigation"
    if words <= MAX_BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if not SENTENCE_END.search(line) or len(NOISE.findall(line)) > MAX_NOISE * words:
        return "punctuation"
    return None


def clean_lines(text: str) -> str:
    """``text`` without failing lines; lines without a word stay."""
    return "\n".join(line for line in text.split("\n") if not line.strip(_SPACES) or line_failure(line) is None)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    often = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum())


def measure(data: bytes | None) -> dict:
    """Counts and verdict of one text; null counts as empty."""
    data = data or b""
    text, words, seen, repeats = data.decode(), data.split(), set(), 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            repeats += line in seen
            seen.add(line)
    n_repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    clean = clean_lines(text)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(text.count(c) for c in _SPACES),
        "n_symbols": sum(text.count(c) for c in _SYMBOLS),
        "n_dup_lines": repeats,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": not failed and len(clean.encode().split()) >= MIN_LEFT * len(words),
        "clean_text": clean,
    }


_FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "clean_text": "string",
}


def _measure_udf():
    types = [{"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}[t] for t in _FIELDS.values()]
    kind = pa.struct(list(zip(_FIELDS, types)))

    @arrow_udf(StructType.fromDDL(", ".join(f"{k} {t}" for k, t in _FIELDS.items())))
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t) for t in as_bytes(texts)], kind)

    return measured


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>`` with the counts of each text, its verdict ``kept`` and ``clean_text``.

    A text fails the base rules with fewer than 50 words or when over half of them repeat; it is
    then rejected.  Any other is kept if at least half of its words are left in good lines.  A null
    text counts as empty and fails.  Each row is judged alone, so repeated rows give equal results.
    """
    found = docs.select(F.col(id_col), _measure_udf()(F.col(text_col).cast("string")).alias("found"))
    return found.select(id_col, "found.*")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_lines(read_table(spark, path, "documents").select("doc_id", "text")).drop("clean_text")
