"""Finding secrets: known formats, and strings that look random to two character Markov models.

One model is that of random strings in the usual encodings, the other is trained on ordinary
identifiers; a long string is a secret when the first explains it so much better that the log-likelihood ratio passes a threshold.
All of it is column expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, shipped_text


class Format(NamedTuple):
    """A kind of secret: its pattern, and the group of the value with its least length."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Format("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Format("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Strings that are scored, and the ratio (natural logarithm) above which they count as random.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
MIN_RATIO = 12.0
RANDOM = "random"
IDENTIFIER = "[A-Za-z_]{8,}"
MASK = "[SECRET]"
_CODES = 128
#: Characters of a scored string, and the encodings in which keys are written: base 16, 32, 36, 62 and 64.
CHARACTERS = digits + ascii_lowercase + ascii_uppercase + "+/_=-"
_ALNUM = digits + ascii_lowercase + ascii_uppercase
ENCODINGS = (
    digits + "abcdef", digits + "ABCDEF", ascii_lowercase + "234567", ascii_uppercase + "234567",
    digits + ascii_lowercase, digits + ascii_uppercase, _ALNUM, _ALNUM + "+/", _ALNUM + "-_",
)
#: Weight of a character's frequency without context, as a share of all pairs.
PRIOR = 0.0002
#: Chance of a character that a model does not expect.
OTHER = 0.01
#: Chance that ordinary text repeats a character (rules, fillers) or goes on to the next one (abc, 123).
REPEAT, NEXT = 0.1, 0.05
_SPAN = "struct<start:int,order:int,end:int,kind:string,value:string>"


def _spans(text: Column, form: Format, order: int) -> Column:
    """Leftmost, non-overlapping matches of ``form`` long enough to count, with places in characters."""
    pattern = F.lit(form.pattern)
    pieces = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(form.kind).alias("kind"),
            piece["value"].alias("value"),
        )
        counts = F.length(piece["value"]) >= form.least
        found = F.when(counts, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    nothing = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.when(text.rlike(form.pattern), F.aggregate(pieces, start, step)["found"]).otherwise(nothing)


def format_spans(text: Column) -> Column:
    """Spans of the known formats, by start and then in the order of FORMATS; null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, form, i) for i, form in enumerate(FORMATS))))


def pair_counts(samples: Iterable[str]) -> Counter:
    """How often each character follows another in ``samples``."""
    return Counter(pair for sample in samples for pair in zip(sample, sample[1:]))


def random_samples(number: int = 2_000, length: int = 40) -> Iterator[str]:
    """Strings labelled as random: ``number`` keys drawn in each encoding, the same ones in every run."""
    draw = Random(42)
    for encoding in ENCODINGS:
        for _ in range(number):
            yield "".join(draw.choices(encoding, k=length))


@lru_cache(maxsize=1)
def random_chances() -> dict[tuple[str, str], float]:
    """Chance of each character after another, learned from the strings labelled as random."""
    counts, before = pair_counts(random_samples()), Counter()
    for (a, _), n in counts.items():
        before[a] += n
    even = 1 / len(CHARACTERS)
    return {
        (a, b): (1 - OTHER) * (counts[a, b] / before[a] if before[a] else even) + OTHER * even
        for a in CHARACTERS for b in CHARACTERS
    }


def ordinary_chances(*samples: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """Chance of each character after another, from the pair counts of samples that weigh the same.

    Only shares of the counts matter, so more text of the same kind changes nothing.
    """
    samples = [counts for counts in samples if counts]
    shares, before, after = Counter(), Counter(), Counter()
    for counts in samples:
        total = sum(counts.values()) * len(samples)
        for pair, n in sorted(counts.items()):
            shares[pair] += n / total
    for (a, b), share in shares.items():
        before[a] += share
        after[b] += share
    chances = {}
    for a in CHARACTERS:
        for b in CHARACTERS:
            alone = (1 - OTHER) * after[b] + OTHER / len(CHARACTERS)
            seen = (shares[a, b] + PRIOR * alone) / (before[a] + PRIOR)
            chances[a, b] = (1 - REPEAT - NEXT) * seen + REPEAT * (a == b) + NEXT * (ord(b) == ord(a) + 1)
    return chances


def train_ratios(words: DataFrame, text_col: str = "text") -> str:
    """Log-likelihood ratios (random over ordinary) of each ASCII character after another.

    Ordinary strings are ``words`` (null ones are left out) and, with the same weight, the shipped
    identifiers, which also have digits and separators.  The table has 128 x 128 entries whatever the
    input; it is returned as text, for use as a constant.
    """
    text = F.col(text_col)
    # Words are counted first, so each distinct one is taken apart once.
    counted = words.where(F.length(text) > 1).groupBy(text).count()
    pairs = counted.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, 2))).alias("pair"), "count"
    )
    candidates = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    corpus = {(r.pair[0], r.pair[1]): r["n"] for r in candidates.groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    shipped = pair_counts(shipped_text("identifiers.txt").split())
    likely, ordinary = random_chances(), ordinary_chances(corpus, shipped)
    ratios = {(ord(a), ord(b)): math.log(likely[a, b] / ordinary[a, b]) for a, b in likely}
    return ",".join(f"{ratios.get((a, b), 0):.4g}" for a in range(_CODES) for b in range(_CODES))


def log_ratio(value: Column, table: Column) -> Column:
    """Log-likelihood ratio of an ASCII string under the two models, in one pass over its characters."""

    def step(state: Column, character: Column) -> Column:
        pair = F.get(table, state["before"] * _CODES + F.ascii(character))  # none for the first character
        return F.struct(F.ascii(character).alias("before"), (state["total"] + F.coalesce(pair, F.lit(0.0))).alias("total"))

    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["total"])


def _apart(known: Column, strings: Column) -> Column:
    """``strings`` that overlap none of ``known``, in one pass over both by their start.

    A string waits until a later span shows that no known one begins within it.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, span: Column) -> Column:
        is_known = span["kind"] != RANDOM
        kept = F.filter(state["waiting"], lambda s: ~is_known | (span["start"] >= s["end"]))
        waits = ~is_known & (span["start"] >= state["reach"])
        return F.struct(
            F.when(is_known, F.greatest(state["reach"], span["end"])).otherwise(state["reach"]).alias("reach"),
            F.when(waits, F.array(span)).otherwise(none).alias("waiting"),
            F.when(F.size(kept) > 0, F.array_append(state["found"], kept[0])).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("reach"), none.alias("waiting"), none.alias("found"))
    in_order = F.array_sort(F.concat(known, strings))
    return F.aggregate(in_order, start, step, lambda state: F.concat(state["found"], state["waiting"]))


def secret_spans(text: Column, ratios: str) -> Column:
    """Spans of the known formats, and strings outside them that the models find random."""
    text = F.coalesce(text, F.lit(""))
    strings = _spans(text, Format(RANDOM, CANDIDATE, 0, 0), len(FORMATS))
    tables = F.array(F.split(F.lit(ratios), ",").cast("array<double>"))

    def random_ones(known: Column) -> Column:
        return F.flatten(F.transform(tables, lambda table: F.filter(_apart(known, strings), lambda s: log_ratio(s["value"], table) >= MIN_RATIO)))

    # Spans and table are bound by transforming one-element arrays, once per text instead of once per string.
    found = F.transform(
        F.array(format_spans(text)),
        lambda known: F.when(text.rlike(CANDIDATE), F.array_sort(F.concat(known, random_ones(known)))).otherwise(known),
    )
    return F.flatten(found)


def ordinary_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All long words of all texts, repeats included: the corpus's ordinary strings.

    Parts of strings that are scored themselves are left out, or random ones would pass for ordinary."""
    words = F.regexp_extract_all(F.col(text_col), F.lit(f"{CANDIDATE}|({IDENTIFIER})"), F.lit(1))
    return docs.select(F.explode(words).alias("text")).where("text <> ''")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>`` and ``found``, the secrets of each row as an array of spans (``start``, ``order``
    of the kind, ``end``, ``kind``, ``value``).

    Ordinary strings are learned from ``docs`` too, see :func:`ordinary_words`.  A null or empty text has
    no spans; repeated rows give repeated results.
    """
    ratios = train_ratios(ordinary_words(docs, text_col))
    return docs.select(F.col(id_col), secret_spans(F.col(text_col), ratios).alias("found"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a mask; overlapping spans are masked as one."""
    text, ratios = F.col(text_col), train_ratios(ordinary_words(docs, text_col))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("out"))

    spans = F.col("_spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return (
        docs.withColumn("_spans", secret_spans(text, ratios))
        .withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text))
        .select(*docs.columns)
    )


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, path, "documents").select("doc_id", "text"))
    spans = F.col("found")
    known = F.filter(spans, lambda s: s["kind"] != RANDOM)

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(number(form.kind) for form in FORMATS), F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
