"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, path)`` and returns the documents it kept; the last returns pieces of
packed sequences.  ``path`` is the folder of the tables, where the benchmark items are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table
from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.language_id import keep_identified
from ledgerline.llm.packing import TOKENIZER_FILE, pack_documents
from ledgerline.llm.secrets import mask_secrets
from ledgerline.llm.simhash_dedup import keep_one_per_group
from ledgerline.plans.output import Snapshot


def identify_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop texts in no identifiable language."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, path, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Mask secrets in the texts, and count their characters again."""
    kind = docs.schema["n_chars"].dataType
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(kind))


def pack(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pack the token numbers of all documents; the tokenizer is the one in ``$TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents under ``path``; each result is written to a new folder and
    read back, so a lost executor costs no more than its stage."""
    docs, saved = read_table(spark, path, "documents"), Snapshot(spark, "corpus")
    for name, stage in STAGES:
        docs = saved.save(name, stage(spark, docs, path))
    return docs
