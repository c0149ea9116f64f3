"""Ordered numbering and running sums that survive heavy keys.

A window ``PARTITION BY acid ORDER BY dot`` puts all rows of one account into one task.  One
corporate account can hold a large share of all transactions, so every key's rows are split into
consecutive time chunks (hours of ``dot``):

1. number and sum rows inside each ``(key, chunk)`` window - many small, parallel sorts;
2. aggregate per ``(key, chunk)`` (partial aggregation) and prefix-sum the chunk totals per key - the
   chunk table has at most one row per key and hour;
3. add each chunk's offset back.

Busy and idle accounts take the same path, so no counting pass has to tell them apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_GROUP_ROWS = 1_000_000
MAX_HEAVY_KEYS = 10_000


def max_group_rows(spark) -> int:
    """Rows per window group above which a key is split (setting ``ledgerline.skew.max_group_rows``)."""
    return int(spark.conf.get("ledgerline.skew.max_group_rows", str(DEFAULT_MAX_GROUP_ROWS)))


def heavy_keys(df: DataFrame, key: str, min_rows: int, limit: int = MAX_HEAVY_KEYS) -> list:
    """Values of ``key`` with at least ``min_rows`` rows in ``df``; at most ``limit`` of them, largest
    first.  Only the key column is read and the count is partially aggregated before the shuffle."""
    rows = (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") >= min_rows)
        .orderBy(F.desc("count"), key)
        .limit(limit)
        .collect()
    )
    return [r[key] for r in rows]


def hour_chunk(ts: str | Column) -> Column:
    """Hours since 1970-01-01 of a timestamp without time zone (monotone in the timestamp)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(col)


def ordered_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    number: str | None = None,
    sums: Mapping[str, Column] | None = None,
    chunk: Column | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add ``number`` (1, 2, ... within ``keys`` by ``order``) and running sums ``sums``; with
    ``totals`` also ``<name>_total``, each sum over the whole key.

    ``chunk`` must be non-null and non-decreasing along ``order`` within a key; without it, each key
    is one window.  Summed values must be non-null.
    """
    sums = dict(sums or {})
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*keys)
        out = df
        if number:
            out = out.withColumn(number, F.row_number().over(w))
        for name, value in sums.items():
            out = out.withColumn(name, F.sum(value).over(frame))
            if totals:
                out = out.withColumn(f"{name}_total", F.sum(value).over(whole))
        return out

    d = df.withColumn("_chunk", chunk)
    parts = [*keys, "_chunk"]
    w = Window.partitionBy(*parts).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d
    if number:
        local = local.withColumn("_lnum", F.row_number().over(w))
    for i, value in enumerate(sums.values()):
        local = local.withColumn(f"_lsum{i}", F.sum(value).over(frame))

    stats = d.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(value).alias(f"_s{i}") for i, value in enumerate(sums.values())],
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = stats.select(
        *parts,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
        *[
            F.sum(f"_s{i}").over(before).alias(f"_os{i}")
            for i in range(len(sums))
        ],
        *[
            F.sum(f"_s{i}").over(whole).alias(f"{name}_total")
            for i, name in enumerate(sums) if totals
        ],
    )
    out = local.join(offsets, parts, "inner")
    if number:
        out = out.withColumn(number, (F.col("_on") + F.col("_lnum")).cast("int"))
    for i, name in enumerate(sums):
        # A chunk with no earlier chunk has a null offset; a null running sum stays null.
        out = out.withColumn(name, F.col(f"_lsum{i}") + F.coalesce(F.col(f"_os{i}"), F.lit(0)))
    return out.drop(
        "_chunk", "_lnum", "_on", *[f"_lsum{i}" for i in range(len(sums))],
        *[f"_os{i}" for i in range(len(sums))],
    )
