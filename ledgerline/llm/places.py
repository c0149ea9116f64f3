"""Places of rows in an order, without bringing a group together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed

_ROW_BITS = 33  # of monotonically_increasing_id(): the rest is the number of the partition


def placed(rows: DataFrame, groups: Sequence[str], order: Sequence[str], about: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``group_no`` (rises with the group), ``at`` (0, 1, ... within the group) and ``size``
    (rows of the group).

    Rows are dealt to partitions by ranges of ``groups`` and ``order`` and sorted there, nulls first, so a
    group with many rows is spread over many partitions; only counts per group and partition are
    added up.  ``about`` may hold one row per group (keys, then further columns), which is joined to those counts
    and so reaches the rows without a join on the group alone.  Rows that agree in all keys are ordered at will.
    """
    keys = [*groups, *order]
    ranged = checkpointed(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    names = {g: f"_key{i}" for i, g in enumerate(groups)}
    counts = ranged.groupBy(*[F.col(g).alias(k) for g, k in names.items()], F.col("_part").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    further = []
    if about is not None:
        further = [c for c in about.columns if c not in groups]
        renamed = about.select(*[F.col(g).alias(f"_about{k}") for g, k in names.items()], *further)
        counts = counts.join(renamed, _same([(k, f"_about{k}") for k in names.values()]), "left")
    whole = Window.partitionBy(*names.values())
    before = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *names.values(),
        "_in",
        *further,
        F.min("_first").over(whole).alias("group_no"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    return (
        ranged.join(counts, (F.col("_part") == F.col("_in")) & _same(list(names.items())))
        .withColumn("at", F.col("_row") + F.col("_shift"))
        .select(*rows.columns, "group_no", "at", "size", *further)
    )


def _same(pairs: Sequence[tuple[str, str]]):
    """Whether the columns of each pair agree, two nulls included."""
    both = F.lit(True)
    for a, b in pairs:
        both = both & F.col(a).eqNullSafe(F.col(b))
    return both
