"""Numbers seen by a stream are remembered as intervals."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.sources.bank import load_bank
from ledgerline.streaming.seen import GROUPS, RUN, first_arrivals, is_seen, with_numbers


def test_intervals_equal_a_set():
    pick, seen, known = random.Random(3), np.zeros((0, 2), np.int64), set()
    for _ in range(200):
        batch = np.array([pick.randint(-50, 400) for _ in range(pick.randint(1, 6))])
        assert is_seen(seen, batch).tolist() == [n in known for n in batch.tolist()]
        new = np.array(sorted(set(batch.tolist()) - known), np.int64)
        if len(new):
            seen = with_numbers(seen, new)
        known |= set(batch.tolist())
        inside = [n for a, b in seen.tolist() for n in range(a, b + 1)]
        assert inside == sorted(known)
        assert (seen[1:, 0] > seen[:-1, 1] + 1).all()


def test_copies_of_any_age_are_dropped_and_values_stay_exact(spark, sf_dir, scratch):
    """The ledger arrives, and then all of it again, with a number near the limit and rows without one (made up)."""
    folder, out = f"{scratch}/seen-in", f"{scratch}/seen-out"
    txns = load_bank(spark, sf_dir).txns.distinct()
    some = txns.orderBy("tno").limit(3)
    last = F.max("tno").over(Window.partitionBy())
    odd = some.withColumn("tno", F.when(F.col("tno") == last, F.lit((1 << 62) + 1)))
    rows = txns.unionByName(odd)
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(txns.schema).parquet(folder)
        writer = first_arrivals(stream).writeStream.option("checkpointLocation", f"{scratch}/seen-ck")
        writer.trigger(availableNow=True).format("parquet").start(out).awaitTermination()
    got, numbered = spark.read.parquet(out), F.col("tno").isNotNull()
    assert got.filter(~numbered).count() == 4
    assert got.filter(numbered).exceptAll(rows.filter(numbered)).count() == 0
    assert got.filter(numbered).count() == rows.filter(numbered).count()
    state = spark.read.format("statestore").load(f"{scratch}/seen-ck").select(F.length("value.groupState.seen").alias("size"))
    assert state.agg(F.sum("size")).first()[0] / 16 < 0.05 * txns.count()


def test_numbers_are_dealt_evenly_to_tasks(spark):
    """A task's share of a million numbers is close to every other's."""
    runs = spark.range(1_000_000 // RUN * 8).select(F.pmod("id", F.lit(GROUPS)).alias("group"))
    sizes = runs.repartition(24, "group").groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count") / F.avg("count")).first()[0] < 1.5
