"""Validate transactions as they arrive and route each to the ledger, high-value or reject sink.

Re-sent copies (same ``tno``) are dropped, however late they arrive; the state holds intervals of seen numbers
(see :mod:`ledgerline.streaming.seen`).  Every micro-batch is written once with ``foreachBatch`` into a directory
named by its batch id, overwritten if the batch is replayed after a failure: a restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.ledger import violation_list
from ledgerline.operators.rules import open_accounts
from ledgerline.streaming.seen import first_arrivals

SINKS = ("LEDGER", "HIGH_VALUE", "REJECTED")


def routed(stream: DataFrame, bank, threshold: int = 50000) -> DataFrame:
    """The stream with ``violations`` and ``sink`` per distinct ``tno``."""
    # Static side, computed once and kept (memory, then disk) for every micro-batch instead of
    # re-deriving the account master per batch.
    opened = open_accounts(bank).withColumn("_open", F.lit(True)).persist(StorageLevel.MEMORY_AND_DISK)
    tagged = first_arrivals(stream).join(opened, "acid", "left").withColumn(
        "violations", violation_list(F.col("_open"))
    )
    sink = (
        F.when(F.size("violations") > 0, "REJECTED")
        .when(F.coalesce(F.col("txnamt") > threshold, F.lit(False)), "HIGH_VALUE")
        .otherwise("LEDGER")
    )
    return tagged.select(
        "tno", "dot", "acid", "brid", "txntype", "chqno", "chqdate", "txnamt", "uid", "violations",
        sink.alias("sink"),
    )


def start_routing(
    stream: DataFrame,
    bank,
    out: str,
    checkpoint: str,
    threshold: int = 50000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the routing query; sinks are ``<out>/sink=<LEDGER|HIGH_VALUE|REJECTED>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("sink", "batch")
         .parquet(out))

    writer = (
        routed(stream, bank, threshold)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Everything routed so far: one row per ``tno`` with its violations and sink."""
    return spark.read.parquet(out).select("tno", "acid", "txnamt", "violations", "sink")


ROUTING_SQL = """
WITH l AS (SELECT DISTINCT * FROM txns),
acc AS (SELECT DISTINCT * FROM accounts),
master AS (SELECT * FROM acc WHERE acid IN (SELECT acid FROM acc GROUP BY acid HAVING count(*) = 1)),
open_acc AS (SELECT DISTINCT acid FROM master WHERE upper(rtrim(status)) = 'O'),
v AS (
  SELECT l.tno, l.acid, l.txnamt, list_filter([
      CASE WHEN upper(rtrim(l.txntype)) IS NULL OR upper(rtrim(l.txntype)) NOT IN ('CW', 'CD', 'CQD')
           THEN 'BAD_TYPE' END,
      CASE WHEN l.txnamt < 0 THEN 'NEGATIVE_AMOUNT' END,
      CASE WHEN upper(rtrim(l.txntype)) = 'CQD' AND (l.chqno IS NULL OR l.chqdate IS NULL)
           THEN 'MISSING_CHEQUE' END,
      CASE WHEN upper(rtrim(l.txntype)) = 'CQD' AND l.chqdate < l.dot - INTERVAL 6 MONTH
           THEN 'STALE_CHEQUE' END,
      CASE WHEN o.acid IS NULL THEN 'INACTIVE_ACCOUNT' END], lambda x: x IS NOT NULL) AS violations
  FROM l LEFT JOIN open_acc o ON o.acid = l.acid)
SELECT tno, acid, txnamt, violations,
       CASE WHEN len(violations) > 0 THEN 'REJECTED' WHEN txnamt > 50000 THEN 'HIGH_VALUE'
            ELSE 'LEDGER' END AS sink
FROM v"""
