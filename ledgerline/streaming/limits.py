"""Running daily withdrawal limits on a transaction stream.

Per account and calendar day: count and total of cash withdrawals, the over-three breach flag and
the 1% penalty above 50,000.  Event time is ``dot`` with a lateness allowance (45 days by default);
state for a day is dropped once the watermark passes it, and rows later than that are left to the
batch job.  Results are emitted in update mode into a changelog (one directory per micro-batch); the
current value of a day is its latest changelog row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import code
from ledgerline.operators.rules import withdrawal_penalty
from ledgerline.schema import CASH_WITHDRAWAL, PENALTY, TOTAL
from ledgerline.streaming.source import event_time


def daily_limits(stream: DataFrame, lateness: str = "45 days", limit: int = 3,
                 penalty_limit: int = 50000, pct: int = 1) -> DataFrame:
    withdrawals = (
        stream.filter((code("txntype") == CASH_WITHDRAWAL) & F.col("acid").isNotNull() & F.col("dot").isNotNull())
        .withColumn("_event", event_time("dot"))
        .withWatermark("_event", lateness)
        .dropDuplicatesWithinWatermark(["tno"])
    )
    per_day = withdrawals.groupBy(
        "acid", F.col("dot").cast("date").alias("day"), F.window("_event", "1 day").alias("_w")
    ).agg(
        F.count(F.lit(1)).alias("cw_count"),
        F.coalesce(F.sum("txnamt"), F.lit(0)).cast(TOTAL).alias("cw_total"),
    )
    return per_day.select(
        "acid",
        "day",
        "cw_count",
        "cw_total",
        (F.col("cw_count") > limit).alias("breach"),
        F.coalesce(withdrawal_penalty(F.col("cw_total"), penalty_limit, pct), F.lit(0)).cast(PENALTY).alias("penalty"),
    )


def start_daily_limits(stream: DataFrame, out: str, checkpoint: str, lateness: str = "45 days",
                       available_now: bool = True) -> StreamingQuery:
    """Start the query; each micro-batch's updated days go to ``<out>/batch=<id>`` (overwritten on
    replay, so restarts are idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(out)

    writer = (
        daily_limits(stream, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_limits(spark: SparkSession, out: str) -> DataFrame:
    """Current value per (acid, day): the row of the latest micro-batch that updated it."""
    log = spark.read.parquet(out)
    latest = F.max_by(F.struct("cw_count", "cw_total", "breach", "penalty"), F.col("batch"))
    return log.groupBy("acid", "day").agg(latest.alias("_v")).select(
        "acid", "day", "_v.cw_count", "_v.cw_total", "_v.breach", "_v.penalty"
    )


DAILY_LIMITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM txns)
SELECT acid, CAST(dot AS DATE) AS day, count(*) AS cw_count, coalesce(sum(txnamt), 0) AS cw_total,
       count(*) > 3 AS breach,
       CAST(CASE WHEN coalesce(sum(txnamt), 0) > 50000
                 THEN round((coalesce(sum(txnamt), 0) - 50000) * 0.01, 2) ELSE 0 END AS DECIMAL(18,2)) AS penalty
FROM l WHERE upper(rtrim(txntype)) = 'CW' AND acid IS NOT NULL AND dot IS NOT NULL
GROUP BY 1, 2"""
