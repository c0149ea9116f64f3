"""Judge arriving transactions by their account's status at the time, while statuses change in a second stream.

Both streams feed one query.  Each micro-batch stores what arrived and judges the new transactions and those earlier
ones that a new status change reaches; the latest judgement of a transaction counts.  The order of arrival
thus has no effect, and a replayed micro-batch overwrites its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import code
from ledgerline.operators.base import account_master, per_row
from ledgerline.operators.oracle_sql import with_base
from ledgerline.schema import CLOSED, OPEN, TABLES

_TXN = ["tno", "acid", "dot"]
_CHANGE = ["request_id", "acid", "status", "requested_at"]


def status_stream(txns: DataFrame, changes: DataFrame) -> DataFrame:
    """Transactions and status changes as one stream; a transaction has no ``requested_at``."""
    return txns.select(*_TXN).unionByName(changes.select(*_CHANGE), allowMissingColumns=True)


def status_periods(bank, changes: DataFrame) -> DataFrame:
    """``acid, status, since, until``: the stored status up to the first change, then each change carried out.

    A request to close an account whose balances differ is refused."""
    master = account_master(bank, ["acid", "status", "cbal", "ubal"])
    in_transit = F.coalesce(F.col("cbal") != F.col("ubal"), F.lit(False))
    carried_out = changes.withColumn("new", code("status")).drop("status").join(master, "acid").filter(
        ~F.coalesce(F.col("new") == CLOSED, F.lit(False)) | ~in_transit
    )
    stored = master.select("acid", code("status").alias("status"), F.lit(None).cast("timestamp_ntz").alias("since"), F.lit(None).cast("long").alias("request_id"))
    periods = stored.unionByName(carried_out.select("acid", F.col("new").alias("status"), F.col("requested_at").alias("since"), "request_id"))
    later = Window.partitionBy("acid").orderBy(F.asc_nulls_first("since"), "request_id")
    return periods.select("acid", "status", "since", F.lead("since").over(later).alias("until"))


def judged(bank, txns: DataFrame, changes: DataFrame) -> DataFrame:
    """``tno, acid, dot, status, accepted`` of every transaction of ``txns``, one row per ``tno``."""
    periods = per_row(status_periods(bank, changes)).withColumnRenamed("acid", "_acid")
    dot, since, until = F.col("dot"), F.col("since"), F.col("until")
    before_end = until.isNull() | (dot < until)
    within = (since.isNull() & (dot.isNull() | before_end)) | ((dot >= since) & before_end)
    return txns.select(*_TXN).distinct().join(periods, (F.col("acid") == F.col("_acid")) & within, "left").select(
        *_TXN, "status", F.coalesce(F.col("status") == OPEN, F.lit(False)).alias("accepted")
    )


def start_live_status(stream: DataFrame, bank, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; accepted and rejected rows go to ``<out>/judged/accepted=<true|false>/batch=<id>``."""
    spark = bank.spark

    def store(rows: DataFrame, name: str, batch_id: int, *folders: str) -> None:
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch").parquet(f"{out}/{name}")

    def arrived(name: str, columns: list[str], table: str, batch_id: int) -> DataFrame:
        """All rows stored up to this micro-batch."""
        types = TABLES[table]
        schema = ", ".join(f"{c} {types[c].dataType.simpleString()}" for c in columns)
        return spark.read.schema(f"{schema}, batch int").parquet(f"{out}/{name}").filter(F.col("batch") <= batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        is_change = F.col("requested_at").isNotNull()
        store(batch.filter(~is_change).select(*_TXN), "txns", batch_id)
        store(batch.filter(is_change).select(*_CHANGE), "changes", batch_id)
        txns, changes = arrived("txns", _TXN, "txns", batch_id), arrived("changes", _CHANGE, "status_changes", batch_id)
        new = F.col("batch") == batch_id
        reached = changes.filter(new).groupBy("acid").agg(F.min("requested_at").alias("_since")).withColumnRenamed("acid", "_acid")
        again = txns.filter(~new).join(reached, (F.col("acid") == F.col("_acid")) & (F.col("dot") >= F.col("_since")), "left_semi")
        store(judged(bank, txns.filter(new).unionByName(again), changes), "judged", batch_id, "accepted")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_live_status(spark: SparkSession, out: str) -> DataFrame:
    """The latest judgement of every transaction so far."""
    rows = spark.read.parquet(f"{out}/judged").withColumn("accepted", F.col("accepted").cast("boolean"))
    last = rows.groupBy("tno").agg(F.max_by(F.struct("acid", "dot", "status", "accepted"), "batch").alias("_last"))
    return last.select("tno", "_last.*")


LIVE_STATUS_SQL = with_base("""
, done AS (
  SELECT c.acid, upper(rtrim(c.status)) AS status, c.requested_at, c.request_id
  FROM status_changes c JOIN master m ON m.acid = c.acid
  WHERE NOT (coalesce(upper(rtrim(c.status)) = 'C', false) AND coalesce(m.cbal <> m.ubal, false))),
t AS (SELECT DISTINCT tno, acid, dot FROM txns),
last AS (
  SELECT t.tno, arg_max(coalesce(d.status, ''), (d.requested_at, d.request_id)) AS status
  FROM t JOIN done d ON d.acid = t.acid AND d.requested_at <= t.dot GROUP BY t.tno)
SELECT t.tno, t.acid, t.dot, CASE WHEN l.tno IS NULL THEN upper(rtrim(m.status)) ELSE nullif(l.status, '') END AS status,
       coalesce(CASE WHEN l.tno IS NULL THEN upper(rtrim(m.status)) ELSE l.status END = 'O', false) AS accepted
FROM t LEFT JOIN last l ON l.tno = t.tno LEFT JOIN master m ON m.acid = t.acid""")
