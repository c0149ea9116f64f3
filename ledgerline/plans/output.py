"""Helpers for jobs that write snapshots."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.changes import with_txn_month
from ledgerline.schema import KEPT_TABLES, TABLES, TXN_COLUMNS
from ledgerline.sources.snapshot import new_snapshot_dir, output_root, write_table


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; only when none is configured, one under the output root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{output_root(spark)}/ledgerline/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


class Snapshot:
    """A new snapshot directory of one job run; ``save`` writes ``<name>.parquet`` and reads it back.

    Tables are named like the bank's, so a snapshot holding bank tables can be opened again with
    :func:`ledgerline.load_bank`."""

    def __init__(self, spark: SparkSession, job: str, out: str | None = None):
        self.spark = spark
        self.path = new_snapshot_dir(spark, job, out)
        self.tables: dict[str, str] = {}

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        distinct: bool = False,
        spread: bool = True,
    ) -> DataFrame:
        path = write_table(df, f"{self.path}/{name}.parquet", partition_by, sort_within, distinct, spread)
        self.tables[name] = path
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read
        back = reader.parquet(path)
        return back.select(*df.columns)

    def record(self, **facts: str) -> None:
        """Write facts about the snapshot (``_properties.parquet``) for later readers."""
        rows = sorted(facts.items())
        self.spark.createDataFrame(rows, "key string, value string").coalesce(1).write.parquet(
            f"{self.path}/_properties.parquet"
        )

    def save_bank(
        self,
        bank,
        done: Sequence[str] = (),
        added: Mapping[str, DataFrame] | None = None,
        months: Sequence[str] = (),
        **changed: DataFrame,
    ) -> None:
        """Write what makes this snapshot a complete bank: the tables in ``changed`` with their new rows,
        those named in ``done`` without rows, as their requests are carried out, and the rows ``added`` to
        others.  Everything else stays where ``bank`` has it, and only its folders are recorded, so these must be kept.

        A ledger that still has re-sent copies is written once without them when rows are added.  Ledger rows in
        ``added`` take the place of all rows of ``months`` (first days, '' for rows
        without a date)."""
        added, parts, unique = dict(added or {}), {}, bank.unique_tno
        for name in (*TABLES, *KEPT_TABLES):
            if name in changed or name in done:
                rows = changed[name] if name in changed else bank.table(name).limit(0)
                self.save(name, rows.select(*({**TABLES, **KEPT_TABLES}[name]).fieldNames()))
                continue
            kept = bank.parts(name) if bank.has(name) else []
            if name == "txns" and months:
                kept = [[folder, sorted({*replaced, *months})] for folder, replaced in kept]
            if name in added:
                if name == "txns":
                    rows, copies = added[name], not unique and not months
                    if copies:  # once for a ledger with re-sent copies
                        rows, kept, unique = bank.txns.select(*TXN_COLUMNS).unionByName(rows), [], True
                    # Months that are written anew come from the stored ones, whose files are spread already.
                    spread = not (months and bank.month_partitioned)
                    self.save(
                        name, with_txn_month(rows), partition_by=["txn_month"], sort_within=["tno"], distinct=copies, spread=spread
                    )
                elif name not in self.tables:
                    self.save(name, added[name])
                kept = [*kept, [self.tables[name], []]]
            if kept:
                parts[f"parts.{name}"] = json.dumps(kept)
        self.record(unique_tno=str(unique).lower(), **parts)
